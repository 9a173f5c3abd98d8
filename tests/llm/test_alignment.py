"""Token alignment against a plain version that builds every link."""

import hashlib
import os
from collections import Counter, defaultdict

from queueframe.llm.alignment import _byte_level, _pieces, align_tokenizers

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def by_brute_force(texts):
    tok, va, (model, vb) = _byte_level(A).exact, _byte_level(A).vocabulary, _pieces(B)
    seen, out = Counter(), []
    for text in texts:
        a = tok.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        data = (" " + text).encode() if text else b""
        if b"".join(va.tokens[i] for i in a) != data or b"".join(vb.tokens[i] for i in b) != data:
            a, b = [], []
        groups, i, j, ea, eb = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if ea <= eb and i < len(a):
                groups[-1][0].append(a[i])
                ea, i = ea + len(va.tokens[a[i]]), i + 1
            else:
                groups[-1][1].append(b[j])
                eb, j = eb + len(vb.tokens[b[j]]), j + 1
            if ea == eb:
                groups.append(([], []))
        groups.pop()
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        seen.update(set(links))
        digest = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        out.append((len(a), len(b), len(groups), links, hashlib.sha256(digest.encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (x, _), n in seen.items():
        best[x] = max(best[x], n)
    return [(na, nb, g, len(links), sum(seen[x] == best[x[0]] for x in links), sum(seen[x] for x in links), digest)
            for na, nb, g, links, digest in out]


def test_alignment_matches_all_links(spark, monkeypatch):
    # Made-up texts: odd spacing, other scripts, names of special tokens, runs that never align.
    texts = ["", "a", " ", "Hello world, hello  again", "<|endoftext|> and <s>", "naïve Ünïcode ☃ 漢字 \U0001f600", "tab\tline\n\nend  ",
             "aaaaabaaaab" * 40, "▁ looks like a space", "ab" * 3000, "x" * 70, " ​", "Hello world, hello  again", "end \x00 here",
             "thwhst onreina ndwhst edshhe " * 30, "1234567890 12.5e-7", "é combining"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(90, None, "x"), (None, "a", "x")]
    for frequent in (500_000, 3):  # also with nearly all pairs joined
        monkeypatch.setattr("queueframe.llm.alignment.FREQUENT_PAIRS", frequent)
        docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
        got = sorted(tuple(r) for r in align_tokenizers(docs, A, B).collect() if r.doc_id is not None)
        assert got == sorted((i, *x) for (i, _, _), x in zip(rows, by_brute_force([t or "" for _, t, _ in rows])) if i is not None)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, A, B).collect() == []
