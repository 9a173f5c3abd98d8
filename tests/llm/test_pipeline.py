"""The whole corpus pipeline over made-up documents."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    r = random.Random(3)
    words = ["".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(r.randrange(3, 9))) for _ in range(3_000)]

    def text(n):
        return " ".join(r.choice(words) for _ in range(n)) + "."

    clean = {i: text(120) for i in range(60)}
    toxic = {i: f"{text(40)} you worthless idiot, shut up, {text(40)}" for i in range(100, 130)}
    copies = {200: clean[1], 201: clean[2] + " more"}
    question = text(60)
    leaks = {300: f"{text(50)} {question} {text(50)}"}
    odd = {400: None, 401: "", 402: "password = Zk39Qm2LxP0a7Tr5 " + text(100)}
    docs = {**clean, **toxic, **copies, **leaks, **odd}
    tables = {
        "documents": ([(i, t, "en", "made-up", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i in docs], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, question)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    assert kept & set(toxic) == set() and 300 not in kept and 402 in kept
    assert len(kept & {1, 200}) == 1 and len(kept & {2, 201}) == 1
    assert set(clean) - {1, 2} <= kept
    fill = {}
    for p in pieces:
        fill[p.sequence_id] = fill.get(p.sequence_id, 0) + p.length
    assert max(fill.values()) <= 4096
