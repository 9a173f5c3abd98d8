"""Trained operators by held-out accuracy, page extraction and vector search on small rows."""

import os

import numpy as np
import pyspark.sql.functions as F

from queueframe.llm import vector_copies
from queueframe.llm.html_text import extract_main_text, main_text
from queueframe.llm.quality import document_quality, quality_scores
from queueframe.llm.toxicity import document_toxicity, toxicity_scores, without_toxic
from queueframe.llm.vector_copies import vector_groups

ODD = [(1, None, 1.0), (2, "", 2.0), (None, "some words", 3.0), (3, "x " * 50_000, None), (3, "x", None)]  # made up


def held_out_accuracy(spark, scores, folder, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = scores.filter("held_out").join(labels, "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_toxicity_and_quality(spark, sf001):
    assert held_out_accuracy(spark, document_toxicity(spark, sf001), sf001, "toxic") >= 0.9
    assert held_out_accuracy(spark, document_quality(spark, sf001), sf001, "quality") >= 0.95


def test_classifiers_take_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0, 1), (2, None, None), (None, 1, 1), (3, 1, 0)], "doc_id long, toxic int, quality int")
    for scorer in (toxicity_scores, quality_scores):
        for known in (labels, labels.limit(0)):
            got = [r.score for r in scorer(docs, known).collect()]
            assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got)
        assert scorer(docs.limit(0), labels).count() == 0
    assert without_toxic(docs, labels.limit(0)).columns == docs.columns


def test_main_text_without_boilerplate(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home page here</a></nav>"
            "<div class=\"ad\">Buy this now please</div><main><h1>A &amp; B</h1><p>First\n  part <b>is</b> bold<br>text.<p>Second&nbsp;one"
            "<script>var x='<p>no</p>'</script></p><aside>Related things to read</aside><form>Sign up here</form><p>End.</p></main>"
            "<div id=comments>Nice one from a reader</div><footer>&copy; us all</footer></body></html>")
    want = "A & B\nFirst part is bold text.\nSecond one\nEnd."
    assert main_text(page, {}) == want
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None), (None, "v", "", ""), (3, "w", "plain words only", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, want, len(want))] * 2 + [(2, "", 0), (None, "", 0), (3, "plain words only", 16)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(300, 32))
    rows = np.concatenate([base, base[:80] + r.normal(size=(80, 32)) * 0.25, base[:20]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [1.0, 2.0]]
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0].tolist())]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {x.vec_id: x for x in vector_groups(vectors).collect()}
    assert len(got) == len(data)
    counts = np.array([got[i].n_links for i in range(len(rows))])
    assert (counts <= near.sum(1) - 1).all() and counts.sum() >= 0.9 * (near.sum() - len(rows))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert got[380].component_id == 0 and not got[380].kept
    assert vector_groups(vectors.limit(0)).count() == 0


def test_small_groups_of_vectors_are_found(spark):
    # Vectors without any other structure, so that codes fit them badly.
    r = np.random.default_rng(5)
    base = r.normal(size=(2_000, 64))
    near = [base[:400] + r.normal(size=(400, 64)) * 0.4, base[:200] + r.normal(size=(200, 64)) * 0.4]
    rows = np.concatenate([base, *near])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {x.vec_id: x.n_links for x in vector_groups(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()}
    assert (want == 1).sum() > 200 and (want == 2).sum() > 50
    assert [got[i] for i in range(len(rows))] == want.tolist()


def test_both_ends_count_a_link_that_one_search_finds(spark, monkeypatch):
    # Many short lists and few visits, so that searches often miss the other vector's list.
    monkeypatch.setattr(vector_copies, "LIST_VECTORS", 20)
    monkeypatch.setattr(vector_copies, "PROBES", 3)
    r = np.random.default_rng(6)
    base = r.normal(size=(600, 64))
    rows = np.concatenate([base, base + r.normal(size=(600, 64)) * 0.4])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = (unit[:600] * unit[600:]).sum(1) >= 0.9
    got = {x.vec_id: x for x in vector_groups(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()}
    found = [i for i in range(600) if got[i + 600].component_id == i]
    assert close.sum() / 2 < len(found) <= close.sum()
    assert all(got[i].n_links == got[i + 600].n_links == (i in found) for i in range(600))
