"""Fingerprints of made-up texts: order of lines, adding, removing, likeness."""

import pyspark.sql.functions as F

from queueframe.llm.fingerprints import added, fingerprint_text, likeness, removed, text_fingerprints


def test_fingerprints_are_sums_over_lines(spark):
    long = "\n".join(f"line {i} of a long text" for i in range(30_000))
    texts = {"ab": "one two\nthree four", "ba": "three four\none two", "a": "one two", "b": "three four", "other": "one two\nthree  four",
             "twice": "one two\none two", "empty": "", "null": None, "long": long, "long less a line": long.replace("line 7 of a long text\n", ""),
             "line 7": "line 7 of a long text"}
    rows = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "id string, text string, fingerprint int")
    prints = text_fingerprints(rows, ["id"])
    p = prints.groupBy().pivot("id", list(texts)).agg(F.first("fingerprint"))
    same = p.select((F.col("ab") == F.col("ba")), F.col("ab") == added(F.col("a"), F.col("b")), removed(F.col("ab"), F.col("b")) == F.col("a"),
                    F.col("twice") == added(F.col("a"), F.col("a")), removed(F.col("long"), F.col("line 7")) == F.col("long less a line"),
                    F.col("empty") == F.col("null"), F.col("ab") != F.col("other"), F.col("a") != F.col("twice"),
                    likeness(F.col("ab"), F.col("ba")) == 1, likeness(F.col("long"), F.col("long less a line")) > 0.99,
                    likeness(F.col("long"), F.col("ab")) < 0.3, F.length(fingerprint_text(F.col("a"))) == 65 * 16).first()
    assert list(same) == [True] * 12


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b\na b"), (None, "x")], "id int, text string")
    out = {r.id: r.fingerprint for r in text_fingerprints(rows, ["id"]).collect()}
    assert out[1] == out[2] and len(out) == 3
    assert text_fingerprints(rows.limit(0), ["id"]).collect() == []
