"""Row text, JSON and CSV bodies; JSON and CSV parse back to the same rows."""

from pyspark.sql import functions as F

from queueframe.functions.encode import (csv_text, from_json_body, json_text, parse_csv_content, row_text)
from queueframe.plans.outbox import CSV_COLUMNS


def test_row_text_forms(spark):
    df = spark.sql("""SELECT 1 AS i, true AS b, CAST(1.5 AS DECIMAL(18,2)) AS d, CAST(NULL AS STRING) AS n,
        'x,y' AS s, CAST(1e7 AS DOUBLE) AS big, DATE'2024-01-02' AS dt,
        TIMESTAMP'2024-01-01 00:00:00.12' AS tf, TIMESTAMP'2024-01-01 00:00:00' AS tw,
        array(1, 2) AS a, named_struct('p', 1, 'q', 'z') AS st, map('k', 1) AS m, X'6162' AS bin""")
    assert df.select(row_text(df)).first()[0] == \
        "[1,true,1.50,null,x,y,1.0E7,2024-01-02,2024-01-01 00:00:00.12,2024-01-01 00:00:00,[1, 2],{1, z},{k -> 1},ab]"


def test_row_text_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 05:00:00-05:00' AS t")
        assert df.select(row_text(df)).first()[0] == "[2024-01-01 10:00:00]"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _same(a, b):
    return a.eqNullSafe(b) & a.cast("string").eqNullSafe(b.cast("string"))


def test_json_round_trip_on_odd_outbox(spark, odd):
    o = spark.read.parquet(f"{odd}/outbox.parquet")
    back = o.select("outbox_id", from_json_body(json_text(o), o.schema).alias("p"))
    j = o.alias("a").join(back.select("p.*").alias("b"), "outbox_id")
    for c in o.columns[1:]:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        if c == "attrs":
            a, b = F.map_entries(a), F.map_entries(b)
        assert j.filter(~_same(a, b)).count() == 0, c


def test_csv_round_trip_and_malformed_lines(spark, odd):
    o = spark.read.parquet(f"{odd}/outbox.parquet")
    fields = [(f.name, f.dataType.simpleString()) for f in o.schema.fields if f.name in CSV_COLUMNS]
    bodies = o.select("outbox_id", csv_text(o, CSV_COLUMNS).alias("content"))
    parsed = parse_csv_content(bodies, fields)
    assert parsed.filter("malformed").count() == 0
    j = o.alias("a").join(parsed.alias("b"), "outbox_id")
    for c in CSV_COLUMNS[1:]:
        assert j.filter(~_same(F.col(f"a.{c}"), F.col(f"b.{c}"))).count() == 0, c
    cut = bodies.select(F.substring("content", 1, 20).alias("content"))
    assert parse_csv_content(cut, fields).filter(~F.col("malformed")).count() == 0
