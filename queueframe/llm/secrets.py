"""Secrets in texts: known forms, and strings that look random, by column expressions only.

Known forms are found by pattern.  Any other long run of encoding characters goes through
a battery of randomness tests: a chi-squared test of uniformity over the alphabet of its
inferred encoding, a runs test and a serial correlation test.  What passes is weighed against
a model of words, names and paths: text is at most once in 2^n cases n bits likelier as random
draws than as text.  From these chances, the Benjamini-Hochberg procedure sets the least number
of bits for each length class, so that at most ``FALSE_SHARE`` of the reports are expected to be
text.  One key in one short document is enough to be found.
"""

from __future__ import annotations

import math

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession, Window

from queueframe.llm.common import stored
from queueframe.plans.tables import table

# Pattern, group whose length counts, and least length, in the order in which kinds are listed.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),  # equal to all runs, of which those under 16 are dropped
}
RUN = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "_|-": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BLOCK = 128
FALSE_SHARE = 0.01
NOT_RANDOM = 0.001  # runs that agree no better with random draws are dismissed, as is this share of keys
MOST_BITS = 60

# How words, names and paths of 8 or more characters are written, measured on the modules of
# Python's standard library: shares of the kinds (small letter, capital, digit, sign) that follow
# each kind, and of the letters a to z in per cent.
CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
CHARACTER_KINDS = "0" * 26 + "1" * 26 + "2" * 10 + "3" * 4
NEXT_KIND = [0.868, 0.026, 0.009, 0.097, 0.318, 0.591, 0.019, 0.072, 0.120, 0.032, 0.767, 0.081, 0.804, 0.109, 0.059, 0.028]
LETTERS = [6.7, 1.6, 4.5, 3.8, 13.4, 2.1, 2.1, 1.8, 6.3, 0.2, 0.9, 4.5, 2.8, 6.0, 5.9, 3.5, 0.2, 6.5, 8.3, 11.6, 2.8, 1.0, 0.9, 0.9,
           1.4, 0.3]
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost matches, as ``start, end, found, part``; offsets count code points.

    Offsets are running sums.  A list that grows by one is copied at each step, so matches are
    taken in blocks of ``BLOCK``, which keeps a text with many of them cheap.
    """
    none = F.array().cast("array<struct<start:int,end:int,found:string,part:string>>")
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def length(x: Column) -> Column:
        return F.char_length(x["gap"]) + F.char_length(x["found"])

    def step(done: Column, x: Column) -> Column:
        end = done["at"] + length(x)
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            (end - F.char_length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found"), x["part"].alias("part")))).alias("spans"))

    def walk(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    def begins(blocks: Column) -> Column:
        """Where each block begins, and where the last one ends."""
        return F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(
            F.aggregate(block, F.element_at(ends, -1), lambda at, x: at + length(x)))))

    def cut(rows: Column) -> Column:
        last = F.floor((F.size(rows) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(rows, i * BLOCK + 1, F.lit(BLOCK)))

    # The text after the last match has a gap but no match.  Lists of one element name what is used more than once.
    blocks = F.transform(F.array(F.filter(found, lambda x: x["found"].isNotNull())), cut)
    walked = F.transform(blocks, lambda b: F.flatten(F.zip_with(b, F.slice(begins(b), F.lit(1), F.size(b)), walk)))[0]
    return F.when(text.rlike(pattern), walked).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then in the order of ``KINDS``."""
    def spans(rank: int, kind: str) -> Column:
        pattern, group, least = KINDS[kind]
        found = F.filter(matches(text, pattern, group), lambda m: F.char_length(m["part"]) >= least)
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS)))).cast(f"array<{SPAN}>")


def _tail(z: Column) -> Column:
    """Share of a normal distribution above ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(500.0))))


def _alphabet(run: Column) -> Column:
    """The characters of the encoding that a run seems to have."""
    alphabet = F.lit(ALPHABETS[""])
    for pattern, letters in reversed([*ALPHABETS.items()][:-1]):
        alphabet = F.when(run.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    return alphabet


def bits_over_text(run: Column) -> Column:
    """How many bits likelier a run is as random draws from one of the alphabets than as text."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    all_letters = sum(LETTERS)
    shares = [x / all_letters for x in LETTERS] * 2 + [1 / 10] * 10 + [1 / 4] * 4
    of_character = F.array(*[F.lit(-math.log2(x)) for x in shares])
    of_step = F.array(*[F.lit(-math.log2(x)) for x in NEXT_KIND])
    kinds = F.split(F.translate(run, CHARACTERS, CHARACTER_KINDS), "").cast("array<int>")
    n = F.char_length(run)
    characters = F.transform(F.split(run, ""), lambda c: F.element_at(of_character, F.call_function("instr", F.lit(CHARACTERS), c)))
    steps = F.zip_with(F.slice(kinds, F.lit(1), n - 1), F.slice(kinds, F.lit(2), n - 1), lambda a, b: F.element_at(of_step, 4 * a + b + 1))
    as_text = total(characters) + total(steps) + math.log2(4)  # any kind can come first
    return as_text - n * F.log2(F.char_length(_alphabet(run))) - math.log2(len(ALPHABETS))


def randomness(run: Column) -> Column:
    """0 to 1: how well a run of characters agrees with random draws from its alphabet; the
    least p-value of the three tests, times three."""
    drawn = F.transform(F.array(F.struct(run.alias("run"), _alphabet(run).alias("letters"))), lambda r: F.transform(
        F.split(r["run"], ""), lambda c: (F.call_function("instr", r["letters"], c) - 0.5) / F.char_length(r["letters"])))

    def battery(v: Column) -> Column:
        n = F.size(v)
        below = [F.size(F.filter(v, lambda x: x < q / 4)) for q in range(5)]
        chi = sum(((b - a - n / 4) * (b - a - n / 4) for a, b in zip(below, below[1:])), F.lit(0.0)) / (n / 4)
        uniform = _tail((F.cbrt(chi / 3) - (1 - 2 / 27)) / (2 / 27)**0.5)  # Wilson-Hilferty, 3 degrees
        pairs = F.zip_with(F.slice(v, F.lit(1), n - 1), F.slice(v, F.lit(2), n - 1), lambda x, y: F.struct(
            F.when((x >= 0.5) != (y >= 0.5), 1.0).otherwise(0.0).alias("turn"), ((x - 0.5) * (y - 0.5)).alias("product")))
        sums = F.aggregate(pairs, F.struct(F.lit(0.0).alias("turn"), F.lit(0.0).alias("product")), lambda a, p: F.struct(
            (a["turn"] + p["turn"]).alias("turn"), (a["product"] + p["product"]).alias("product")))
        runs = 2 * _tail(F.abs(sums["turn"] - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        serial = 2 * _tail(F.abs(sums["product"]) * 12 / F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    return F.transform(drawn, battery)[0]


def secret_spans(documents: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``documents`` (all by default) with ``spans``: known secrets and
    random-looking runs elsewhere, in order.

    Each span has ``start``, ``end`` (exclusive), both in code points, and ``kind``.  A null
    or empty text has none.  All rows are kept; an existing ``spans`` column is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tested = F.transform(matches(text, RUN), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"),
        F.least(F.floor(F.log2(m["end"] - m["start"]) * 2), F.lit(20)).cast("int").alias("size"),
        F.when(randomness(m["found"]) > NOT_RANDOM, F.greatest(F.lit(0), F.least(F.lit(MOST_BITS), F.floor(bits_over_text(m["found"])))))
        .otherwise(0).cast("int").alias("bits")))
    scanned = stored(documents.select(*[c for c in columns or documents.columns if c != "spans"],
                                      known_secrets(text).alias("spans"), tested.alias("_runs")), "secret-candidates")

    # At most 12 length classes x 61 numbers of bits, however long the table is.
    tally = scanned.select(F.explode("_runs").alias("r")).groupBy("r.size", "r.bits").agg(F.count(F.lit(1)).alias("n"))
    above, size = Window.partitionBy("size").orderBy(F.desc("bits")), Window.partitionBy("size")
    false_share = F.pow(F.lit(2.0), -F.col("bits")) * F.sum("n").over(size) / F.sum("n").over(above)
    limits = (tally.withColumn("false_share", false_share).filter(F.col("false_share") <= FALSE_SHARE)
              .groupBy("size").agg(F.min("bits").alias("least")).collect())
    least = F.create_map(*[F.lit(x) for row in limits for x in row]).cast("map<int,int>")
    fresh = F.filter("_runs", lambda r: (r["bits"] >= least[r["size"]]) & ~F.exists(
        "spans", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    added = F.transform(fresh, lambda r: F.struct(r["start"].alias("start"), F.lit(len(KINDS)).alias("rank"),
                                                  r["end"].alias("end"), F.lit("random").alias("kind")))
    return scanned.withColumn("spans", F.array_sort(F.concat("spans", added.cast(f"array<{SPAN}>")))).drop("_runs")


def without_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping ones by one."""
    def step(done: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["text"]).otherwise(
            F.concat(done["text"], between, F.lit(mask))).alias("text"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))))
    return (secret_spans(documents).withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
            .select(documents.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of known forms, a digest of their spans, all spans."""
    found = secret_spans(table(spark, folder, "documents"), ["doc_id"])
    known = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
