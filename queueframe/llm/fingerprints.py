"""Fingerprints of texts that can be added and subtracted: a homomorphic multiset hash.

Every paragraph (line) of a text is hashed to a vector of 128 numbers, and the fingerprint of
the text is the sum of these vectors, each component modulo 2**32.  So the order of paragraphs
does not matter, a paragraph is put in or taken out by adding or subtracting its vector, and the
fingerprint of two texts together is the sum of theirs.

A paragraph's vector counts, per component, how many of its parts hash to a one there; its parts
are the paragraph as a whole and each pair of neighbouring words.  The whole paragraph makes
different texts differ (two texts that differ in one paragraph agree with a chance of 2**-128),
the pairs let edited paragraphs stay alike, so the distance of two fingerprints tells how much
of two texts is the same.  Everything is column expressions and one aggregation.
"""

from __future__ import annotations

from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

# A fingerprint is an array of 65 numbers: how many parts were counted, then 64 numbers that hold
# two components each, in their upper and lower 32 bits.
WORDS = 64
_PAIR = (1 << 32) | 1
_LOW = (1 << 32) - 1


def _word_pairs(paragraph: Column) -> Column:
    """The parts of a paragraph: itself, then its neighbouring words."""
    words = F.split(paragraph, " ")
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))
    return F.concat(F.array(F.struct(paragraph.alias("a"), F.lit(None).cast("string").alias("b"))), pairs)


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` of all texts that share their keys.

    Several rows with the same keys (nulls equal) are parts of one text, so a repeated row counts
    twice.  A null text is an empty one; an empty text is one empty paragraph.  Other columns are
    ignored.  A table that is already partitioned by one of the keys is not shuffled; otherwise
    only sums are.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_line"))
    parts = lines.select(*keys, F.inline(_word_pairs(F.col("_line"))).alias("_a", "_b"))
    hashed = parts.select(*keys, F.xxhash64("_a", "_b").alias("_x"), F.xxhash64("_b", "_a", F.lit(1)).alias("_y"))
    sums = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_PAIR))).alias(f"_{h[1]}{i}") for h in ("_x", "_y") for i in range(32)]
    summed = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *sums)
    return summed.select(*keys, F.array("_n", *[f"_{h}{i}" for h in "xy" for i in range(32)]).alias("fingerprint"))


def _by_component(a: Column, b: Column, step) -> Column:
    """Both halves of every number combined on their own, modulo 2**32."""
    def both(x: Column, y: Column) -> Column:
        high = step(F.shiftrightunsigned(x, 32), F.shiftrightunsigned(y, 32)).bitwiseAND(F.lit(_LOW))
        return F.shiftleft(high, 32).bitwiseOR(step(x.bitwiseAND(F.lit(_LOW)), y.bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW)))
    return F.zip_with(a, b, both)


def added(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return _by_component(a, b, lambda x, y: x + y)


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of a text ``a`` without the paragraphs of ``b``."""
    return _by_component(a, b, lambda x, y: x - y)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each number."""
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, judged by their fingerprints alone.

    Reading ones as +1 and zeros as -1, the squared length of a fingerprint estimates how many
    parts a text has and that of a difference how many are in one text only.  The result is twice
    the shared parts over all parts, with a standard error of about 0.09.  Equal fingerprints give 1.
    """
    def signed(x: Column, n: Column) -> list[Column]:
        return [(F.shiftrightunsigned(x, 32) * 2 - n).cast("double"), (x.bitwiseAND(F.lit(_LOW)) * 2 - n).cast("double")]

    pairs = F.zip_with(F.slice(a, 2, WORDS), F.slice(b, 2, WORDS), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    n, m = F.get(a, F.lit(0)), F.get(b, F.lit(0))

    def step(total: Column, p: Column) -> Column:
        u, v = signed(p["x"], n), signed(p["y"], m)
        return F.struct((total["shared"] + u[0] * v[0] + u[1] * v[1]).alias("shared"),
                        (total["all"] + reduce(lambda s, c: s + c * c, u + v, F.lit(0.0))).alias("all"))

    total = F.aggregate(pairs, F.struct(F.lit(0.0).alias("shared"), F.lit(0.0).alias("all")), step,
                        lambda t: F.when(t["all"] > 0, 2 * t["shared"] / t["all"]).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), total)))
