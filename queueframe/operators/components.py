"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
import pyspark.sql.functions as F

from queueframe.session import scratch_dir


def _written(links: DataFrame) -> DataFrame:
    """``links`` as a table in the shared folder: computed once, where ``checkpoint()`` runs the
    job twice, and read back in a few tasks when it is small."""
    path = scratch_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of a two-column table of undirected links;
    ``component`` is the smallest node reachable from ``node``, itself included.

    Alternates large-star and small-star steps until the links no longer change, at which
    point they form one star per component.  The number of steps grows with the logarithm
    of the graph's size, long chains included, and the links never grow in number.  Both
    steps are aggregations with partial minima and plain equi-joins, so a node with very
    many links is combined before the shuffle and its join partition can be split.  There
    is no round limit: the loop ends only with the finished answer.  Links with a null end
    are ignored; a link of a node to itself only makes the node appear.  Each pair of steps
    is written to the shared folder, so a lost executor costs one pair at most.
    """
    a, b = links.columns
    raw = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    raw = _written(raw.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    alone = raw.filter("hi = lo").select("hi")
    edges, seen = raw.filter("hi <> lo"), None
    while True:
        # Comparing a count and a 128-bit sum of hashes compares the whole link sets.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
                          F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, edges = state, _written(_small_star(_large_star(edges)))
    nodes = edges.union(edges.select("lo", "lo")).union(alone.select("hi", "hi")).toDF("node", "component")
    return nodes.groupBy("node").agg(F.min("component").alias("component"))
