"""Connected components of a link table, by alternating large-star and small-star steps.

Each step hangs the neighbours of a vertex onto their smallest member; after a
logarithmic number of steps every component is a star around its smallest vertex.
No step holds a component in one task, and joins can split a vertex with many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id that can be reached.  Links in either direction,
    repeated links and links of a vertex to itself are fine; rows with a null end are
    ignored, and a vertex that only links to itself is not returned.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def with_smallest(edges: DataFrame, of: DataFrame, key: str) -> DataFrame:
        # the repartition lets adaptive execution split the links of a busy vertex
        smallest = of.groupBy(F.col("u").alias(key)).agg(F.min("v").alias("m")).repartition(partitions)
        return edges.join(smallest, key)

    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            edges.select(F.col("low").alias("u"), F.col("low").alias("v")))
        large = (with_smallest(edges, both, "low")
                 .select("high", F.col("m").alias("low")).distinct())
        below = large.select(F.col("high").alias("u"), F.col("low").alias("v"))
        small = with_smallest(large, below, "high")
        edges = (small.select("high", F.col("m").alias("low"))
                 .unionByName(small.filter("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low")))
                 .distinct().checkpoint())
    return (edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()))


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of links and two order-free digests of them, to tell when nothing changes any more."""
    link = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(link), F.sum(link.cast("decimal(20,0)"))).first())
