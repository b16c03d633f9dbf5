"""Connected components of a link table, and even groups for pairwise work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import release_scratch, scratch_path


def connected_components(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, self-links
    and nulls do not matter.  Returns ``node`` and ``component``; nodes without a
    link to another node are absent.

    Alternates the large-star and small-star steps: each node passes its smallest
    neighbour on to its larger, then its smaller neighbours, until every tree is a
    star around its smallest node.  Neighbour lists are never gathered: a step is
    one aggregate of minima and one join, whose hot keys adaptive execution splits.
    Each round is written to the shared folder, so lineage stays one round long.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before, last = None, None
    for _ in range(max_rounds):
        path = scratch_path(spark, "stars")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        if last:
            release_scratch(spark, [last])
        last = path
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").distinct())
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(root, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(root.select("u", "m")).distinct())
    raise RuntimeError(f"links did not settle within {max_rounds} rounds")


def spread_groups(members: DataFrame, key: str, most: int) -> DataFrame:
    """Split groups of more than ``most`` members so that every pair still meets somewhere.

    A group of n members is cut into ceil(n / most) blocks, and each pair of blocks
    becomes a group of its own.  Adds ``block`` (the member's own block) and
    ``low``, ``high`` (the two blocks that meet); group by ``key, low, high``.
    Smaller groups stay as they are, with block 0.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(most)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(*[F.col(c) for c in members.columns if c != key]), F.col("_blocks")).cast("int")
    return (members.join(sizes, key).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))
