"""Exact, distributed ranks and the operators built on them.

An unpartitioned window would pull every row into one task.  Instead the rows
are range-partitioned on the full, unique order key (so one heavily repeated
value is still spread over many ranges), sorted inside each range and tagged
with ``monotonically_increasing_id``, which encodes (range, offset).  The tagged
table is written as Parquet to the shared checkpoint folder, which fixes the
ranges and survives lost executors.  Counting rows per range gives a table of a few
thousand offsets at most, which is broadcast back, so every row gets its exact
1-based position without any single task seeing more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import scratch_path

_LOW_BITS = (1 << 33) - 1


def _range_count(df: DataFrame) -> int:
    """Number of ranges: the session's shuffle partition count, sized for the cluster."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def with_position(df: DataFrame, order: list, name: str = "position",
                  ranges: int | None = None) -> DataFrame:
    """Add the exact 1-based position of each row in ``order``.

    ``order`` must make the order total (end it with a unique key) so that the
    result does not depend on partitioning.  The returned frame is read
    back from a Parquet table in the shared folder; it also carries
    ``n_rows``, the total number of rows.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = ranges or _range_count(df)
    # Written as Parquet to the shared folder: the lineage is cut as with a
    # checkpoint, the per-range counts below read only the ``_rid`` column,
    # and later steps read only the columns they use.
    path = scratch_path(spark, "ranked")
    (df.repartitionByRange(n, *cols)
     .sortWithinPartitions(*cols)
     .withColumn("_rid", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    part = F.shiftright(F.col("_rid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    whole = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a few thousand rows at most, so the global window and
    # the broadcast below are bounded whatever the size of the table.
    offsets = (counts
               .withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn("n_rows", F.sum("_cnt").over(whole))
               .drop("_cnt"))
    local = F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_rid", "_part", "_offset"))


def trim_by_rank(df: DataFrame, col: str = "price", frac: float = 0.05, min_rows: int = 0,
                 tie: str = "seq", keep_position: bool = False) -> DataFrame:
    """Drop exactly max(1, floor(n * frac)) rows from each end of (col, tie).

    With fewer than ``min_rows`` rows nothing is dropped.  Ties in ``col`` are
    split by ``tie``, so the count dropped is exact.
    """
    ranked = with_position(df, [col, tie])
    n = F.col("n_rows")
    k = F.greatest(F.lit(1), F.floor(n * F.lit(frac))).cast("bigint")
    keep = (n < F.lit(min_rows)) | ((F.col("position") > k) & (F.col("position") <= n - k))
    out = ranked.filter(keep)
    out = out.drop("n_rows")
    return out if keep_position else out.drop("position")


def stride_sample(df: DataFrame, target: int = 800, order: str = "seq") -> DataFrame:
    """Every k-th row in ``order`` from the first, k = max(1, floor(n / target))."""
    ranked = with_position(df, [order])
    k = F.greatest(F.lit(1), F.floor(F.col("n_rows") / F.lit(target))).cast("bigint")
    return ranked.filter(F.pmod(F.col("position") - 1, k) == 0).drop("position", "n_rows")


def seeded_key(seed: int, key: str = "seq") -> Column:
    """Pseudo-random order key that depends only on the seed and the row key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_train_test(df: DataFrame, frac: float = 0.8, seed: int = 42, key: str = "seq") -> DataFrame:
    """Add ``is_train``: exactly floor(n * frac) rows, chosen by a seeded hash of ``key``."""
    if not 0.0 < frac < 1.0:
        raise ValueError("the training fraction must lie strictly between 0 and 1")
    ranked = with_position(df.withColumn("_shuffle", seeded_key(seed, key)), ["_shuffle", key])
    n_train = F.floor(F.col("n_rows") * F.lit(frac))
    return (ranked.withColumn("is_train", F.col("position") <= n_train)
            .drop("_shuffle", "position", "n_rows"))


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = "seq") -> DataFrame:
    """Add ``fold`` 0..k-1: blocks of floor(n/k) shuffled rows, the last taking the rest."""
    ranked = with_position(df.withColumn("_shuffle", seeded_key(seed + 1, key)), ["_shuffle", key])
    size = F.greatest(F.lit(1), F.floor(F.col("n_rows") / F.lit(k)))
    fold = F.least(F.floor((F.col("position") - 1) / size), F.lit(k - 1)).cast("int")
    return ranked.withColumn("fold", fold).drop("_shuffle", "position", "n_rows")


def upper_cutoff_by_index(df: DataFrame, col: str, q: float = 0.99, tie: str = "seq") -> DataFrame:
    """One-row frame with the element at 0-based index floor(n*q) of sorted ``col``
    (the last element when that index is n)."""
    ranked = with_position(df.select(col, tie), [col, tie])
    idx = F.least(F.floor(F.col("n_rows") * F.lit(q)), F.col("n_rows") - 1) + 1
    return (ranked.filter(F.col("position") == idx)
            .select(F.col(col).alias(f"{col}_cut"), F.col("n_rows").alias(f"{col}_n")))


def running_sum(df: DataFrame, group: str, order: list[str], value: str, name: str,
                ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` up to
    and including this row in ``order`` (which must be unique within a group).

    A window partitioned by ``group`` alone would put a group holding a third of
    all rows into one task.  Instead the rows are range-partitioned on (group,
    order), so a large group spans many ranges; each range sums its own rows,
    and the totals of one row per (range, group) give every range the sum of
    the same group's earlier ranges.
    """
    spark = df.sparkSession
    keys = [F.col(group)] + [F.col(c) for c in order]
    n = ranges or _range_count(df)
    path = scratch_path(spark, "running")
    (df.repartitionByRange(n, *keys)
     .sortWithinPartitions(*keys)
     .withColumn("_rid", F.monotonically_increasing_id())
     .withColumn("_part", F.shiftright(F.col("_rid"), 33))
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    local = Window.partitionBy("_part", group).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (range, group): at most ranges + groups rows.
    offsets = (tagged.groupBy("_part", group).agg(F.sum(value).alias("_tot"))
               .withColumn("_offset", F.sum("_tot").over(earlier))
               .drop("_tot"))
    # Null only while the whole prefix of the group is null, as a window sum is.
    total = F.when(F.col("_offset").isNotNull() | F.col("_local").isNotNull(),
                   F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    return (tagged.withColumn("_local", F.sum(value).over(local))
            .join(offsets, ["_part", group])
            .withColumn(name, total)
            .drop("_rid", "_part", "_local", "_offset"))


def exact_medians(df: DataFrame, value: Column, by: str | None = None, name: str = "median") -> DataFrame:
    """Exact median of ``value`` over all rows and, with ``by``, per category, without one task per category.

    ``F.median`` keeps a category's distinct values in one task.  That suits whole
    prices and years, but ratios hardly ever repeat.  Here equal values are counted
    first, the counts are added up over ranges of values, and the one or two middle
    values are picked, so a category may hold any share of the rows.

    Returns ``by`` (null is a category), ``overall`` and ``name``: a row for every
    category with a value, and one with ``overall`` true if there is any value.
    """
    cat = F.col(by) if by else F.lit(None).cast("string")
    kind = df.select(cat.alias("_by")).schema["_by"].dataType
    counts = (df.select(cat.alias("_by"), value.cast("double").alias("_value")).filter("_value is not null")
              .groupBy("_by", "_value").agg(F.count(F.lit(1)).alias("_n")))
    levels = [F.struct(F.lit(True).alias("overall"), F.lit(None).cast(kind).alias("by"))]
    if by:
        levels.append(F.struct(F.lit(False).alias("overall"), F.col("_by").alias("by")))
    counts = (counts.select(F.explode(F.array(*levels)).alias("_group"), "_value", "_n")
              .groupBy("_group", "_value").agg(F.sum("_n").alias("_n")))
    summed = running_sum(counts, "_group", ["_value"], "_n", "_upto")
    totals = summed.groupBy("_group").agg(F.max("_upto").alias("_all"))
    middle = (2 * F.col("_upto") >= F.col("_all")) & (2 * (F.col("_upto") - F.col("_n")) <= F.col("_all"))
    found = (summed.join(totals, "_group").filter(middle).groupBy("_group")
             .agg(((F.min("_value") + F.max("_value")) / 2).alias(name)))
    return found.select(*([F.col("_group.by").alias(by)] if by else []), "_group.overall", name)


def exact_median(df: DataFrame, value: Column) -> float | None:
    """Exact median of ``value`` over all rows; None without any value."""
    row = exact_medians(df, value).first()
    return row["median"] if row else None
