"""Market statistics over cleaned listings.

Summary statistics, the building-type table, correlations, trends, histograms,
top locations, pick-list values and typical attributes.  All are grouped
aggregates with map-side partial aggregation; medians are exact and average
the two middle values.  Ties in ordered reports are broken by first sighting
(smallest ``seq``), never by name, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numbers import to_number

STAT_COLUMNS = ("price", "area_m2", "land_m2", "price_per_m2", "year_built")


def describe_listings(market: DataFrame, cols=STAT_COLUMNS, year_floor: int = 1900) -> DataFrame:
    """Long table of n, min, max, mean, median and sample deviation per column.

    Years count only above ``year_floor``; columns with no value are omitted.
    One aggregate computes every column in a single pass.
    """
    def value(c):
        v = F.col(c).cast("double")
        return F.when(v > year_floor, v) if c == "year_built" else v

    aggs = []
    for c in cols:
        v = value(c)
        aggs.append(F.struct(
            F.lit(c).alias("column"), F.count(v).alias("n"), F.min(v).alias("min"),
            F.max(v).alias("max"), F.avg(v).alias("mean"), F.median(v).alias("median"),
            F.when(F.count(v) == 1, F.lit(0.0)).otherwise(F.stddev_samp(v)).alias("stddev")))
    return (market.agg(F.array(*aggs).alias("_s"))
            .select(F.inline("_s"))
            .filter(F.col("n") > 0))


def building_type_summary(market: DataFrame) -> DataFrame:
    """Count, share, mean and median price per building type; blank types are '?'."""
    grouped = (market.groupBy(F.coalesce(F.col("building_type"), F.lit("?")).alias("building_type"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
                    F.median("price").alias("median_price"), F.min("seq").alias("_first")))
    # One row per building type: the global windows below see only the groups.
    total = Window.partitionBy(F.lit(1))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("n"), "_first")
    return grouped.select(
        "building_type", F.row_number().over(order).alias("rank"), "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(total)).alias("share"),
        "mean_price", "median_price")


def segment_summary(base: DataFrame) -> DataFrame:
    """Rows and median price per (region, category), values as stored."""
    return (base.groupBy("region", "category")
            .agg(F.count(F.lit(1)).alias("n"), F.median("price").alias("median_price")))


def strength_label(r):
    a = F.abs(r)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(a > 0.4, "moderate").when(a > 0.2, "weak-moderate")
            .when(a > 0.05, "weak").otherwise("none"))


def pearson(x, y):
    """Pearson r over complete pairs; null for a zero variance (no division error)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def price_correlations(market: DataFrame, cols=("area_m2", "land_m2", "year_built", "price_per_m2"),
                       min_pairs: int = 4) -> DataFrame:
    """Pearson r of price with each column, with a strength label and sign."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        n = F.regr_count(F.col("price"), x)
        r = F.when((n >= min_pairs) & (F.regr_sxx(F.col("price"), x) > 0)
                   & (F.regr_syy(F.col("price"), x) > 0), pearson(x, F.col("price")))
        aggs.append(F.struct(F.lit(c).alias("x"), n.alias("n"), r.alias("r")))
    return (market.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))
            .select("x", "n", "r", strength_label(F.col("r")).alias("strength"),
                    F.signum("r").cast("int").alias("sign")))


def price_trend(market: DataFrame, year_floor: int = 1900) -> DataFrame:
    """Least-squares line of price on area and on year, with r and both medians."""
    def one(c, keep):
        x = F.when(keep, F.col(c).cast("double"))
        y = F.when(x.isNotNull(), F.col("price"))
        n = F.regr_count(y, x)
        sxx = F.regr_sxx(y, x)
        slope = F.when(sxx > 0, F.regr_slope(y, x)).otherwise(F.lit(0.0))
        intercept = F.when(sxx > 0, F.regr_intercept(y, x)).otherwise(F.avg(y))
        r = F.when((n >= 2) & (sxx > 0) & (F.regr_syy(y, x) > 0), pearson(x, y))
        return F.struct(F.lit(c).alias("x"), n.alias("n"), F.when(n > 0, slope).alias("slope"),
                        intercept.alias("intercept"), r.alias("r"),
                        F.median(x).alias("median_x"), F.median(y).alias("median_price"))
    area = one("area_m2", F.col("area_m2").isNotNull())
    year = one("year_built", F.col("year_built") > year_floor)
    return market.agg(F.array(area, year).alias("_s")).select(F.inline("_s"))


def histogram(df: DataFrame, col: str, bins: int, prefix: str = "price", median: bool = True) -> DataFrame:
    """Equal-width bins from min to max, empty bins included; the max falls in the last.

    The bounds are one aggregate row; every value is binned with ``floor`` and
    ``least`` (``width_bucket`` would put the maximum in an extra bin), counts
    are combined map-side and joined to the full bin sequence.  Leave ``median`` out for
    values that hardly repeat, such as prediction errors.
    """
    v = F.col(col).cast("double")
    middle = [F.median(v).alias(f"median_{prefix}")] if median else []
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.avg(v).alias(f"mean_{prefix}"), *middle).first()
    names = [f"mean_{prefix}", f"median_{prefix}"][:1 + median]
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], ", ".join(["bin int, lo double, hi double, n bigint", *[f"{c} double" for c in names]]))
    w = ((lo + 1 if hi == lo else hi) - lo) / bins
    counts = (df.filter(v.isNotNull())
              .select(F.least(F.floor((v - lo) / w), F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    frame = df.sparkSession.range(0, bins, 1, 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * w).alias("lo"), (F.lit(lo) + (F.col("bin") + 1) * w).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *[F.lit(stats[c]).alias(c) for c in names]))


def category_values(base_labeled: DataFrame) -> DataFrame:
    """Sorted distinct non-blank building types and places, for pick lists."""
    kinds = base_labeled.select(F.explode(F.array(
        F.struct(F.lit("building_type").alias("kind"), F.col("building_type").alias("value")),
        F.struct(F.lit("place").alias("kind"), F.col("place").alias("value")))).alias("_k"))
    return (kinds.select("_k.kind", "_k.value").filter(F.col("value").isNotNull())
            .distinct().orderBy("kind", "value"))


def typical_property(base: DataFrame, year_floor: int = 1900) -> DataFrame:
    """Default form values: rounded medians of area, land, year and rooms."""
    rooms = to_number("rooms")
    return base.agg(
        F.coalesce(F.bround(F.median("area_m2"), 0), F.lit(150.0)).alias("area_m2"),
        F.coalesce(F.bround(F.median("land_m2"), 0), F.lit(500.0)).alias("land_m2"),
        F.coalesce(F.floor(F.median(F.when(F.col("year_built") > year_floor, F.col("year_built")))),
                   F.lit(1990)).cast("int").alias("year_built"),
        F.coalesce(F.bround(F.median(rooms), 1), F.lit(4.0)).alias("rooms"))


def top_locations_by_count(market: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` non-blank locations with most listings; ties go to the first seen."""
    grouped = (market.filter(F.col("location").isNotNull())
               .groupBy("location")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
                    F.median("price").alias("median_price"), F.min("seq").alias("_first")))
    top = grouped.orderBy(F.desc("n"), "_first").limit(k)
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("n"), "_first")
    return top.select(F.row_number().over(order).alias("rank"), "location", "n",
                      "mean_price", "median_price")


def top_locations_by_median(market: DataFrame, k: int = 12, min_n: int = 2,
                            later_first: bool = True) -> DataFrame:
    """The ``k`` dearest locations by median price among those with ``min_n`` rows.

    With ``later_first`` equal medians go to the location first seen later, as
    the market report's tail of an ascending sort does.
    """
    grouped = (market.filter(F.col("location").isNotNull())
               .groupBy("location")
               .agg(F.count(F.lit(1)).alias("n"), F.median("price").alias("median_price"),
                    F.min("seq").alias("_first"))
               .filter(F.col("n") >= min_n))
    tie = F.desc("_first") if later_first else F.asc("_first")
    top = grouped.orderBy(F.desc("median_price"), tie).limit(k)
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("median_price"), tie)
    return top.select(F.row_number().over(order).alias("rank"), "location", "n", "median_price")
