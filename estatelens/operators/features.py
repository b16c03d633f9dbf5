"""Feature engineering: imputers, category encoders, price indices and scaling.

Operators that learn something take a ``train`` frame to learn from and a
``df`` frame to apply to.  What they learn is a small table (one row per
category, or one row of statistics), which is joined back with a broadcast
hint only where its size is bounded by the number of categories.  Ties in
rankings go to the category met first in training order, never to its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.ranking import exact_median, exact_medians


def impute_median(train: DataFrame, df: DataFrame, cols: list[str], fallback: float = 0.0) -> DataFrame:
    """Fill nulls of ``cols`` with the training medians, or ``fallback`` for all-null columns."""
    # One aggregate row, whatever the size of ``train``.
    med = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols]).first()
    out = df
    for c in cols:
        fill = F.lit(float(med[c]) if med[c] is not None else float(fallback))
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), fill))
    return out


def impute_group_median(train: DataFrame, df: DataFrame, col: str = "rooms_n", by: str = "building_type",
                        out: str = "rooms_filled") -> DataFrame:
    """Fill ``col`` with the median of its ``by`` group; a null group takes the global median.

    A non-null group without any value stays null.
    """
    group_med = (train.filter(F.col(by).isNotNull()).groupBy(by)
                 .agg(F.median(col).alias("_group_med")))
    global_med = train.agg(F.median(col)).scalar()
    joined = df.join(group_med, by, "left")
    filled = F.coalesce(F.col(col), F.when(F.col(by).isNotNull(), F.col("_group_med")).otherwise(global_med))
    return joined.withColumn(out, filled).drop("_group_med")


def _category_codes(train: DataFrame, cat: str, order: list) -> DataFrame:
    # One row per category: the window sees only the grouped categories.
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return train.withColumn("_code", (F.row_number().over(w) - 1).cast("int"))


def frequency_codes(train: DataFrame, cat: str, tie: list[str] = ("price", "seq")) -> DataFrame:
    """Code per category: 0-based rank by descending count, ties to the first met."""
    grouped = train.groupBy(cat).agg(F.count(F.lit(1)).alias("_n"),
                                     F.min(F.struct(*tie)).alias("_first"))
    return _category_codes(grouped, cat, [F.desc("_n"), F.asc("_first")]).select(cat, "_code")


def encode_by_frequency(train: DataFrame, df: DataFrame, cat: str, out: str,
                        tie: list[str] = ("price", "seq")) -> DataFrame:
    """Add ``out``: the category's frequency code in ``train``; unseen categories get 0."""
    codes = frequency_codes(train, cat, list(tie))
    return (df.join(codes, df[cat].eqNullSafe(codes[cat]), "left").drop(codes[cat])
            .withColumn(out, F.coalesce(F.col("_code"), F.lit(0))).drop("_code"))


def median_price_codes(train: DataFrame, cat: str, tie: list[str] = ("price", "seq")) -> DataFrame:
    """Code per non-null category: 0-based rank by ascending median price."""
    grouped = (train.filter(F.col(cat).isNotNull()).groupBy(cat)
               .agg(F.median("price").alias("_med"), F.min(F.struct(*tie)).alias("_first")))
    return _category_codes(grouped, cat, [F.asc("_med"), F.asc("_first")]).select(cat, "_code")


def encode_by_median_price(train: DataFrame, df: DataFrame, cat: str, out: str,
                           tie: list[str] = ("price", "seq")) -> DataFrame:
    """Add ``out``: the category's median-price code; null and unseen get floor(c / 2)."""
    codes = median_price_codes(train, cat, list(tie))
    middle = F.floor(codes.agg(F.count(F.lit(1))).scalar() / 2).cast("int")
    return (df.join(codes, cat, "left")
            .withColumn(out, F.coalesce(F.col("_code"), middle)).drop("_code"))


def target_encode(train: DataFrame, df: DataFrame, cat: str, out: str, smoothing: float = 10.0,
                  target: str = "y") -> DataFrame:
    """Smoothed category mean of ``target``: (n·mean + s·global) / (n + s); others get the global mean."""
    g = train.agg(F.avg(target)).scalar()
    enc = (train.filter(F.col(cat).isNotNull()).groupBy(cat)
           .agg(F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_m")))
    enc = enc.select(cat, ((F.col("_n") * F.col("_m") + F.lit(smoothing) * g)
                           / (F.col("_n") + F.lit(smoothing))).alias("_enc"))
    return (df.join(enc, cat, "left").withColumn(out, F.coalesce(F.col("_enc"), g)).drop("_enc"))


def place_price_index(train: DataFrame, df: DataFrame, place: str = "place",
                      keep_fallback: str | None = None) -> DataFrame:
    """Per place, median price / median area (a ratio of medians); fallback the
    median of price / area.  Adds ``place_index`` and ``place_feature`` = log1p, and
    the fallback itself as ``keep_fallback`` if that is given."""
    idx = (train.filter(F.col(place).isNotNull()).groupBy(place)
           .agg((F.median("price") / F.median("area_m2")).alias("_idx")))
    fallback = F.lit(exact_median(train, F.try_divide(F.col("price"), F.col("area_m2")))).cast("double")
    out = (df.join(idx, place, "left")
           .withColumn("place_index", F.coalesce(F.col("_idx"), fallback)).drop("_idx")
           .withColumn("place_feature", F.log1p("place_index")))
    return out.withColumn(keep_fallback, fallback) if keep_fallback else out


def ratio_index(train: DataFrame, cat: str) -> tuple[DataFrame, float | None]:
    """Median price per m² of each category (``cat``, ``_idx``) and of all rows with an area."""
    found = exact_medians(train, F.when(F.col("area_m2") > 0, F.col("price") / F.col("area_m2")), cat, "_idx")
    overall = found.filter("overall").first()
    return found.filter(~F.col("overall") & F.col(cat).isNotNull()).select(cat, "_idx"), overall["_idx"] if overall else None


def type_price_index(train: DataFrame, df: DataFrame, cat: str = "building_type",
                     default: float = 2_000.0) -> DataFrame:
    """Per type, the median of price / area over rows with area > 0 (a median of
    ratios); fallback the median of all ratios, else ``default``.  Adds
    ``type_index`` and ``type_feature`` = log1p."""
    types, overall = ratio_index(train, cat)
    return (df.join(types, cat, "left")
            .withColumn("type_index", F.coalesce(F.col("_idx"), F.lit(default if overall is None else overall))).drop("_idx")
            .withColumn("type_feature", F.log1p("type_index")))


def fit_scaler(train: DataFrame, cols: list[str]) -> DataFrame:
    """One row with each column's mean and sample deviation (1 when 0 or undefined)."""
    aggs = []
    for c in cols:
        sd = F.stddev_samp(F.col(c).cast("double"))
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}_mean"),
                 F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias(f"{c}_sd")]
    return train.agg(*aggs)


def standardize(train: DataFrame, df: DataFrame, cols: list[str], prefix: str = "z_",
                names: dict[str, str] | None = None) -> DataFrame:
    """Z-scores of ``cols`` with training means and sample deviations."""
    stats = fit_scaler(train, cols).first()
    out = df
    for c in cols:
        name = (names or {}).get(c, prefix + c)
        out = out.withColumn(name, (F.col(c) - F.lit(stats[f"{c}_mean"])) / F.lit(stats[f"{c}_sd"]))
    return out


def log_target(df: DataFrame, price: str = "price", out: str = "label") -> DataFrame:
    """The models' target: the natural log of the price."""
    return df.withColumn(out, F.log(price))
