"""The listing row sets every report and model starts from.

* base rows: one row per canonical advert URL, the first one seen (smallest
  ``seq``); replayed copies of a run share their ``seq`` and count once;
* market rows: base rows with a plausible price, as the market report uses;
* model rows: the same price rule with implausible attributes nulled;
* training rows: model rows without the cheapest and dearest 5 % by rank;
* v2 rows: the stricter price and area window of the richer model, trimmed
  at the 2 % and 98 % price quantiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import canonical_url, clean_label
from estatelens.functions.numbers import round_half_up
from estatelens.operators.ranking import trim_by_rank

ADVERT_COLUMNS = ["seq", "run_id", "title", "region", "category", "deal", "location",
                  "municipality", "price", "area_m2", "land_m2", "rooms", "year_built",
                  "energy_class", "price_per_m2", "building_type", "scraped_at", "url",
                  "description"]
LABELS = ("building_type", "location", "municipality")


@dataclass(frozen=True)
class Profile:
    """Cleaning constants of one consumer of the listings."""
    name: str
    price_low: float
    price_high: float
    low_inclusive: bool = False
    high_inclusive: bool = False
    area_null_at: float | None = 5_000.0
    year_floor: int | None = None
    area_window: tuple[float, float] | None = None


MARKET = Profile("market", 5_000, 5_000_000)
MODELS = Profile("models", 5_000, 5_000_000, year_floor=1900)
VALUATION = Profile("valuation", 5_000, 5_000_000, year_floor=1900)
REPORT = Profile("report", 5_000, 5_000_000, year_floor=1900)
V2 = Profile("v2", 10_000, 5_000_000, low_inclusive=True, high_inclusive=True,
             area_null_at=None, area_window=(10.0, 2_000.0))


def distinct_rows(adverts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``seq``: replayed copies are identical, so any copy will do."""
    cols = ["seq"] + [c for c in columns if c != "seq"]
    return adverts.select(*cols).dropDuplicates(["seq"])


def first_seen(adverts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per canonical URL: the row with the smallest ``seq``.

    ``min`` over a struct led by ``seq`` is combined map-side, so a URL seen in
    a third of all rows still leaves each task with one candidate per URL.
    The returned ``url`` is the canonical one; blank URLs are dropped.
    """
    wanted = [c for c in (columns or ADVERT_COLUMNS) if c not in ("seq", "url")]
    keyed = adverts.select(canonical_url("url").alias("_url"), "seq", *wanted)
    first = (keyed.filter(F.col("_url").isNotNull())
             .groupBy("_url")
             .agg(F.min(F.struct("seq", *wanted)).alias("_r")))
    out = first.select(F.col("_r.seq").alias("seq"), *[F.col(f"_r.{c}").alias(c) for c in wanted],
                       F.col("_url").alias("url"))
    order = [c for c in (columns or ADVERT_COLUMNS) if c in out.columns]
    if "url" not in order:
        order.append("url")
    if "seq" not in order:
        order.insert(0, "seq")
    return out.select(*order)


def with_clean_labels(df: DataFrame, labels=LABELS) -> DataFrame:
    """Trim labels of Unicode white space, blank as null, and add ``place``."""
    for c in labels:
        if c in df.columns:
            df = df.withColumn(c, clean_label(c))
    if "municipality" in df.columns and "location" in df.columns:
        df = df.withColumn("place", F.coalesce("municipality", "location"))
    return df


def apply_profile(base: DataFrame, profile: Profile) -> DataFrame:
    """Keep plausible prices and null implausible attributes for ``profile``."""
    p = F.col("price")
    lo = (p >= profile.price_low) if profile.low_inclusive else (p > profile.price_low)
    hi = (p <= profile.price_high) if profile.high_inclusive else (p < profile.price_high)
    df = base.filter(p.isNotNull() & lo & hi)
    if profile.area_window is not None and "area_m2" in df.columns:
        a_lo, a_hi = profile.area_window
        df = df.filter(F.col("area_m2").between(a_lo, a_hi))
    if profile.area_null_at is not None and "area_m2" in df.columns:
        df = df.withColumn("area_m2", F.when(F.col("area_m2") < profile.area_null_at, F.col("area_m2")))
    if profile.year_floor is not None and "year_built" in df.columns:
        df = df.withColumn("year_built", F.when(F.col("year_built") > profile.year_floor, F.col("year_built")))
    return with_clean_labels(df)


def market_price_per_m2(df: DataFrame, bounds=(100.0, 25_000.0)) -> DataFrame:
    """Recompute price per m² to 2 decimals; null unless strictly inside ``bounds``."""
    v = round_half_up(F.try_divide(F.col("price"), F.when(F.col("area_m2") > 0, F.col("area_m2"))), 2)
    lo, hi = bounds
    return df.withColumn("price_per_m2", F.when((v > lo) & (v < hi), v))


def market_rows(adverts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Base rows kept by the market profile, labels cleaned."""
    return apply_profile(first_seen(adverts, columns), MARKET)


def model_rows(adverts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Base rows kept by the models profile, implausible area and year nulled."""
    return apply_profile(first_seen(adverts, columns), MODELS)


def training_rows(adverts: DataFrame, columns: list[str] | None = None,
                  min_rows: int = 0) -> DataFrame:
    """Model rows minus the cheapest and dearest 5 %, ties split by ``seq``."""
    return trim_by_rank(model_rows(adverts, columns), "price", 0.05, min_rows=min_rows)


def trim_by_quantile(df: DataFrame, lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """Keep rows with q(lo) <= price <= q(hi); ties are never split."""
    q = df.agg(F.percentile("price", F.array(F.lit(lo), F.lit(hi))).alias("_q"))
    # One scalar subquery (reused for both ends) instead of a join with the bounds.
    bounds = q.select("_q").scalar()
    return df.filter(F.col("price").between(bounds[0], bounds[1]))


def v2_rows(adverts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Base rows inside the v2 price and area windows, trimmed by price quantiles."""
    return trim_by_quantile(apply_profile(first_seen(adverts, columns), V2))
