"""Column-typing operators over stored advert rows, one output row per ``seq``.

They re-type the free text that adverts are stored with: URLs, locations,
energy classes, room counts, price per m², labels and model features.  Each is
a projection of native expressions, so the whole job is one scan and one
map-side-combined de-duplication of replayed copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import energy_score, round_half_up, to_number
from estatelens.functions.text import canonical_url, clean_label, location_from_title
from estatelens.operators.listings import distinct_rows

ATTRIBUTE_LAYOUT = ["building_type", "area_m2", "year_built", "energy_class", "location",
                    "land_m2", "rooms", "url"]


def add_price_per_m2(adverts: DataFrame, bounds=(100.0, 25_000.0)) -> DataFrame:
    """Recomputed price per m² (``ppm``), the market-plausible value and a stale flag."""
    rows = distinct_rows(adverts, ["price", "area_m2", "price_per_m2"])
    ppm = F.when(F.col("area_m2") > 0, round_half_up(F.col("price") / F.col("area_m2"), 2))
    lo, hi = bounds
    return (rows.withColumn("ppm", ppm)
            .select("seq", "ppm",
                    F.when((F.col("ppm") > lo) & (F.col("ppm") < hi), F.col("ppm")).alias("ppm_market"),
                    F.coalesce(F.abs(F.col("price_per_m2") - F.col("ppm")) > 0.01, F.lit(False))
                    .alias("stored_differs")))


def canonicalize_urls(adverts: DataFrame) -> DataFrame:
    """Trimmed URL with a trailing slash (``url_canon``); null when blank."""
    return distinct_rows(adverts, ["url"]).select("seq", canonical_url("url").alias("url_canon"))


def coerce_numbers(adverts: DataFrame, col: str = "rooms", out: str = "rooms_n") -> DataFrame:
    """Free-text number as a double: ',' read as '.', anything not plain and finite null."""
    return distinct_rows(adverts, [col]).select("seq", to_number(col).alias(out))


def derive_location(adverts: DataFrame) -> DataFrame:
    """Title up to its first comma, trimmed and title-cased (``location_derived``)."""
    return distinct_rows(adverts, ["title"]).select(
        "seq", location_from_title("title").alias("location_derived"))


def score_energy_class(adverts: DataFrame) -> DataFrame:
    """Ordinal energy score, A+ = 8 down to G = 1 (``energy_score``)."""
    return distinct_rows(adverts, ["energy_class"]).select(
        "seq", energy_score("energy_class").alias("energy_score"))


def normalize_labels(adverts: DataFrame) -> DataFrame:
    """Trimmed labels, the grouping ``place`` and the report and v2 type labels."""
    rows = distinct_rows(adverts, ["building_type", "location", "municipality"])
    bt, loc, mun = clean_label("building_type"), clean_label("location"), clean_label("municipality")
    return rows.select("seq", bt.alias("building_type"), loc.alias("location"),
                       mun.alias("municipality"), F.coalesce(mun, loc).alias("place"),
                       F.coalesce(bt, F.lit("?")).alias("type_report"),
                       F.coalesce(bt, F.lit("Drugo")).alias("type_v2"))


def project_attributes(adverts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Projection to the eight-column attribute layout; absent columns are null."""
    cols = columns or ATTRIBUTE_LAYOUT
    present = [c for c in cols if c in adverts.columns]
    rows = distinct_rows(adverts, present)
    return rows.select("seq", *[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                                for c in cols])


def derive_features(adverts: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Age (0..200, else null), ln(1 + area) and ln(1 + land) with missing land as 0."""
    rows = distinct_rows(adverts, ["year_built", "area_m2", "land_m2"])
    age = F.lit(as_of_year) - F.col("year_built")
    land = F.coalesce(F.col("land_m2"), F.lit(0.0))
    return rows.select(
        "seq",
        F.when(age.between(0, 200), age).cast("int").alias("age"),
        F.when(F.col("area_m2") >= 0, F.log1p("area_m2")).alias("log_area"),
        F.when(land >= 0, F.log1p(land)).alias("log_land"))
