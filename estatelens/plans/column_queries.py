"""Per-row typing queries over the stored adverts, one row per ``seq``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import columns as cl
from estatelens.plans.sql_common import canon_url, label, utrim, with_ctes
from estatelens.sources.tables import adverts

_DISTINCT = "d AS (SELECT DISTINCT ON (seq) * FROM adverts)"


def add_price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed price per m², its market-plausible value and a stale-value flag."""
    return cl.add_price_per_m2(adverts(spark, root))


ADD_PRICE_PER_M2_SQL = with_ctes(_DISTINCT, """
SELECT seq, ppm, CASE WHEN ppm > 100 AND ppm < 25000 THEN ppm END AS ppm_market,
       coalesce(abs(price_per_m2 - ppm) > 0.01, false) AS stored_differs
FROM (SELECT seq, price_per_m2, CASE WHEN area_m2 > 0 THEN round(price / area_m2, 2) END AS ppm FROM d)""")


def canonicalize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Canonical advert URL per stored row: trimmed, with a trailing slash."""
    return cl.canonicalize_urls(adverts(spark, root))


CANONICALIZE_URLS_SQL = with_ctes(_DISTINCT, f"SELECT seq, {canon_url('url')} AS url_canon FROM d")


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Stored free-text room counts as numbers."""
    return cl.coerce_numbers(adverts(spark, root))


COERCE_NUMBERS_SQL = with_ctes(_DISTINCT, f"""
SELECT seq, CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  AND isfinite(TRY_CAST(s AS DOUBLE)) THEN TRY_CAST(s AS DOUBLE) END AS rooms_n
FROM (SELECT seq, replace({utrim('rooms')}, ',', '.') AS s FROM d)""")


def derive_location(spark: SparkSession, root: str) -> DataFrame:
    """Location derived from an advert title, in title case."""
    return cl.derive_location(adverts(spark, root))


DERIVE_LOCATION_SQL = with_ctes(_DISTINCT, f"""
SELECT seq, CASE WHEN h <> '' THEN array_to_string(list_transform(
         regexp_extract_all(h, '\\pL+|\\PL+'),
         lambda t: CASE WHEN regexp_matches(t, '^\\pL') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END
       AS location_derived
FROM (SELECT seq, {utrim("split_part(title, ',', 1)")} AS h FROM d)""")


def score_energy_class(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal energy score of each advert, A+ best."""
    return cl.score_energy_class(adverts(spark, root))


SCORE_ENERGY_CLASS_SQL = with_ctes(_DISTINCT, f"""
SELECT seq, CAST(CASE upper({utrim('energy_class')}) WHEN 'A+' THEN 8 WHEN 'A' THEN 7 WHEN 'B' THEN 6
  WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 3 WHEN 'F' THEN 2 WHEN 'G' THEN 1 END AS INTEGER)
  AS energy_score FROM d""")


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed labels, the grouping place and the report and v2 type labels."""
    return cl.normalize_labels(adverts(spark, root))


NORMALIZE_LABELS_SQL = with_ctes(_DISTINCT, f"""
SELECT seq, {label('building_type')} AS building_type, {label('location')} AS location,
       {label('municipality')} AS municipality,
       coalesce({label('municipality')}, {label('location')}) AS place,
       coalesce({label('building_type')}, '?') AS type_report,
       coalesce({label('building_type')}, 'Drugo') AS type_v2 FROM d""")


def project_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The master projected to the eight-column attribute layout."""
    return cl.project_attributes(adverts(spark, root))


PROJECT_ATTRIBUTES_SQL = with_ctes(_DISTINCT, """
SELECT seq, building_type, area_m2, year_built, energy_class, location, land_m2, rooms, url FROM d""")


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    """Age and log-scaled size features for every listing, as of 2026."""
    return cl.derive_features(adverts(spark, root), 2026)


DERIVE_FEATURES_SQL = with_ctes(_DISTINCT, """
SELECT seq, CAST(CASE WHEN 2026 - year_built BETWEEN 0 AND 200 THEN 2026 - year_built END AS INTEGER) AS age,
       CASE WHEN area_m2 >= 0 THEN ln(1 + area_m2) END AS log_area,
       CASE WHEN coalesce(land_m2, 0) >= 0 THEN ln(1 + coalesce(land_m2, 0)) END AS log_land FROM d""")
