"""Queries that type detail-page key/value pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import details as dt
from estatelens.operators.listings import first_seen
from estatelens.plans.sql_common import utrim
from estatelens.sources.tables import adverts, detail_fields

_KEY = utrim("replace(lower(key), ':', '')")
_V = utrim("value")


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Euro prices typed from detail-page price fields."""
    return dt.price_rows(detail_fields(spark, root))


PARSE_PRICES_SQL = f"""
WITH r AS (SELECT detail_id, pos, {_V} AS v FROM detail_fields
           WHERE contains({_KEY}, 'cena') AND NOT contains({_KEY}, 'm2') AND NOT contains({_KEY}, 'm²')),
p AS (SELECT detail_id, pos, CASE WHEN regexp_matches(v, '^[0-9]+(\\.[0-9]+)?$') THEN floor(CAST(v AS DOUBLE))
        ELSE TRY_CAST(nullif(regexp_replace(regexp_replace(v, ',\\d{{1,2}}\\s*\\S*\\s*$', ''), '[^0-9]', '', 'g'), '') AS DOUBLE) END AS a
      FROM r)
SELECT detail_id, pos, CAST(CASE WHEN a > 5000 AND a < 50000000 THEN a END AS DOUBLE) AS price FROM p"""


def parse_areas(spark: SparkSession, root: str) -> DataFrame:
    """Floor and land areas typed from detail-page area fields."""
    return dt.area_rows(detail_fields(spark, root))


_AREA_KEYS = " OR ".join(f"contains({_KEY}, '{w}')" for w in dt.AREA_KEYS)
PARSE_AREAS_SQL = f"""
WITH r AS (SELECT detail_id, pos, regexp_extract(value, '(\\d+(?:[.,]\\d+)?)', 1) AS raw FROM detail_fields
           WHERE {_AREA_KEYS}),
a AS (SELECT detail_id, pos, TRY_CAST(replace(replace(nullif(raw, ''), '.', ''), ',', '.') AS DOUBLE) AS v FROM r)
SELECT detail_id, pos, CASE WHEN v > 0 AND v < 500000 THEN v END AS area_m2 FROM a"""


def parse_years(spark: SparkSession, root: str) -> DataFrame:
    """Construction years typed from detail-page year fields, as of 2026."""
    return dt.year_rows(detail_fields(spark, root), 2026)


_YEAR_KEYS = " OR ".join(f"contains({_KEY}, '{w}')" for w in dt.YEAR_KEYS)
PARSE_YEARS_SQL = f"""
WITH r AS (SELECT detail_id, pos, TRY_CAST(nullif(regexp_extract(value, '(?:^|[^0-9])((?:19|20)[0-9]{{2}})(?:[^0-9]|$)', 1), '') AS INTEGER) AS y
           FROM detail_fields WHERE {_YEAR_KEYS})
SELECT detail_id, pos, CASE WHEN y <= 2028 THEN y END AS year_built FROM r"""


def pivot_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row of typed listing fields per detail page."""
    return dt.pivot_attributes(detail_fields(spark, root), 2026)


def fill_gaps_from_details(spark: SparkSession, root: str) -> DataFrame:
    """Stored adverts with missing attributes filled from their detail pages."""
    return dt.fill_gaps(first_seen(adverts(spark, root), ["seq", *dt.FILLED_FIELDS]), detail_fields(spark, root))
