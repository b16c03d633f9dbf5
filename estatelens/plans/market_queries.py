"""Market-report queries over the stored adverts table.

Each function takes a session and the folder holding the tables and returns
the result DataFrame.  The ``*_SQL`` constants restate the same results in
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import market as mk
from estatelens.operators.listings import (first_seen, market_price_per_m2, market_rows,
                                           with_clean_labels)
from estatelens.plans.sql_common import BASE_ROWS_SQL, MARKET_ROWS_SQL, label, with_ctes
from estatelens.sources.tables import adverts

MARKET_COLUMNS = ["seq", "price", "area_m2", "land_m2", "year_built", "building_type",
                  "location", "municipality"]


def _market(spark: SparkSession, root: str, with_ppm: bool = False, cols=None) -> DataFrame:
    rows = market_rows(adverts(spark, root), cols or MARKET_COLUMNS)
    return market_price_per_m2(rows) if with_ppm else rows


def top_locations_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The 15 locations with the most market listings, with mean and median price."""
    return mk.top_locations_by_count(_market(spark, root, cols=["seq", "price", "location"]), 15)


TOP_LOCATIONS_BY_COUNT_SQL = with_ctes(MARKET_ROWS_SQL, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_seq) AS INTEGER) AS rank, location, n,
       mean_price, median_price
FROM (SELECT location, count(*) AS n, avg(price) AS mean_price, median(price) AS median_price,
             min(seq) AS first_seq
      FROM market WHERE location IS NOT NULL GROUP BY location)
ORDER BY n DESC, first_seq LIMIT 15""")


def top_locations_by_median(spark: SparkSession, root: str) -> DataFrame:
    """The 12 dearest locations by median market price among those with two listings."""
    return mk.top_locations_by_median(_market(spark, root, cols=["seq", "price", "location"]), 12, 2, later_first=True)


TOP_LOCATIONS_BY_MEDIAN_SQL = with_ctes(MARKET_ROWS_SQL, """
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, first_seq DESC) AS INTEGER) AS rank,
       location, n, median_price
FROM (SELECT location, count(*) AS n, median(price) AS median_price, min(seq) AS first_seq
      FROM market WHERE location IS NOT NULL GROUP BY location HAVING count(*) >= 2)
ORDER BY median_price DESC, first_seq DESC LIMIT 12""")


def describe_listings(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of price, area, land, price per m² and year of the market rows."""
    return mk.describe_listings(_market(spark, root, True, ["seq", "price", "area_m2", "land_m2", "year_built"]))


def _describe_sql() -> str:
    parts = []
    for c in ["price", "area_m2", "land_m2", "price_per_m2", "year_built"]:
        v = f"CAST({c} AS DOUBLE)" if c != "year_built" else "CAST(CASE WHEN year_built > 1900 THEN year_built END AS DOUBLE)"
        parts.append(f"""SELECT '{c}' AS "column", count({v}) AS n, min({v}) AS min, max({v}) AS max,
  avg({v}) AS mean, median({v}) AS median,
  CASE WHEN count({v}) = 1 THEN 0.0 ELSE stddev_samp({v}) END AS stddev FROM market_ppm""")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE n > 0"


DESCRIBE_LISTINGS_SQL = with_ctes(MARKET_ROWS_SQL, _describe_sql())


def building_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listings per building type with share and mean and median price."""
    return mk.building_type_summary(_market(spark, root, cols=["seq", "price", "building_type"]))


BUILDING_TYPE_SUMMARY_SQL = with_ctes(MARKET_ROWS_SQL, """
SELECT building_type, CAST(row_number() OVER (ORDER BY n DESC, first_seq) AS INTEGER) AS rank, n,
       100.0 * n / sum(n) OVER () AS share, mean_price, median_price
FROM (SELECT coalesce(building_type, '?') AS building_type, count(*) AS n, avg(price) AS mean_price,
             median(price) AS median_price, min(seq) AS first_seq
      FROM market GROUP BY 1)""")


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listings and median price per region and category of the base rows."""
    return mk.segment_summary(first_seen(adverts(spark, root), ["seq", "region", "category", "price"]))


SEGMENT_SUMMARY_SQL = with_ctes(BASE_ROWS_SQL, """
SELECT region, category, count(*) AS n, median(price) AS median_price FROM base GROUP BY 1, 2""")


def price_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of price with area, land, year and price per m²."""
    return mk.price_correlations(_market(spark, root, True, ["seq", "price", "area_m2", "land_m2", "year_built"]))


def _corr_sql() -> str:
    parts = []
    for c in ["area_m2", "land_m2", "year_built", "price_per_m2"]:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(f"""SELECT '{c}' AS x, regr_count(price, {x}) AS n,
  CASE WHEN regr_count(price, {x}) >= 4 AND regr_sxx(price, {x}) > 0 AND regr_syy(price, {x}) > 0
       THEN regr_sxy(price, {x}) / sqrt(regr_sxx(price, {x}) * regr_syy(price, {x})) END AS r
  FROM market_ppm""")
    return ("SELECT x, n, r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.4 THEN 'moderate' "
            "WHEN abs(r) > 0.2 THEN 'weak-moderate' WHEN abs(r) > 0.05 THEN 'weak' ELSE 'none' END "
            "AS strength, CAST(sign(r) AS INTEGER) AS sign FROM (" + "\nUNION ALL\n".join(parts) + ")")


PRICE_CORRELATIONS_SQL = with_ctes(MARKET_ROWS_SQL, _corr_sql())


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares lines of price on area and on construction year."""
    return mk.price_trend(_market(spark, root, cols=["seq", "price", "area_m2", "year_built"]))


PRICE_TREND_SQL = with_ctes(MARKET_ROWS_SQL + """,
pts AS (
  SELECT 'area_m2' AS x, CAST(area_m2 AS DOUBLE) AS xv, price FROM market WHERE area_m2 IS NOT NULL
  UNION ALL
  SELECT 'year_built', CAST(year_built AS DOUBLE), price FROM market WHERE year_built > 1900)""", """
SELECT x, count(*) AS n,
  CASE WHEN regr_sxx(price, xv) > 0 THEN regr_slope(price, xv) ELSE 0.0 END AS slope,
  CASE WHEN regr_sxx(price, xv) > 0 THEN regr_intercept(price, xv) ELSE avg(price) END AS intercept,
  CASE WHEN count(*) >= 2 AND regr_sxx(price, xv) > 0 AND regr_syy(price, xv) > 0
       THEN regr_sxy(price, xv) / sqrt(regr_sxx(price, xv) * regr_syy(price, xv)) END AS r,
  median(xv) AS median_x, median(price) AS median_price
FROM pts GROUP BY x""")


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of market prices with the mean and median."""
    return mk.histogram(_market(spark, root, cols=["seq", "price"]).select("price"), "price", 20, prefix="price")


PRICE_HISTOGRAM_SQL = with_ctes(MARKET_ROWS_SQL + """,
st AS (SELECT min(price) AS lo, CASE WHEN max(price) = min(price) THEN min(price) + 1 ELSE max(price) END AS hi,
              avg(price) AS mean_price, median(price) AS median_price FROM market),
w AS (SELECT *, (hi - lo) / 20 AS w FROM st),
b AS (SELECT CAST(least(floor((price - lo) / w), 19) AS INTEGER) AS bin, count(*) AS n
      FROM market, w GROUP BY 1)""", """
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lo, lo + (g.bin + 1) * w AS hi,
       coalesce(b.n, 0) AS n, mean_price, median_price
FROM w, range(20) g(bin) LEFT JOIN b ON b.bin = g.bin""")


def category_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct building types and places of the base rows, for pick lists."""
    base = with_clean_labels(first_seen(adverts(spark, root),
                                        ["seq", "building_type", "location", "municipality"]))
    return mk.category_values(base)


CATEGORY_VALUES_SQL = with_ctes(BASE_ROWS_SQL, f"""
SELECT DISTINCT 'building_type' AS kind, {label('building_type')} AS value FROM base
  WHERE {label('building_type')} IS NOT NULL
UNION
SELECT DISTINCT 'place', coalesce({label('municipality')}, {label('location')}) FROM base
  WHERE coalesce({label('municipality')}, {label('location')}) IS NOT NULL""")


def typical_property(spark: SparkSession, root: str) -> DataFrame:
    """Default valuation-form attributes: medians over all base rows."""
    return mk.typical_property(first_seen(adverts(spark, root),
                                          ["seq", "area_m2", "land_m2", "year_built", "rooms"]))


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Market-profile cleaning with area nulled outside (0, 5,000) and price per m² recomputed."""
    full = market_rows(adverts(spark, root), ["seq", "url", "price", "area_m2", "land_m2",
                                              "year_built", "building_type", "location"])
    full = full.withColumn("area_m2", F.when(F.col("area_m2") > 0, F.col("area_m2")))
    return market_price_per_m2(full).select("seq", "url", "price", "area_m2", "land_m2",
                                            "year_built", "price_per_m2", "building_type", "location")


CLEAN_LISTINGS_SQL = with_ctes(MARKET_ROWS_SQL, """
SELECT seq, url, price, CASE WHEN area_m2 > 0 THEN area_m2 END AS area_m2, land_m2, year_built,
       CASE WHEN area_m2 > 0 AND round(price / area_m2, 2) > 100 AND round(price / area_m2, 2) < 25000
            THEN round(price / area_m2, 2) END AS price_per_m2, building_type, location
FROM market""")


def filter_building_types(spark: SparkSession, root: str,
                          types=("Samostojna", "dvojček ")) -> DataFrame:
    """Market rows whose building type is in ``types``, ignoring case and padding."""
    from estatelens.operators.filters import filter_building_types as keep_types
    return keep_types(_market(spark, root, cols=["seq", "price", "building_type"]), list(types)).select(
        "seq", "building_type", "price")


FILTER_BUILDING_TYPES_SQL = with_ctes(MARKET_ROWS_SQL, """
SELECT seq, building_type, price FROM market
WHERE lower(building_type) IN ('samostojna', 'dvojček')""")
