"""Valuation queries over the request table and the stored adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import valuation as vl
from estatelens.operators.listings import training_rows, v2_rows
from estatelens.plans.sql_common import (BASE_ROWS_SQL, TRAINING_PART_SQL, TRAINING_ROWS_SQL, V2_PART_SQL,
                                         V2_ROWS_SQL, label, utrim, with_ctes)
from estatelens.sources.tables import adverts, valuation_requests

TRAIN_COLUMNS = ["seq", "price", "area_m2", "land_m2", "year_built", "rooms", "energy_class",
                 "building_type", "location", "municipality"]


def _train(spark, root):
    return training_rows(adverts(spark, root), TRAIN_COLUMNS)


def _v2(spark, root):
    return v2_rows(adverts(spark, root), ["seq", "price", "area_m2", "building_type", "location", "municipality"])


def comparables(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics of comparable listings for each valuation request."""
    return vl.comparables(valuation_requests(spark, root), _train(spark, root), 3)


_COMPARABLES_PART = f""",
req AS (SELECT request_id, {label('building_type')} AS bt, {label('place')} AS pl FROM valuation_requests),
tp AS (SELECT building_type, place, count(*) AS n, min(price) AS mn, max(price) AS mx, avg(price) AS av, median(price) AS md
       FROM trimmed WHERE building_type IS NOT NULL AND place IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3),
t AS (SELECT building_type, count(*) AS n, min(price) AS mn, max(price) AS mx, avg(price) AS av, median(price) AS md
      FROM trimmed WHERE building_type IS NOT NULL GROUP BY 1 HAVING count(*) >= 3),
p AS (SELECT place, count(*) AS n, min(price) AS mn, max(price) AS mx, avg(price) AS av, median(price) AS md
      FROM trimmed WHERE place IS NOT NULL GROUP BY 1 HAVING count(*) >= 3),
a AS (SELECT count(*) AS n, min(price) AS mn, max(price) AS mx, avg(price) AS av, median(price) AS md FROM trimmed),
comps AS (
SELECT request_id,
  CASE WHEN tp.n IS NOT NULL THEN 'type_place' WHEN t.n IS NOT NULL THEN 'type' WHEN p.n IS NOT NULL THEN 'place' ELSE 'all' END AS tier,
  coalesce(tp.n, t.n, p.n, a.n) AS n, CASE WHEN tp.n IS NOT NULL THEN tp.mn WHEN t.n IS NOT NULL THEN t.mn WHEN p.n IS NOT NULL THEN p.mn ELSE a.mn END AS min_price,
  CASE WHEN tp.n IS NOT NULL THEN tp.mx WHEN t.n IS NOT NULL THEN t.mx WHEN p.n IS NOT NULL THEN p.mx ELSE a.mx END AS max_price,
  CASE WHEN tp.n IS NOT NULL THEN tp.av WHEN t.n IS NOT NULL THEN t.av WHEN p.n IS NOT NULL THEN p.av ELSE a.av END AS mean_price,
  CASE WHEN tp.n IS NOT NULL THEN tp.md WHEN t.n IS NOT NULL THEN t.md WHEN p.n IS NOT NULL THEN p.md ELSE a.md END AS median_price
FROM req LEFT JOIN tp ON req.bt = tp.building_type AND req.pl = tp.place
LEFT JOIN t ON req.bt = t.building_type LEFT JOIN p ON req.pl = p.place, a)"""
_COMPARABLES_CTES = TRAINING_ROWS_SQL + _COMPARABLES_PART

COMPARABLES_SQL = with_ctes(_COMPARABLES_CTES, "SELECT * FROM comps")


def location_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A location-based reference price and band for each request."""
    return vl.location_benchmark(valuation_requests(spark, root), _v2(spark, root))


_BENCHMARK_PART = f""",
pi AS (SELECT place, median(price) / median(area_m2) AS idx FROM v2 WHERE place IS NOT NULL GROUP BY 1),
g AS (SELECT median(price / area_m2) AS g FROM v2),
bench AS (
  SELECT request_id, CASE WHEN pi.idx > 100 THEN pi.idx ELSE g END AS idx, area_m2
  FROM valuation_requests r LEFT JOIN pi ON {label('r.place')} = pi.place, g)"""
_BENCHMARK_CTES = V2_ROWS_SQL + _BENCHMARK_PART

LOCATION_BENCHMARK_SQL = with_ctes(_BENCHMARK_CTES, """
SELECT request_id, idx, idx * area_m2 AS reference, 0.75 * idx * area_m2 AS low, 1.35 * idx * area_m2 AS high,
       1.05 * idx * area_m2 AS mean FROM bench""")


def complete_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valuation requests with gaps filled from the training listings."""
    return vl.complete_requests(valuation_requests(spark, root), _train(spark, root))


_ROOMS = (f"CASE WHEN regexp_matches(replace({utrim('rooms')}, ',', '.'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
          f"AND isfinite(TRY_CAST(replace({utrim('rooms')}, ',', '.') AS DOUBLE)) THEN TRY_CAST(replace({utrim('rooms')}, ',', '.') AS DOUBLE) END")
_SCORE = (f"CASE upper({utrim('energy_class')}) WHEN 'A+' THEN 8 WHEN 'A' THEN 7 WHEN 'B' THEN 6 WHEN 'C' THEN 5 "
          "WHEN 'D' THEN 4 WHEN 'E' THEN 3 WHEN 'F' THEN 2 WHEN 'G' THEN 1 END")

COMPLETE_REQUESTS_SQL = with_ctes(TRAINING_ROWS_SQL + f""",
tc AS (SELECT building_type AS c, row_number() OVER (ORDER BY median(price), min((price, seq))) - 1 AS code
       FROM trimmed WHERE building_type IS NOT NULL GROUP BY 1),
pc AS (SELECT place AS c, row_number() OVER (ORDER BY median(price), min((price, seq))) - 1 AS code
       FROM trimmed WHERE place IS NOT NULL GROUP BY 1),
d AS (SELECT (SELECT c FROM tc WHERE code = (SELECT floor(count(*) / 2) FROM tc)) AS d_type,
             (SELECT c FROM pc WHERE code = (SELECT floor(count(*) / 2) FROM pc)) AS d_place,
             median(area_m2) AS area, median(land_m2) AS land, median(year_built) AS year,
             median({_ROOMS}) AS rooms, median({_SCORE}) AS energy FROM trimmed)""", f"""
SELECT request_id, coalesce({label('r.building_type')}, d_type) AS building_type,
       coalesce({label('r.place')}, d_place) AS place,
       CASE WHEN area_m2 IS NULL OR area_m2 = 0 THEN area ELSE area_m2 END AS area_m2,
       greatest(CASE WHEN land_m2 IS NULL OR land_m2 = 0 THEN land ELSE land_m2 END, 0.0) AS land_m2,
       CAST(trunc(CASE WHEN year_built IS NULL OR year_built <= 1900 THEN year ELSE year_built END) AS INTEGER) AS year_built,
       CASE WHEN r.rooms IS NULL OR r.rooms = 0 THEN d.rooms ELSE r.rooms END AS rooms,
       CASE WHEN upper({utrim('r.energy_class')}) IN ('A+', 'A', 'B', 'C', 'D', 'E', 'F', 'G') THEN upper({utrim('r.energy_class')})
            ELSE CASE CAST(floor(energy + 0.5) AS INTEGER) WHEN 8 THEN 'A+' WHEN 7 THEN 'A' WHEN 6 THEN 'B' WHEN 5 THEN 'C'
                 WHEN 4 THEN 'D' WHEN 3 THEN 'E' WHEN 2 THEN 'F' WHEN 1 THEN 'G' END END AS energy_class
FROM valuation_requests r, d""")


def complete_requests_v2(spark: SparkSession, root: str) -> DataFrame:
    """Valuation requests as the v2 model reads them: fixed defaults, building age and energy score."""
    rows = v2_rows(adverts(spark, root), TRAIN_COLUMNS)
    return vl.complete_requests_v2(valuation_requests(spark, root), rows).drop("energy_class")


COMPLETE_REQUESTS_V2_SQL = with_ctes(V2_ROWS_SQL, f"""
SELECT request_id, coalesce({label('building_type')}, 'Stanovanje') AS building_type, {label('place')} AS place,
       coalesce(area_m2, 100) AS area_m2, greatest(coalesce(land_m2, 0), 0) AS land_m2,
       coalesce(year_built, 2000) AS year_built,
       CASE WHEN 2026 - coalesce(year_built, 2000) BETWEEN 0 AND 200 THEN 2026 - coalesce(year_built, 2000)
            ELSE coalesce((SELECT median(2026 - year_built) FROM v2 WHERE 2026 - year_built BETWEEN 0 AND 200), 30)
       END::DOUBLE AS age,
       coalesce(rooms, 3) AS rooms,
       CASE upper(coalesce({label('energy_class')}, 'D')) WHEN 'A+' THEN 8 WHEN 'A' THEN 7 WHEN 'B' THEN 6 WHEN 'C' THEN 5
            WHEN 'D' THEN 4 WHEN 'E' THEN 3 WHEN 'F' THEN 2 WHEN 'G' THEN 1 ELSE 4 END AS energy_score
FROM valuation_requests""")


def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per request, how many training listings share its type and place; ``fallback`` when all counts are below 3."""
    return vl.request_coverage(valuation_requests(spark, root), _train(spark, root))


REQUEST_COVERAGE_SQL = with_ctes(TRAINING_ROWS_SQL, f"""
SELECT request_id, a AS n_type_place, b AS n_type, c AS n_place, greatest(a, b, c) < 3 AS fallback
FROM (SELECT r.request_id,
             (SELECT count(*) FROM trimmed t WHERE t.building_type = {label('r.building_type')} AND t.place = {label('r.place')}) AS a,
             (SELECT count(*) FROM trimmed t WHERE t.building_type = {label('r.building_type')}) AS b,
             (SELECT count(*) FROM trimmed t WHERE t.place = {label('r.place')}) AS c
      FROM valuation_requests r)""")


def grade_benchmark_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Grade each request's location benchmark by its gap from the comparables' median."""
    req = valuation_requests(spark, root)
    bench = vl.location_benchmark(req, _v2(spark, root)).select("request_id", F.col("reference").alias("estimate"))
    comps = vl.comparables(req, _train(spark, root), 3)
    return vl.grade_valuations(bench, comps).select("request_id", "estimate", "comp_median", "gap_pct", "grade")


GRADE_BENCHMARK_VALUATIONS_SQL = with_ctes(
    BASE_ROWS_SQL + TRAINING_PART_SQL + _COMPARABLES_PART + V2_PART_SQL + _BENCHMARK_PART, """
SELECT b.request_id, b.idx * b.area_m2 AS estimate, c.median_price AS comp_median, gap_pct,
       CASE WHEN gap_pct IS NULL THEN NULL WHEN gap_pct < 20 THEN 'green' WHEN gap_pct < 40 THEN 'orange' ELSE 'red' END AS grade
FROM (SELECT b.*, c.median_price AS cm,
             CASE WHEN b.idx * b.area_m2 IS NULL OR c.median_price IS NULL THEN NULL WHEN c.median_price = 0 THEN 0.0
                  ELSE 100.0 * abs(b.idx * b.area_m2 - c.median_price) / c.median_price END AS gap_pct
      FROM bench b LEFT JOIN comps c USING (request_id)) b
LEFT JOIN comps c USING (request_id)""")
