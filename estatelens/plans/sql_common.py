"""DuckDB SQL building blocks that restate the listing row sets.

They let tests compare a Spark job with an independent statement of what it
returns, over views named after the tables.  Each constant is a list of
common table expressions that a query appends its own SELECT to.
"""

from __future__ import annotations

from estatelens.functions.text import WHITE_SPACE

_TRIM = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def utrim(expr: str) -> str:
    """SQL for a Unicode white-space trim of ``expr``."""
    return f"regexp_replace({expr}, '{_TRIM}', '', 'g')"


def label(expr: str) -> str:
    """SQL for a trimmed label with blank as null."""
    return f"nullif({utrim(expr)}, '')"


def canon_url(expr: str) -> str:
    t = utrim(expr)
    return (f"CASE WHEN {t} = '' OR {expr} IS NULL THEN NULL WHEN ends_with({t}, '/') THEN {t} "
            f"ELSE {t} || '/' END")


# Base rows: the first-seen row per canonical URL.
BASE_ROWS_SQL = f"""
canon AS (SELECT *, {canon_url('url')} AS url_c FROM adverts),
base AS (
  SELECT * EXCLUDE (url, url_c, rn), url_c AS url FROM (
    SELECT *, row_number() OVER (PARTITION BY url_c ORDER BY seq) AS rn
    FROM canon WHERE url_c IS NOT NULL) WHERE rn = 1)"""

# Market rows: plausible price, area of 5,000 m² or more as null, labels trimmed.
MARKET_ROWS_SQL = BASE_ROWS_SQL + f""",
market AS (
  SELECT seq, url, run_id, region, category, deal, title, price,
         CASE WHEN area_m2 < 5000 THEN area_m2 END AS area_m2, land_m2, year_built, rooms,
         energy_class, price_per_m2 AS stored_price_per_m2,
         {label('building_type')} AS building_type, {label('location')} AS location,
         {label('municipality')} AS municipality
  FROM base WHERE price > 5000 AND price < 5000000),
market_ppm AS (
  SELECT *, CASE WHEN area_m2 > 0 AND round(price / area_m2, 2) > 100
                  AND round(price / area_m2, 2) < 25000 THEN round(price / area_m2, 2) END
             AS price_per_m2
  FROM market)"""

# Model rows and training rows (cheapest and dearest 5 % dropped by rank).
TRAINING_PART_SQL = f""",
model AS (
  SELECT seq, url, price,
         CASE WHEN area_m2 < 5000 THEN area_m2 END AS area_m2, land_m2,
         CASE WHEN year_built > 1900 THEN year_built END AS year_built, rooms, energy_class,
         {label('building_type')} AS building_type, {label('location')} AS location,
         {label('municipality')} AS municipality,
         coalesce({label('municipality')}, {label('location')}) AS place
  FROM base WHERE price > 5000 AND price < 5000000),
model_pos AS (
  SELECT *, row_number() OVER (ORDER BY price, seq) AS position, count(*) OVER () AS n_rows FROM model),
trimmed AS (
  SELECT * EXCLUDE (position, n_rows) FROM model_pos
  WHERE position > greatest(1, floor(0.05 * n_rows))
    AND position <= n_rows - greatest(1, floor(0.05 * n_rows)))"""
TRAINING_ROWS_SQL = BASE_ROWS_SQL + TRAINING_PART_SQL

# v2 rows: price 10,000..5,000,000 and area 10..2,000, then the 2 %..98 % quantiles.
V2_PART_SQL = f""",
v2_window AS (
  SELECT seq, price, area_m2, land_m2, year_built, rooms, energy_class,
         {label('building_type')} AS building_type,
         coalesce({label('municipality')}, {label('location')}) AS place
  FROM base WHERE price BETWEEN 10000 AND 5000000 AND area_m2 BETWEEN 10 AND 2000),
v2_bounds AS (SELECT quantile_cont(price, 0.02) AS q_lo, quantile_cont(price, 0.98) AS q_hi FROM v2_window),
v2 AS (SELECT v2_window.* FROM v2_window, v2_bounds WHERE price BETWEEN q_lo AND q_hi)"""
V2_ROWS_SQL = BASE_ROWS_SQL + V2_PART_SQL


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"
