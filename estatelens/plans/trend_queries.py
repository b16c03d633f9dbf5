"""Trend queries: the market and the crawl followed over scrape months and runs.

Each function takes a session and the folder holding the tables and returns
the result DataFrame; the ``*_SQL`` constants restate the results in DuckDB
SQL over views named after the tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import price_history as ph
from estatelens.operators import trends as tr
from estatelens.operators.crawl import latest_run
from estatelens.operators.drift import feature_drift
from estatelens.operators.listings import first_seen, market_price_per_m2, market_rows, model_rows
from estatelens.operators.price_index import constant_quality_index
from estatelens.operators.ranking import with_position
from estatelens.plans.crawl_queries import USABLE_PAGES_SQL
from estatelens.plans.sql_common import BASE_ROWS_SQL, canon_url, label, with_ctes
from estatelens.session import scratch_path
from estatelens.sources.tables import adverts, category_codes, page_log, region_codes


def price_per_m2_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m² per region, category and month in which the advert was
    first seen, over the market rows, to follow prices across crawls."""
    rows = market_price_per_m2(market_rows(adverts(spark, root),
                                           ["seq", "region", "category", "scraped_at", "price", "area_m2"]))
    return tr.monthly_price_per_m2(rows)


PRICE_PER_M2_BY_MONTH_SQL = with_ctes(BASE_ROWS_SQL + """,
m AS (SELECT region, category, CAST(date_trunc('month', scraped_at) AS DATE) AS month, price,
             CASE WHEN area_m2 < 5000 THEN area_m2 END AS area
      FROM base WHERE price > 5000 AND price < 5000000),
p AS (SELECT *, CASE WHEN area > 0 AND round(price / area, 2) > 100 AND round(price / area, 2) < 25000
                     THEN round(price / area, 2) END AS ppm FROM m)""", """
SELECT region, category, month, count(*) AS n, count(ppm) AS n_priced,
       median(ppm) AS median_price_per_m2, median(price) AS median_price
FROM p GROUP BY region, category, month""")


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Adverts seen again in a later run at a price other than the one first stored,
    with the first and latest price and the change in euros and percent."""
    return tr.stale_prices(adverts(spark, root))


STALE_PRICES_SQL = f"""
WITH s AS (SELECT {canon_url('url')} AS url, seq, run_id, price FROM adverts),
f AS (SELECT url, arg_min(run_id, seq) AS first_run, arg_min_null(price, seq) AS first_price,
             count(DISTINCT seq) AS sightings FROM s WHERE url IS NOT NULL GROUP BY url),
l AS (SELECT url, arg_max(run_id, seq) AS latest_run, arg_max(price, seq) AS latest_price
      FROM s WHERE url IS NOT NULL AND price IS NOT NULL GROUP BY url)
SELECT f.url, first_run, first_price, latest_run, latest_price, latest_price - first_price AS change,
       CASE WHEN first_price > 0 THEN round(100.0 * (latest_price - first_price) / first_price, 2) END
         AS change_pct, sightings
FROM f JOIN l USING (url)
WHERE first_price IS NOT NULL AND latest_run > first_run AND latest_price <> first_price
"""


def segment_yield_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per crawled segment and run: pages kept, cards found, adverts new to the
    master and their share of the cards, to spot crawls that stop early or find
    nothing new."""
    master = first_seen(adverts(spark, root), ["seq", "run_id", "deal", "region", "category"])
    return tr.segment_yield_trend(page_log(spark, root), master.drop("seq", "url"),
                                  region_codes(spark, root), category_codes(spark, root))


SEGMENT_YIELD_TREND_SQL = with_ctes(BASE_ROWS_SQL + f""",
usable AS ({USABLE_PAGES_SQL.strip()}),
kept AS (
  SELECT run_id, deal, region, category, count(*) AS pages_kept, sum(n_cards) AS cards_found
  FROM usable GROUP BY run_id, deal, region, category),
named AS (
  SELECT k.run_id,
         CASE k.deal WHEN 'prodaja' THEN 'sale' WHEN 'oddaja' THEN 'rent' ELSE k.deal END AS deal,
         coalesce(r.name, k.region) AS region, coalesce(c.name, k.category) AS category,
         pages_kept, cards_found
  FROM kept k LEFT JOIN region_codes r ON k.region = r.slug LEFT JOIN category_codes c ON k.category = c.slug),
new AS (SELECT run_id, deal, region, category, count(*) AS new_adverts FROM base
        GROUP BY run_id, deal, region, category)""", """
SELECT n.run_id, n.deal, n.region, n.category, pages_kept, cards_found,
       coalesce(new_adverts, 0) AS new_adverts,
       CASE WHEN cards_found > 0 THEN round(coalesce(new_adverts, 0) / cards_found, 4) END AS share_new
FROM named n LEFT JOIN new w
  ON n.run_id = w.run_id AND n.deal = w.deal AND n.region = w.region AND n.category = w.category""")


def days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Per region and category: how many adverts were stored, how many calendar days
    lay between their first and last sighting (median and mean), and how many
    were still seen in the latest run."""
    ads = adverts(spark, root)
    latest = ads.agg(F.max("run_id")).scalar()
    return tr.days_on_market(tr.advert_lifetimes(ads), latest)


DAYS_ON_MARKET_SQL = f"""
WITH s AS (SELECT {canon_url('url')} AS url, seq, run_id, region, category, scraped_at FROM adverts),
per AS (SELECT url, arg_min(region, seq) AS region, arg_min(category, seq) AS category,
               date_diff('day', CAST(min(scraped_at) AS DATE), CAST(max(scraped_at) AS DATE)) AS days_listed,
               max(run_id) AS last_run
        FROM s WHERE url IS NOT NULL GROUP BY url)
SELECT region, category, count(*) AS adverts, median(days_listed) AS median_days,
       round(avg(days_listed), 2) AS mean_days,
       count(*) FILTER (WHERE last_run = (SELECT max(run_id) FROM adverts)) AS seen_in_latest_run
FROM per GROUP BY region, category
"""


def price_moves_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per region, category and run: how the prices of adverts seen again moved since they were first stored."""
    return tr.price_moves(adverts(spark, root))


PRICE_MOVES_BY_SEGMENT_SQL = f"""
WITH s AS (SELECT DISTINCT {canon_url('url')} AS url, seq, run_id, region, category, price FROM adverts),
f AS (SELECT url, arg_min(run_id, seq) AS run, arg_min_null(price, seq) AS price FROM s WHERE url IS NOT NULL GROUP BY url),
l AS (SELECT s.*, f.price AS first_price FROM s JOIN f USING (url) WHERE s.run_id <> f.run
      QUALIFY row_number() OVER (PARTITION BY url, run_id ORDER BY seq DESC) = 1),
c AS (SELECT *, CASE WHEN isfinite(price) AND price > 0 AND isfinite(first_price) AND first_price > 0
                     THEN 100 * (price - first_price) / first_price END AS change FROM l)
SELECT region, category, run_id, count(*) AS seen_again, count(change) AS compared,
       count(*) FILTER (WHERE change < 0) / nullif(count(change), 0) AS fell_share,
       count(*) FILTER (WHERE change > 0) / nullif(count(change), 0) AS rose_share, median(change) AS median_change_pct
FROM c GROUP BY region, category, run_id"""


def rental_yield(spark: SparkSession, root: str) -> DataFrame:
    """Gross rental yield per region and category, from the medians of rent and sale price per m²."""
    return tr.rental_yield(first_seen(adverts(spark, root), ["seq", "region", "category", "deal", "price", "area_m2"]))


RENTAL_YIELD_SQL = with_ctes(BASE_ROWS_SQL + """,
k AS (SELECT region, category, deal, price / area_m2 AS ppm FROM base
      WHERE area_m2 > 0 AND area_m2 < 5000 AND price < 5000000
        AND (deal = 'sale' AND price > 5000 OR deal = 'rent' AND price > 0)),
m AS (SELECT region, category, count(*) FILTER (WHERE deal = 'sale') AS n_sale, count(*) FILTER (WHERE deal = 'rent') AS n_rent,
             median(ppm) FILTER (WHERE deal = 'sale') AS sale_ppm, median(ppm) FILTER (WHERE deal = 'rent') AS rent_ppm
      FROM k GROUP BY region, category)""", """
SELECT *, 1200 * rent_ppm / sale_ppm AS yield_pct FROM m WHERE n_sale > 0 AND n_rent > 0""")


def underpriced_listings(spark: SparkSession, root: str) -> DataFrame:
    """Sale adverts now at least 20 % cheaper per m² than the median of comparable adverts."""
    return tr.underpriced(adverts(spark, root))


UNDERPRICED_LISTINGS_SQL = f"""
WITH s AS (SELECT *, {canon_url('url')} AS u FROM adverts),
latest AS (SELECT * FROM s WHERE u IS NOT NULL QUALIFY row_number() OVER (PARTITION BY u ORDER BY seq DESC) = 1),
cur AS (SELECT seq, u AS url, price, price / area_m2 AS ppm, category, {label('building_type')} AS bt,
               coalesce({label('municipality')}, {label('location')}) AS place
        FROM latest WHERE deal = 'sale' AND price > 5000 AND price < 5000000 AND area_m2 > 0 AND area_m2 < 5000),
tp AS (SELECT category, bt, place, count(*) AS n, median(ppm) AS m FROM cur
       WHERE bt IS NOT NULL AND place IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
t AS (SELECT category, bt, count(*) AS n, median(ppm) AS m FROM cur WHERE bt IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
c AS (SELECT category, count(*) AS n, median(ppm) AS m FROM cur GROUP BY ALL),
j AS (SELECT seq, url, price, ppm, CASE WHEN tp.n > 0 THEN 'type_place' WHEN t.n > 0 THEN 'type' ELSE 'category' END AS tier,
             coalesce(tp.n, t.n, c.n) AS comp_n, coalesce(tp.m, t.m, c.m) AS comp_ppm
      FROM cur LEFT JOIN tp ON cur.category = tp.category AND cur.bt = tp.bt AND cur.place = tp.place
      LEFT JOIN t ON cur.category = t.category AND cur.bt = t.bt JOIN c ON cur.category IS NOT DISTINCT FROM c.category)
SELECT *, 100 * (ppm - comp_ppm) / comp_ppm AS gap_pct FROM j WHERE 100 * (ppm - comp_ppm) / comp_ppm <= -20"""


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each advert stood at one price, to read the market as of any date.

    The earlier runs are stored first, and the latest run is then added to the stored history.
    """
    rows, path = adverts(spark, root).select("url", "scraped_at", "seq", "price", "run_id"), scratch_path(spark, "price-history")
    newest = F.col("run_id").eqNullSafe(F.lit(latest_run(rows).first()["run_id"]))
    for part in (~newest, newest):
        ph.add_to_price_history(rows.filter(part), path)
    return ph.read_price_history(spark, path)


PRICE_HISTORY_SQL = f"""
WITH s AS (SELECT {canon_url('url')} AS url, scraped_at, seq, CASE WHEN NOT isnan(price) THEN price END AS price FROM adverts),
t AS (SELECT * FROM s WHERE url IS NOT NULL QUALIFY row_number() OVER (PARTITION BY url, scraped_at ORDER BY seq DESC) = 1),
b AS (SELECT *, row_number() OVER w AS i, lag(price) OVER w AS before FROM t WINDOW w AS (PARTITION BY url ORDER BY scraped_at)),
g AS (SELECT *, count(*) FILTER (WHERE i = 1 OR price IS DISTINCT FROM before) OVER (PARTITION BY url ORDER BY scraped_at) AS no FROM b),
p AS (SELECT url, no, min(scraped_at) AS valid_from, any_value(price) AS price, count(*) AS sightings FROM g GROUP BY url, no)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY no) AS valid_to, price, sightings FROM p"""


def hedonic_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index of sale adverts that a changed mix of regions, categories and sizes does not move."""
    rows = first_seen(adverts(spark, root), ["seq", "region", "category", "deal", "price", "area_m2", "scraped_at"])
    return constant_quality_index(rows.filter("deal = 'sale' and price > 5000 and price < 5000000 and area_m2 > 0 and area_m2 < 5000"))


# Share of the adverts, oldest first, that count as known to a model.
OLD_SHARE = 0.8
DRIFT_NUMBERS = ["price", "area_m2", "land_m2", "year_built"]
DRIFT_LABELS = ["region", "category", "building_type", "place"]


def training_data_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the newest fifth of the adverts has moved, per feature, from the older ones, to decide when to retrain."""
    columns = ["seq", "scraped_at", "region", "category", "building_type", "municipality", "location", *DRIFT_NUMBERS]
    ranked = with_position(model_rows(adverts(spark, root), columns), ["scraped_at", "seq"])
    rows = ranked.withColumn("is_old", F.col("position") <= F.floor(F.col("n_rows") * OLD_SHARE))
    return feature_drift(rows, DRIFT_NUMBERS, DRIFT_LABELS)


TRAINING_DATA_DRIFT_SQL = with_ctes(BASE_ROWS_SQL + f""",
m AS (SELECT price, CASE WHEN area_m2 < 5000 THEN area_m2 END AS area_m2, land_m2,
             CASE WHEN year_built > 1900 THEN year_built END AS year_built, {label('region')} AS region,
             {label('category')} AS category, {label('building_type')} AS building_type,
             coalesce({label('municipality')}, {label('location')}) AS place,
             row_number() OVER (ORDER BY scraped_at, seq) <= floor(count(*) OVER () * 0.8) AS is_old
      FROM base WHERE price > 5000 AND price < 5000000),
f AS ({' UNION ALL '.join([f"SELECT '{c}' AS feature, is_old, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS num, NULL AS txt FROM m" for c in DRIFT_NUMBERS]
                          + [f"SELECT '{c}', is_old, NULL, {c} FROM m" for c in DRIFT_LABELS])}),
r AS (SELECT feature, num, row_number() OVER (PARTITION BY feature ORDER BY num) - 1 AS pos, count(*) OVER (PARTITION BY feature) AS m
      FROM f WHERE is_old AND num IS NOT NULL),
c AS (SELECT feature, list(num) AS cuts FROM r JOIN range(1, 10) t(k) ON pos = k * m // 10 GROUP BY feature),
b AS (SELECT feature, CASE WHEN num IS NULL THEN txt ELSE len(list_filter(cuts, lambda x: x <= num))::VARCHAR END AS bin,
             count(*) FILTER (WHERE is_old) AS o, count(*) FILTER (WHERE NOT is_old) AS n
      FROM f LEFT JOIN c USING (feature) GROUP BY ALL),
s AS (SELECT *, sum(o) OVER w AS n_old, sum(n) OVER w AS n_new, o / n_old AS p, n / n_new AS q, (p + q) / 2 AS r
      FROM b WINDOW w AS (PARTITION BY feature))""", f"""
SELECT feature, n_old::BIGINT AS n_old, n_new::BIGINT AS n_new,
       sum(CASE WHEN p > 0 THEN p * log2(p / r) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(q / r) ELSE 0 END) / 2 AS drift,
       CASE WHEN feature IN {tuple(DRIFT_LABELS)} THEN coalesce(sum(q) FILTER (WHERE o = 0 AND bin IS NOT NULL), 0) END AS unseen_share
FROM s GROUP BY feature, n_old, n_new""")
