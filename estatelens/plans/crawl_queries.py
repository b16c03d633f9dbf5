"""Ingest bookkeeping queries over the stored adverts and the crawl log.

The batch of an ingest is the rows scraped from 2026 on and the master is
everything scraped before; the newest run is the run of the largest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import crawl as cr
from estatelens.operators.listings import ADVERT_COLUMNS, distinct_rows, first_seen
from estatelens.plans.page_queries import _BLOCKED, _N_PAGES
from estatelens.plans.sql_common import BASE_ROWS_SQL, label, utrim, with_ctes
from estatelens.session import scratch_path
from estatelens.sources.sinks import append_listings, read_master_run
from estatelens.sources.tables import adverts, page_log, result_pages

BATCH_START = "2026-01-01 00:00:00"
_DISTINCT = "d AS (SELECT DISTINCT ON (seq) * FROM adverts)"
_ALL = ", ".join(ADVERT_COLUMNS)


def _split(spark, root):
    rows = distinct_rows(adverts(spark, root), ADVERT_COLUMNS)
    cut = F.lit(BATCH_START).cast("timestamp_ntz")
    return rows.filter(F.col("scraped_at") >= cut), rows.filter(F.col("scraped_at") < cut)


def first_seen_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per advert URL, the first one seen, with its canonical URL."""
    return first_seen(adverts(spark, root), ADVERT_COLUMNS)


FIRST_SEEN_LISTINGS_SQL = with_ctes(BASE_ROWS_SQL, f"SELECT {_ALL} FROM base")


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows whose URL is not in the master; known adverts are never updated."""
    batch, master = _split(spark, root)
    return cr.new_listings(batch, master).select(*ADVERT_COLUMNS)


NEW_LISTINGS_SQL = with_ctes(_DISTINCT + f""",
m AS (SELECT DISTINCT {utrim('url')} AS k FROM d WHERE scraped_at < TIMESTAMP '2026-01-01' AND {utrim('url')} <> '')""", f"""
SELECT {_ALL} FROM d WHERE scraped_at >= TIMESTAMP '2026-01-01'
  AND (nullif({utrim('url')}, '') IS NULL OR {utrim('url')} NOT IN (SELECT k FROM m))""")


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """New adverts, adverts skipped as stored, and failed page fetches of the 2026 ingest."""
    batch, master = _split(spark, root)
    log = page_log(spark, root).filter(F.col("logged_at") >= F.lit(BATCH_START).cast("timestamp_ntz"))
    return cr.ingest_audit(batch, master, log)


INGEST_AUDIT_SQL = with_ctes(_DISTINCT + f""",
m AS (SELECT DISTINCT {utrim('url')} AS k FROM d WHERE scraped_at < TIMESTAMP '2026-01-01' AND {utrim('url')} <> ''),
b AS (SELECT nullif({utrim('url')}, '') AS k FROM d WHERE scraped_at >= TIMESTAMP '2026-01-01')""", """
SELECT (SELECT count(DISTINCT k) FROM b WHERE k NOT IN (SELECT k FROM m)) AS new_rows,
       (SELECT count(*) FROM b WHERE k IN (SELECT k FROM m)) AS skipped_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM page_log WHERE failed AND logged_at >= TIMESTAMP '2026-01-01'))
       AS failed_pages""")


def merge_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its distinct rows and how many first-seen master rows it contributes."""
    ads = adverts(spark, root)
    return cr.merge_runs(ads, first_seen(ads, ["seq", "run_id"]))


MERGE_RUNS_SQL = with_ctes(BASE_ROWS_SQL, """
SELECT r.run_id, r.rows_in, coalesce(k.kept, 0) AS kept
FROM (SELECT run_id, count(DISTINCT seq) AS rows_in FROM adverts GROUP BY 1) r
LEFT JOIN (SELECT run_id, count(*) AS kept FROM base GROUP BY 1) k ON r.run_id = k.run_id""")


def run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows the newest run added, each replayed copy once."""
    ads = adverts(spark, root)
    run = cr.latest_run(ads).select("run_id").scalar()
    return distinct_rows(ads.filter(F.col("run_id") == run), ADVERT_COLUMNS).select(*ADVERT_COLUMNS)


RUN_SNAPSHOT_SQL = with_ctes(_DISTINCT, f"""
SELECT {_ALL} FROM d WHERE run_id = (SELECT arg_max(run_id, seq) FROM adverts)""")


def append_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Append the newest run's unseen adverts to a run-partitioned master, twice.

    The second append replaces the run's partition, so the stored rows are the
    same as after one append; the stored partition is read back.
    """
    ads = adverts(spark, root)
    run = cr.latest_run(ads).first()["run_id"]
    rows = distinct_rows(ads, ADVERT_COLUMNS)
    batch = rows.filter(F.col("run_id") == run)
    master = rows.filter(F.col("run_id") != run)
    fresh = cr.first_per_url(cr.new_listings(batch, master), ADVERT_COLUMNS).select(*ADVERT_COLUMNS)
    path = scratch_path(spark, "master")
    append_listings(fresh, path)
    append_listings(fresh, path)
    return read_master_run(spark, path, run).select(*ADVERT_COLUMNS)


APPEND_LATEST_RUN_SQL = with_ctes(_DISTINCT + f""",
r AS (SELECT arg_max(run_id, seq) AS run_id FROM adverts),
m AS (SELECT DISTINCT {utrim('url')} AS k FROM d WHERE run_id <> (SELECT run_id FROM r) AND {utrim('url')} <> ''),
b AS (SELECT *, nullif({utrim('url')}, '') AS k FROM d WHERE run_id = (SELECT run_id FROM r))""", f"""
SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS rn FROM b
                     WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM m)) WHERE rn = 1""")


def usable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per segment and run, the fetched pages a crawl keeps."""
    return cr.usable_pages(page_log(spark, root))


USABLE_PAGES_SQL = """
WITH l AS (
  SELECT run_id, deal, region, category, page_no,
         arg_min(failed, (NOT failed, n_cards)) AS failed, arg_min(n_cards, (NOT failed, n_cards)) AS n_cards
  FROM page_log GROUP BY ALL),
s AS (SELECT run_id, deal, region, category,
             min(CASE WHEN NOT failed AND n_cards = 0 THEN page_no END) AS stop,
             max(CASE WHEN page_no = 1 AND failed THEN 1 ELSE 0 END) AS p1
      FROM l GROUP BY ALL)
SELECT l.run_id, l.deal, l.region, l.category, l.page_no, l.n_cards
FROM l JOIN s USING (run_id, deal, region, category)
WHERE s.p1 = 0 AND NOT l.failed AND (s.stop IS NULL OR l.page_no < s.stop)
"""


def field_quality_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run and attribute, how many adverts lack a value or hold one that the loaders reject."""
    return cr.field_quality(adverts(spark, root))


_ROOMS_TEXT = f"replace({utrim('rooms')}, ',', '.')"
_FIELD_RULES = {
    "price": ("price IS NULL OR isnan(price)", "price > 5000 AND price < 5000000"),
    "area_m2": ("area_m2 IS NULL OR isnan(area_m2)", "area_m2 > 0 AND area_m2 < 5000"),
    "land_m2": ("land_m2 IS NULL OR isnan(land_m2)", "land_m2 >= 0"),
    "year_built": ("year_built IS NULL", "year_built > 1900 AND year_built <= 2028"),
    "rooms": (f"{label('rooms')} IS NULL", f"regexp_matches({_ROOMS_TEXT}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
              f"AND isfinite(coalesce(TRY_CAST({_ROOMS_TEXT} AS DOUBLE), 'inf'::DOUBLE))"),
    "energy_class": (f"{label('energy_class')} IS NULL", f"upper({utrim('energy_class')}) IN ('A+', 'A', 'B', 'C', 'D', 'E', 'F', 'G')"),
    "building_type": (f"{label('building_type')} IS NULL", "true"),
    "place": (f"coalesce({label('municipality')}, {label('location')}) IS NULL", "true"),
}
FIELD_QUALITY_BY_RUN_SQL = f"WITH {_DISTINCT}" + " UNION ALL ".join(f"""
SELECT run_id, '{field}' AS field, count(*) AS n, count(*) FILTER (WHERE {gap}) AS missing,
       count(*) FILTER (WHERE NOT ({gap}) AND NOT ({fits})) AS rejected,
       count(*) FILTER (WHERE NOT ({gap}) AND ({fits})) / count(*) AS usable_share FROM d GROUP BY run_id"""
    for field, (gap, fits) in _FIELD_RULES.items())


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Pages that the newest crawl of each segment missed, failed to fetch or stored only as a bot check."""
    return cr.pages_to_refetch(page_log(spark, root), result_pages(spark, root))


PAGES_TO_REFETCH_SQL = f"""
WITH newest AS (SELECT deal, region, category, run_id FROM page_log GROUP BY deal, region, category, run_id
                QUALIFY row_number() OVER (PARTITION BY deal, region, category ORDER BY max(logged_at) DESC, run_id DESC) = 1),
p AS (SELECT deal, region, category, run_id, page_no, {_BLOCKED} AS blocked, {_N_PAGES} AS n
      FROM result_pages SEMI JOIN newest USING (deal, region, category, run_id)),
g AS (SELECT * FROM page_log SEMI JOIN newest USING (deal, region, category, run_id)),
n AS (SELECT deal, region, category, run_id, max(n) AS n FROM (
        SELECT deal, region, category, run_id, page_no AS n FROM g
        UNION ALL SELECT deal, region, category, run_id, n FROM p WHERE NOT blocked) GROUP BY ALL),
w AS (SELECT deal, region, category, run_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS page_no FROM n)
SELECT deal, region, category, page_no, run_id,
       CASE WHEN EXISTS (FROM p WHERE (p.deal, p.region, p.category, p.page_no) = (w.deal, w.region, w.category, w.page_no)) THEN 'blocked'
            WHEN EXISTS (FROM g WHERE failed AND (g.deal, g.region, g.category, g.page_no) = (w.deal, w.region, w.category, w.page_no)) THEN 'failed'
            ELSE 'missing' END AS reason,
       '/oglasi-' || deal || '/' || region || '/' || category || '/' || CASE WHEN page_no > 1 THEN page_no || '/' ELSE '' END AS path
FROM w ANTI JOIN (SELECT * FROM p WHERE NOT blocked) USING (deal, region, category, page_no)"""
