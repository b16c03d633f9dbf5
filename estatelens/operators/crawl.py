"""Ingest bookkeeping: which adverts are new, what a run adds, which pages count.

The only state of an ingest is the set of advert URLs already stored, so
every operator here is a join against the master's URL keys: a left anti
join for new adverts, a left semi join for the skipped ones.  Repeated URLs
inside a batch are resolved by a map-side-combined ``min`` over ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import ENERGY_SCORES, to_number
from estatelens.functions.text import clean_label, trimmed_url
from estatelens.operators.pages import is_blocked, page_count, segment_path
from estatelens.operators.ranking import running_sum


def url_keys(master: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank URLs of a master table."""
    return (master.select(trimmed_url("url").alias("_key"))
            .filter(F.col("_key").isNotNull()).distinct())


def new_listings(batch: DataFrame, master: DataFrame) -> DataFrame:
    """Batch rows whose trimmed URL the master lacks; known adverts are never updated."""
    keyed = batch.withColumn("_key", trimmed_url("url"))
    return keyed.join(url_keys(master), "_key", "left_anti").drop("_key")


def first_per_url(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The row with the smallest ``seq`` per trimmed, non-blank URL; columns unchanged."""
    cols = [c for c in (columns or rows.columns) if c != "seq"]
    first = (rows.withColumn("_key", trimmed_url("url")).filter(F.col("_key").isNotNull())
             .groupBy("_key").agg(F.min(F.struct("seq", *cols)).alias("_r")))
    return first.select("_r.*")


def latest_run(adverts: DataFrame) -> DataFrame:
    """One-row frame with the run of the row with the largest ``seq``."""
    return adverts.agg(F.max_by("run_id", "seq").alias("run_id"))


def ingest_audit(batch: DataFrame, master: DataFrame, page_log: DataFrame | None = None) -> DataFrame:
    """One row: URLs new to the master, rows skipped as stored, failed page fetches.

    A repeat of a new URL within the batch is neither new nor skipped.
    """
    keys = url_keys(master).withColumn("_known", F.lit(True))
    keyed = batch.withColumn("_key", trimmed_url("url")).join(keys, "_key", "left")
    counts = keyed.agg(
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("_key"))).alias("new_rows"),
        F.count_if(F.col("_known").isNotNull()).alias("skipped_rows"))
    if page_log is None:
        return counts.withColumn("failed_pages", F.lit(0).cast("bigint"))
    failed = page_log.filter(F.col("failed")).distinct().agg(F.count(F.lit(1)).alias("failed_pages"))
    return counts.withColumn("failed_pages", failed.select("failed_pages").scalar())


def merge_runs(adverts: DataFrame, base: DataFrame) -> DataFrame:
    """Per run: distinct rows it holds and the master rows it contributes.

    The master is the first-seen row per URL over the union of all runs, so the
    order in which runs are merged cannot change it.
    """
    rows_in = adverts.groupBy("run_id").agg(F.count_distinct("seq").alias("rows_in"))
    kept = base.groupBy("run_id").agg(F.count(F.lit(1)).alias("kept"))
    return (rows_in.join(kept, "run_id", "left")
            .select("run_id", "rows_in", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))


def dedupe_page_log(page_log: DataFrame) -> DataFrame:
    """One line per (run, segment, page): a failed line wins, then the fewest cards."""
    seg = ["run_id", "deal", "region", "category", "page_no"]
    return (page_log.groupBy(*seg)
            .agg(F.min(F.struct((~F.col("failed")).alias("_ok"), "n_cards")).alias("_b"))
            .select(*seg, (~F.col("_b._ok")).alias("failed"), F.col("_b.n_cards").alias("n_cards")))


def usable_pages(page_log: DataFrame) -> DataFrame:
    """Pages a crawl keeps: before the first empty page, skipping failed ones.

    A failure on page 1 drops the whole segment.  The stop page is a grouped
    minimum per segment, joined back, so no window holds a whole run.
    """
    lines = dedupe_page_log(page_log)
    seg = ["run_id", "deal", "region", "category"]
    stops = lines.groupBy(*seg).agg(
        F.min(F.when(~F.col("failed") & (F.col("n_cards") == 0), F.col("page_no"))).alias("_stop"),
        F.max(F.when((F.col("page_no") == 1) & F.col("failed"), F.lit(1)).otherwise(F.lit(0))).alias("_p1_failed"))
    return (lines.join(stops, seg)
            .filter((F.col("_p1_failed") == 0) & ~F.col("failed")
                    & (F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop"))))
            .select(*seg, "page_no", "n_cards"))


def first_runs(master: DataFrame) -> DataFrame:
    """The first run in which each trimmed URL was stored (run labels sort in time order)."""
    return (master.select(trimmed_url("url").alias("_key"), "run_id").filter(F.col("_key").isNotNull())
            .groupBy("_key").agg(F.min("run_id").alias("_first_run")))


def page_yield(cards: DataFrame, master: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Per stored page: cards found, cards new to the master and the run's running total.

    ``pages`` (run_id, page_id, order) lists the stored pages, so that pages
    without cards count too; without it, only pages with cards are known.

    ``cards`` has (run_id, page_id, order, url), with ``order`` the arrival order
    within the run.  A card is new when no earlier run stored its URL and it is
    the first sighting of that URL in its run.  The running total is taken over
    one row per page with ``running_sum``, so a run with most of the pages is
    still spread over many tasks.
    """
    keyed = cards.withColumn("_key", trimmed_url("url"))
    first = (keyed.filter(F.col("_key").isNotNull()).groupBy("run_id", "_key")
             .agg(F.min("order").alias("_first_order")))
    flagged = (keyed.join(first_runs(master), "_key", "left").join(first, ["run_id", "_key"], "left")
               .withColumn("_new", (F.col("_first_run").isNull() | (F.col("_first_run") >= F.col("run_id")))
                           & (F.col("order") == F.col("_first_order"))))
    per_page = flagged.groupBy("run_id", "page_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("_new").alias("new_cards"),
        F.min("order").alias("_page_order"))
    if pages is not None:
        per_page = (pages.select("run_id", "page_id", F.col("order").alias("_page_order"))
                    .join(per_page.drop("_page_order"), ["run_id", "page_id"], "left").fillna(0, ["cards", "new_cards"]))
    return (running_sum(per_page, "run_id", ["_page_order", "page_id"], "new_cards", "new_in_run")
            .select("run_id", "page_id", "cards", "new_cards", "new_in_run"))


def field_quality(adverts: DataFrame) -> DataFrame:
    """Per run and attribute: rows, rows without a value, rows with one that the loaders reject.

    Each row is reduced to one small state per attribute before replayed copies are dropped.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    energy = clean_label("energy_class")
    fields = {
        "price": (number("price"), (F.col("price") > 5_000) & (F.col("price") < 5_000_000)),
        "area_m2": (number("area_m2"), (F.col("area_m2") > 0) & (F.col("area_m2") < 5_000)),
        "land_m2": (number("land_m2"), F.col("land_m2") >= 0),
        "year_built": (F.col("year_built"), (F.col("year_built") > 1900) & (F.col("year_built") <= 2028)),
        "rooms": (clean_label("rooms"), to_number("rooms").isNotNull()),
        "energy_class": (energy, F.upper(energy).isin(*ENERGY_SCORES)),
        "building_type": (clean_label("building_type"), F.lit(True)),
        "place": (F.coalesce(clean_label("municipality"), clean_label("location")), F.lit(True)),
    }
    state = [F.when(value.isNull(), "missing").when(~fits, "rejected").alias(name) for name, (value, fits) in fields.items()]
    rows = adverts.select("seq", "run_id", *state).dropDuplicates(["seq"])
    counts = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.lit(name).alias("field"), F.count_if(F.col(name).eqNullSafe("missing")).alias("missing"),
                 F.count_if(F.col(name).eqNullSafe("rejected")).alias("rejected")).alias(name) for name in fields])
    return (counts.select("run_id", "n", F.explode(F.array(*fields)).alias("_f"))
            .select("run_id", "_f.field", "n", "_f.missing", "_f.rejected",
                    ((F.col("n") - F.col("_f.missing") - F.col("_f.rejected")) / F.col("n")).alias("usable_share")))


def pages_to_refetch(page_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Result pages that the newest crawl of each segment lacks, why, and where to fetch them.

    A crawl should hold the pages from 1 to the largest number that it logged or that
    its stored pages advertise.  Bot-check pages do not count as stored.
    """
    seg = ["deal", "region", "category"]
    logged = page_log.groupBy(*seg, "run_id").agg(F.max("logged_at").alias("_at"), F.max("page_no").alias("_logged"))
    newest = (logged.groupBy(*seg).agg(F.max(F.struct("_at", "run_id", "_logged")).alias("_r"))
              .select(*seg, "_r.run_id", "_r._logged"))
    stored = (pages.select(*seg, "run_id", "page_no", is_blocked(F.col("html")).alias("_blocked"),
                           page_count(F.col("html")).alias("_pages"))
              .groupBy(*seg, "run_id", "page_no")
              .agg(F.min("_blocked").alias("_blocked"), F.max(F.when(~F.col("_blocked"), F.col("_pages"))).alias("_pages")))
    stored = stored.join(newest.select(*seg, "run_id"), [*seg, "run_id"], "left_semi")
    most = stored.groupBy(*seg).agg(F.max("_pages").alias("_pages"))
    wanted = (newest.join(most, seg, "left")
              .select(*seg, "run_id", F.explode(F.sequence(F.lit(1), F.greatest("_logged", "_pages"))).alias("page_no")))
    failed = page_log.filter("failed").select(*seg, "run_id", "page_no").distinct().withColumn("_failed", F.lit(True))
    page = [*seg, "run_id", "page_no"]
    return (wanted.join(stored.select(*page, "_blocked"), page, "left").filter("_blocked is null or _blocked")
            .join(failed, page, "left")
            .select(*seg, "page_no", "run_id",
                    F.when(F.col("_blocked"), "blocked").when(F.col("_failed"), "failed").otherwise("missing").alias("reason"),
                    segment_path(F.col("deal"), F.col("region"), F.col("category"), F.col("page_no")).alias("path")))
