"""Ingest bookkeeping on small made-up runs: idempotent appends, first sightings, audits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens.operators import crawl as cr
from estatelens.operators.listings import first_seen
from estatelens.session import scratch_path
from estatelens.sources.sinks import append_listings, read_master_run

SCHEMA = "seq long, run_id string, url string, price double, scraped_at timestamp_ntz"


def _ts(day):
    return dt.datetime(2026, 1, day)


def test_first_seen_and_new_listings(spark):
    rows = [(1, "r1", "https://a/1", 100000.0, _ts(1)),
            (1, "r1", "https://a/1", 100000.0, _ts(1)),        # replayed copy
            (2, "r1", " https://a/1/", 90000.0, _ts(1)),       # same advert, padded URL
            (3, "r2", "https://a/1/", 80000.0, _ts(5)),        # known advert with a new price
            (4, "r2", "https://a/2/", 70000.0, _ts(5)),
            (5, "r2", "https://a/2/", 60000.0, _ts(5)),        # repeat within the batch
            (6, "r2", "   ", 1.0, _ts(5))]                     # blank URL
    df = spark.createDataFrame(rows, SCHEMA)
    base = {r["url"]: r["seq"] for r in first_seen(df, ["seq", "run_id", "url", "price"]).collect()}
    assert base == {"https://a/1/": 1, "https://a/2/": 4}
    master, batch = df.filter("run_id = 'r1'"), df.filter("run_id = 'r2'").dropDuplicates(["seq"])
    assert sorted(r["seq"] for r in cr.new_listings(batch, master).collect()) == [4, 5, 6]
    audit = cr.ingest_audit(batch, master, None).first()
    assert (audit["new_rows"], audit["skipped_rows"]) == (1, 1)
    merged = {r["run_id"]: (r["rows_in"], r["kept"]) for r in cr.merge_runs(df, first_seen(df, ["seq", "run_id"])).collect()}
    assert merged == {"r1": (2, 1), "r2": (4, 1)}


def test_append_twice_is_idempotent(spark):
    rows = spark.createDataFrame([(10, "r9", "https://a/9/", 1.0, _ts(2)), (11, "r9", "https://a/8/", 2.0, _ts(2))], SCHEMA)
    path = scratch_path(spark, "test-master")
    assert append_listings(rows, path)
    assert append_listings(rows, path)
    assert read_master_run(spark, path, "r9").count() == 2
    assert not append_listings(rows.filter(F.lit(False)), path)
    assert spark.read.parquet(path).count() == 2


def test_usable_pages(spark):
    log = spark.createDataFrame([
        ("r", "prodaja", "x", "hisa", 1, 5, False), ("r", "prodaja", "x", "hisa", 1, 5, False),
        ("r", "prodaja", "x", "hisa", 2, 0, True), ("r", "prodaja", "x", "hisa", 3, 7, False),
        ("r", "prodaja", "x", "hisa", 4, 0, False), ("r", "prodaja", "x", "hisa", 5, 9, False),
        ("r", "prodaja", "y", "hisa", 1, 0, True), ("r", "prodaja", "y", "hisa", 2, 8, False)],
        "run_id string, deal string, region string, category string, page_no int, n_cards int, failed boolean")
    kept = sorted((r["region"], r["page_no"]) for r in cr.usable_pages(log).collect())
    assert kept == [("x", 1), ("x", 3)]



def test_stream_restart_equals_batch(spark):
    """Pages landed in two drops and a restart with nothing new append what one batch ingest appends."""
    import os
    from estatelens.plans.ingest import ingest_result_pages
    from estatelens.session import scratch_path
    from estatelens.sources.tables import adverts, category_codes, region_codes, result_pages
    from estatelens.streaming.ingest_stream import start_ingest_stream
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = result_pages(spark, root)
    landing, out, ckpt = (scratch_path(spark, n) for n in ("landing", "out", "ckpt"))
    last = pages.agg(F.max("run_id")).scalar()
    drops = [pages.filter(F.col("run_id") < last), pages.filter(F.col("run_id") >= last), None]
    for drop in drops:
        if drop is not None:
            drop.write.mode("append").parquet(landing)
        start_ingest_stream(spark, landing, pages.schema, adverts(spark, root), out, ckpt,
                            region_codes(spark, root), category_codes(spark, root)).awaitTermination()
    cols = ["url", "price", "area_m2", "title", "region", "category", "deal", "scraped_at"]
    batch = sorted(tuple(r) for r in ingest_result_pages(spark, root).select(*cols).collect())
    stream = sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())
    assert stream == batch and len(batch) > 0


def test_stream_takes_only_a_missing_master_for_an_empty_one(spark, tmp_path):
    from estatelens.streaming.ingest_stream import stored_urls
    assert stored_urls(spark, f"{tmp_path}/none").count() == 0
    rows = spark.createDataFrame([(1, "https://x/1/", "r1")], "seq long, url string, run_id string")
    rows.write.partitionBy("run_id").parquet(f"{tmp_path}/master")
    assert stored_urls(spark, f"{tmp_path}/master").collect() == rows.collect()
    # The test puts a file there that cannot be read: the stream has to stop, not to store known adverts again.
    (tmp_path / "master" / "run_id=r2").mkdir()
    (tmp_path / "master" / "run_id=r2" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        stored_urls(spark, f"{tmp_path}/master").collect()


def test_appended_rows_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(50).selectExpr("id as seq", "'r1' as run_id").coalesce(1).mapInArrow(seen, "seq long, run_id string")
    single = rows.groupBy("seq", "run_id").count().filter("count = 1").drop("count")
    assert append_listings(single, f"{tmp_path}/master") and computed.value == 50
    assert spark.read.parquet(f"{tmp_path}/master").count() == 50
