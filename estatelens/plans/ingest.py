"""Batch ingest of stored result pages into the master listing table.

Pages → set challenge pages aside → advert cards → typed fields → segment
labels → arrival order → first sighting per URL → only URLs the master lacks
→ appended under one run.  The master keeps every advert as first seen: a
known URL is never updated, even when its price changed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.numbers import parse_area_text, parse_price_text, parse_year_text, round_half_up
from estatelens.functions.text import canonical_url, location_from_title
from estatelens.operators import crawl as cr
from estatelens.operators import pages as pg
from estatelens.operators.listings import ADVERT_COLUMNS
from estatelens.operators.ranking import with_position
from estatelens.session import scratch_path
from estatelens.sources.sinks import append_listings
from estatelens.sources.tables import adverts, category_codes, region_codes, result_pages


def typed_cards(pages: DataFrame, regions: DataFrame, categories: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Advert rows of the extractable pages: typed fields plus segment labels and scrape time."""
    kept = pg.flag_blocked_pages(pages).filter(~F.col("blocked"))
    cards = pg.extract_cards(kept.select("page_id", "html"))
    labels = pg.label_segments(kept.select("page_id", "region", "category", "deal", "fetched_at"), regions, categories)
    price = F.coalesce(parse_price_text("price_meta"), parse_price_text("price_text"))
    area = parse_area_text("area_text")
    typed = cards.select(
        "page_id", "pos", "url", "title", "description", F.col("building_type"),
        price.alias("price"), area.alias("area_m2"), parse_area_text("land_text").alias("land_m2"),
        F.col("rooms"), parse_year_text("year_text", as_of_year).alias("year_built"),
        F.col("energy_class"), location_from_title("title").alias("location"))
    typed = typed.withColumn("price_per_m2", F.when(F.col("area_m2") > 0, round_half_up(F.col("price") / F.col("area_m2"), 2)))
    return (typed.join(labels.select("page_id", F.col("region_name").alias("region"),
                                     F.col("category_name").alias("category"), F.col("deal_name").alias("deal"),
                                     F.col("fetched_at").alias("scraped_at")), "page_id")
            .withColumn("municipality", F.lit(None).cast("string")))


def ingest_pages(pages: DataFrame, master: DataFrame, regions: DataFrame, categories: DataFrame,
                 run_id: str, as_of_year: int = 2026) -> DataFrame:
    """New master rows of one run: typed cards, numbered after the master's last ``seq``,
    one per URL (first sighting) and only URLs the master lacks."""
    # Ranking samples its input before it shuffles it; kept (memory, then local
    # disk) the parsed cards are read twice instead of parsing the HTML twice.
    # Lost blocks are parsed again from the pages.
    cards = typed_cards(pages, regions, categories, as_of_year).persist(StorageLevel.MEMORY_AND_DISK)
    start = master.agg(F.coalesce(F.max("seq"), F.lit(-1))).scalar()
    numbered = with_position(cards, ["scraped_at", "page_id", "pos"], name="_arrival")
    cards.unpersist()
    numbered = numbered.withColumn("seq", (start + F.col("_arrival")).cast("bigint")).drop("_arrival", "n_rows")
    numbered = numbered.withColumn("run_id", F.lit(run_id))
    firsts = cr.first_per_url(numbered.select(*ADVERT_COLUMNS), ADVERT_COLUMNS)
    # Card URLs are canonical; stored ones are brought to the same form before they are compared.
    return cr.new_listings(firsts, master.withColumn("url", canonical_url("url"))).select(*ADVERT_COLUMNS)


def ingest_result_pages(spark: SparkSession, root: str, run_id: str = "pages-ingest") -> DataFrame:
    """Batch ingest of all stored result pages against the stored adverts, appended
    under one run to a run-partitioned master and read back."""
    master = adverts(spark, root)
    new = ingest_pages(result_pages(spark, root), master, region_codes(spark, root),
                       category_codes(spark, root), run_id)
    path = scratch_path(spark, "ingest-master")
    append_listings(new, path)
    return spark.read.parquet(path).select(*ADVERT_COLUMNS)


def ingest_result_pages_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the batch ingest: new adverts, adverts already stored and pages set aside."""
    master = adverts(spark, root)
    pages = result_pages(spark, root)
    cards = typed_cards(pages, region_codes(spark, root), category_codes(spark, root))
    audit = cr.ingest_audit(cards, master.withColumn("url", canonical_url("url")), None)
    blocked = pg.flag_blocked_pages(pages).agg(F.count_if("blocked")).scalar()
    return audit.withColumn("failed_pages", blocked)
