"""How the market and the crawl change over time: monthly prices, changed prices,
how long adverts stay listed, and the yield of each crawled segment per run.

Every operator is a grouped aggregate (combined map-side) followed by joins of
tables with one row per group, so an advert, segment or month that holds a
third of all rows still leaves each task with one partial row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import canonical_url, clean_label
from estatelens.operators.crawl import usable_pages
from estatelens.operators.pages import DEALS
from estatelens.operators.ranking import exact_medians
from estatelens.session import stage


def monthly_price_per_m2(rows: DataFrame) -> DataFrame:
    """Per region, category and month of first sighting: listings, listings with a
    price per m², and the medians of price per m² and of price."""
    month = F.trunc("scraped_at", "month").alias("month")
    return (rows.groupBy("region", "category", month)
            .agg(F.count(F.lit(1)).alias("n"), F.count("price_per_m2").alias("n_priced"),
                 F.median("price_per_m2").alias("median_price_per_m2"),
                 F.median("price").alias("median_price")))


def stale_prices(adverts: DataFrame) -> DataFrame:
    """Adverts whose price at their latest priced sighting, in a later run, differs
    from the price first stored for them.

    The first sighting is the stored master row (smallest ``seq``); the latest
    is the priced sighting with the largest ``seq``.  Both are struct minima and
    maxima, so they combine map-side per URL.
    """
    rows = adverts.select(canonical_url("url").alias("url"), "seq", "run_id", "price")
    sighting = F.struct("seq", "run_id", "price")
    per_url = (rows.filter(F.col("url").isNotNull()).groupBy("url")
               .agg(F.min(sighting).alias("_f"),
                    F.max(F.when(F.col("price").isNotNull(), sighting)).alias("_l"),
                    F.count_distinct("seq").alias("sightings")))
    first, latest = F.col("_f.price"), F.col("_l.price")
    change = latest - first
    return (per_url.filter(first.isNotNull() & latest.isNotNull() & (F.col("_l.run_id") > F.col("_f.run_id"))
                           & (latest != first))
            .select("url", F.col("_f.run_id").alias("first_run"), first.alias("first_price"),
                    F.col("_l.run_id").alias("latest_run"), latest.alias("latest_price"),
                    change.alias("change"),
                    F.when(first > 0, F.round(F.lit(100.0) * change / first, 2)).alias("change_pct"),
                    "sightings"))


def _names(codes: DataFrame, prefix: str) -> DataFrame:
    # Fixed-size lookup dimension: one row per slug.
    return codes.select(F.col("slug").alias(f"_{prefix}_slug"), F.col("name").alias(f"_{prefix}_name"))


def segment_yield_trend(page_log: DataFrame, master_rows: DataFrame, regions: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Per crawled segment and run: pages a crawl keeps, cards on them, adverts first
    stored in that run for that segment, and that count as a share of the cards.

    Segments in the crawl log are slugs; they are named through the code tables
    (an unknown slug keeps its slug) so they meet the stored adverts' labels.
    ``master_rows`` has one row per advert: (run_id, deal, region, category).
    """
    seg = ["run_id", "deal", "region", "category"]
    kept = (usable_pages(page_log).groupBy(*seg)
            .agg(F.count(F.lit(1)).alias("pages_kept"), F.sum("n_cards").alias("cards_found")))
    deal_map = F.create_map(*[x for k, v in DEALS.items() for x in (F.lit(k), F.lit(v))])
    named = (kept.join(F.broadcast(_names(regions, "r")), F.col("region") == F.col("_r_slug"), "left")
             .join(F.broadcast(_names(categories, "c")), F.col("category") == F.col("_c_slug"), "left")
             .select("run_id",
                     F.coalesce(F.try_element_at(deal_map, F.col("deal")), F.col("deal")).alias("deal"),
                     F.coalesce("_r_name", "region").alias("region"),
                     F.coalesce("_c_name", "category").alias("category"),
                     "pages_kept", "cards_found"))
    new = master_rows.groupBy(*seg).agg(F.count(F.lit(1)).alias("new_adverts"))
    cards = F.col("cards_found")
    return (named.join(new, seg, "left")
            .withColumn("new_adverts", F.coalesce("new_adverts", F.lit(0)).cast("long"))
            .withColumn("share_new", F.when(cards > 0, F.round(F.col("new_adverts") / cards, 4))))


def advert_lifetimes(adverts: DataFrame) -> DataFrame:
    """Per advert URL: the segment it was first seen in, first and last sighting,
    the last run it was seen in, how often it was seen, and the calendar days
    between first and last sighting."""
    rows = adverts.select(canonical_url("url").alias("url"), "seq", "run_id", "region", "category", "scraped_at")
    per_url = (rows.filter(F.col("url").isNotNull()).groupBy("url")
               .agg(F.min(F.struct("seq", "region", "category")).alias("_f"),
                    F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
                    F.max("run_id").alias("last_run"), F.count(F.lit(1)).alias("sightings")))
    days = F.datediff(F.col("last_seen").cast("date"), F.col("first_seen").cast("date"))
    return per_url.select("url", F.col("_f.region").alias("region"), F.col("_f.category").alias("category"),
                          "first_seen", "last_seen", "last_run", "sightings", days.alias("days_listed"))


def days_on_market(lifetimes: DataFrame, latest_run) -> DataFrame:
    """Per region and category: adverts, median and mean days listed, and how many
    were still seen in ``latest_run`` (a run label or a scalar column)."""
    return (lifetimes.groupBy("region", "category")
            .agg(F.count(F.lit(1)).alias("adverts"),
                 F.median("days_listed").alias("median_days"),
                 F.round(F.avg("days_listed"), 2).alias("mean_days"),
                 F.count_if(F.col("last_run") == latest_run).alias("seen_in_latest_run")))


def price_moves(adverts: DataFrame) -> DataFrame:
    """How prices of adverts seen again compare with the price first stored for them.

    Per region, category and run: adverts seen again, those with two usable prices,
    the shares of these that fell and rose, and the median change in percent.
    """
    rows = (adverts.select(canonical_url("url").alias("url"), "seq", "run_id", "region", "category", "price")
            .filter("url is not null"))
    per_run = rows.groupBy("url", "run_id").agg(F.min(F.struct("seq", "price")).alias("_f"),
                                                F.max(F.struct("seq", "region", "category", "price")).alias("_l"))
    first = per_run.groupBy("url").agg(F.min(F.struct("_f.seq", "run_id", "_f.price")).alias("_first"))
    usable = lambda p: (p > 0) & (p < float("inf"))
    old, new = F.col("_first.price"), F.col("_l.price")
    again = (per_run.join(first, "url").filter(F.col("run_id") != F.col("_first.run_id"))
             .select(F.struct("_l.region", "_l.category", "run_id").alias("segment"),
                     F.when(usable(old) & usable(new), F.lit(100.0) * (new - old) / old).alias("change")))
    counts = again.groupBy("segment").agg(
        F.count(F.lit(1)).alias("seen_again"), F.count("change").alias("compared"),
        F.count_if(F.col("change") < 0).alias("_fell"), F.count_if(F.col("change") > 0).alias("_rose"))
    middle = exact_medians(again, F.col("change"), "segment").filter("not overall").drop("overall")
    return counts.join(middle, "segment", "left").select(
        "segment.*", "seen_again", "compared", F.try_divide("_fell", "compared").alias("fell_share"),
        F.try_divide("_rose", "compared").alias("rose_share"), F.col("median").alias("median_change_pct"))


def rental_yield(base: DataFrame) -> DataFrame:
    """A year's median rent per m² as a percentage of the median sale price per m², per region and category.

    ``base`` has one row per advert.  Segments without a usable sale or without a usable rent are left out.
    """
    low = F.when(F.col("deal") == "sale", 5_000).when(F.col("deal") == "rent", 0)
    rows = (base.filter((F.col("area_m2") > 0) & (F.col("area_m2") < 5_000) & (F.col("price") > low)
                        & (F.col("price") < 5_000_000))
            .select(F.struct("region", "category", "deal").alias("kind"), (F.col("price") / F.col("area_m2")).alias("ppm")))
    kinds = (rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
             .join(exact_medians(rows, F.col("ppm"), "kind").filter("not overall"), "kind"))
    of = lambda deal, c: F.max(F.when(F.col("kind.deal") == deal, F.col(c)))
    return (kinds.groupBy("kind.region", "kind.category")
            .agg(of("sale", "n").alias("n_sale"), of("rent", "n").alias("n_rent"),
                 of("sale", "median").alias("sale_ppm"), of("rent", "median").alias("rent_ppm"))
            .filter("n_sale is not null and n_rent is not null")
            .withColumn("yield_pct", F.lit(1200.0) * F.col("rent_ppm") / F.col("sale_ppm")))


def underpriced(adverts: DataFrame, gap_pct: float = -20.0, min_n: int = 3) -> DataFrame:
    """Sale adverts whose latest price per m² lies at least 20 % below the median of comparable ones.

    Comparable are the current sale adverts of the same category, type and place, else of
    the same category and type, else of the category: the first group with ``min_n`` of them.
    """
    wanted = ["deal", "category", "building_type", "municipality", "location", "price", "area_m2"]
    latest = (adverts.select(canonical_url("url").alias("url"), F.struct("seq", *wanted).alias("_r"))
              .filter("url is not null").groupBy("url").agg(F.max("_r").alias("_r")).select("url", "_r.*"))
    rows = (latest.filter((F.col("deal") == "sale") & (F.col("price") > 5_000) & (F.col("price") < 5_000_000)
                          & (F.col("area_m2") > 0) & (F.col("area_m2") < 5_000))
            .select("seq", "url", "price", (F.col("price") / F.col("area_m2")).alias("ppm"), "category",
                    clean_label("building_type").alias("building_type"),
                    F.coalesce(clean_label("municipality"), clean_label("location")).alias("place")))
    rows = stage(rows, "current-sales")
    none = F.lit(None).cast("string")
    group = lambda tier, kind, place: F.struct(F.lit(tier).alias("tier"), F.col("category").alias("category"),
                                               kind.alias("building_type"), place.alias("place"))
    kind, place = F.col("building_type"), F.col("place")
    tiers = {"type_place": F.when(kind.isNotNull() & place.isNotNull(), group("type_place", kind, place)),
             "type": F.when(kind.isNotNull(), group("type", kind, none)), "category": group("category", none, none)}
    members = rows.select("ppm", F.explode(F.array(*tiers.values())).alias("tier")).filter("tier is not null")
    sizes = members.groupBy("tier").agg(F.count(F.lit(1)).alias("n")).filter(
        (F.col("n") >= min_n) | (F.col("tier.tier") == "category"))
    stats = stage(sizes.join(exact_medians(members, F.col("ppm"), "tier").filter("not overall"), "tier")
                  .select("tier", F.struct("tier.tier", "n", "median").alias("found")), "tier-medians")
    for name, key in tiers.items():
        own = stats.filter(F.col("tier.tier") == name).select(F.col("tier").alias("_key"), F.col("found").alias(f"_{name}"))
        rows = rows.withColumn("_own", key).join(own, F.col("_own") == F.col("_key"), "left").drop("_own", "_key")
    best = F.coalesce(*[F.col(f"_{name}") for name in tiers])
    return (rows.withColumn("_b", best)
            .select("seq", "url", "price", "ppm", F.col("_b.tier").alias("tier"), F.col("_b.n").alias("comp_n"),
                    F.col("_b.median").alias("comp_ppm"))
            .withColumn("gap_pct", F.lit(100.0) * (F.col("ppm") - F.col("comp_ppm")) / F.col("comp_ppm"))
            .filter(F.col("gap_pct") <= gap_pct))
