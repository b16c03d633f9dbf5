"""The periods during which each advert stood at one price, kept as a table that grows run by run.

The stored table has two parts under one folder, both in numbered batches:
``sightings`` holds what every run saw, and ``periods`` the periods of the adverts
that a batch touched.  An advert's periods are those of its latest batch, so a run
only writes about the adverts it holds, and a late sighting may split or join earlier periods.
One writer at a time adds runs.  A run that failed halfway is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import canonical_url
from estatelens.operators.ranking import running_sum, with_position

SIGHTINGS = "url string, scraped_at timestamp_ntz, seq long, price double, batch long"
PERIODS = "url string, valid_from timestamp_ntz, valid_to timestamp_ntz, price double, sightings long, batch long"


def price_sightings(adverts: DataFrame) -> DataFrame:
    """One row per advert and time it was seen, the last stored one (largest ``seq``) if there are several.

    A price that is not a number is null.  Rows with a blank URL or no time are left out.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    rows = adverts.select(canonical_url("url").alias("url"), F.col("scraped_at").cast("timestamp_ntz"), "seq", price.alias("price"))
    return (rows.filter("url is not null and scraped_at is not null").groupBy("url", "scraped_at")
            .agg(F.max(F.struct("seq", "price")).alias("_last")).select("url", "scraped_at", "_last.*"))


def price_periods(sightings: DataFrame) -> DataFrame:
    """Longest runs of an advert's consecutive sightings at one price; the last period is open (``valid_to`` null).

    Sightings are compared by exact position and numbered by ranges, so one advert may have any number of them.
    """
    ranked = with_position(price_sightings(sightings), ["url", "scraped_at"])
    before = ranked.select((F.col("position") + 1).alias("position"), F.col("url").alias("_url"), F.col("price").alias("_price"))
    same = F.col("url").eqNullSafe(F.col("_url")) & F.col("price").eqNullSafe(F.col("_price"))
    marked = ranked.join(before, "position", "left").select("url", "scraped_at", "price", (~same).cast("long").alias("_new"))
    periods = (running_sum(marked, "url", ["scraped_at"], "_new", "_no").groupBy("url", "_no")
               .agg(F.min("scraped_at").alias("valid_from"), F.max("price").alias("price"), F.count(F.lit(1)).alias("sightings")))
    after = periods.select("url", (F.col("_no") - 1).alias("_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(after, ["url", "_no"], "left").select("url", "valid_from", "valid_to", "price", "sightings")


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """All periods of the history stored at ``path``."""
    stored = spark.read.schema(PERIODS).parquet(f"{path}/periods")
    latest = stored.groupBy("url").agg(F.max("batch").alias("batch"))
    return stored.join(latest, ["url", "batch"]).select("url", "valid_from", "valid_to", "price", "sightings")


def add_to_price_history(adverts: DataFrame, path: str) -> None:
    """Add the sightings of ``adverts`` to the history at ``path``, which is made if there is none.

    Runs may come in any order and more than once: the history is that of all sightings together.
    """
    spark = adverts.sparkSession
    last = {}
    for name, schema in (("sightings", SIGHTINGS), ("periods", PERIODS)):
        spark.createDataFrame([], schema).write.partitionBy("batch").mode("ignore").parquet(f"{path}/{name}")
        last[name] = spark.read.schema(schema).parquet(f"{path}/{name}").agg(F.max("batch")).first()[0] or 0

    def write(rows: DataFrame, name: str) -> None:
        rows.withColumn("batch", F.lit(max(last.values()) + 1)).write.partitionBy("batch").mode("append").parquet(f"{path}/{name}")

    write(price_sightings(adverts), "sightings")
    seen = spark.read.schema(SIGHTINGS).parquet(f"{path}/sightings")
    touched = seen.filter(F.col("batch") > last["periods"]).select("url").distinct()
    write(price_periods(seen.join(touched, "url", "left_semi")), "periods")
