"""Price-drop alerts as a Structured Streaming query over advert sightings.

Each micro-batch compares every sighting with the advert's previous one by ``seq``, from the
same batch or from earlier ones.  Alerts and sightings are written under the batch's own label
with dynamic partition overwrite, so a batch that is repeated after a failure replaces what it wrote.
A sighting may arrive after later ones: it is then compared with its neighbours, and the alert of the
sighting that follows it is corrected or withdrawn.  Rows that repeat a ``seq`` are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import canonical_url
from estatelens.operators.ranking import with_position
from estatelens.session import scratch_path
from estatelens.plans.sql_common import canon_url
from estatelens.sources.tables import read_table

ALERTS = "seq long, run_id string, url string, old_price double, new_price double, drop_pct double, batch string"
SIGHTINGS = "url string, seq long, run_id string, price double, batch string"


def price_changes(sightings: DataFrame) -> DataFrame:
    """Sightings (``url``, ``seq``, ``run_id``, ``price``, ``is_new``) beside the advert's one before, where either is new.

    ``drop_pct`` is null where the price did not fall.  Neighbours are joined by their exact positions,
    so one advert may have any number of sightings.
    """
    ranked = with_position(sightings, ["url", "seq"])
    before = ranked.select((F.col("position") + 1).alias("position"), "url", F.col("price").alias("old_price"),
                           F.col("is_new").alias("_new"))
    drop = F.lit(100.0) * (F.col("old_price") - F.col("price")) / F.col("old_price")
    return (ranked.join(before, ["position", "url"]).filter("is_new or _new")
            .select("seq", "run_id", "url", "old_price", F.col("price").alias("new_price"),
                    F.when(F.col("price") < F.col("old_price"), drop).alias("drop_pct"), "is_new"))


def _write(rows: DataFrame, path: str, batch: str) -> None:
    (rows.withColumn("batch", F.lit(batch)).write.partitionBy("batch").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def start_price_alerts(adverts: DataFrame, out: str, checkpoint: str):
    """Start alerting on a stream of adverts; it stops once everything that has arrived is handled.

    ``out`` receives ``alerts``, to be read with :func:`read_alerts`, and ``sightings``, what each batch saw.
    """
    spark = adverts.sparkSession
    for name, schema in (("alerts", ALERTS), ("sightings", SIGHTINGS)):
        spark.createDataFrame([], schema).write.partitionBy("batch").mode("append").parquet(f"{out}/{name}")

    def process(rows: DataFrame, batch_id: int) -> None:
        batch = f"b{batch_id:08d}"
        known = (rows.sparkSession.read.schema(SIGHTINGS).parquet(f"{out}/sightings").filter(F.col("batch") != batch)
                 .drop("batch"))
        new = (rows.select(canonical_url("url").alias("url"), "seq", "run_id", "price")
               .filter("url is not null and price > 0 and price < double('infinity')").dropDuplicates(["seq"])
               .join(known.select("url", "seq"), ["url", "seq"], "left_anti"))
        # Of the known sightings, only the last one before an advert's new ones and those after it can be neighbours.
        near = known.join(new.groupBy("url").agg(F.min("seq").alias("_from")), "url")
        last = (near.filter("seq < _from").groupBy("url").agg(F.max(F.struct("seq", "run_id", "price")).alias("_last"))
                .select("url", "_last.*"))
        old = near.filter("seq > _from").drop("_from").unionByName(last)
        changes = price_changes(new.withColumn("is_new", F.lit(True)).unionByName(old.withColumn("is_new", F.lit(False))))
        # An older sighting is written even without a drop, which withdraws an alert that it may have had.
        _write(changes.filter("drop_pct is not null or not is_new").drop("is_new"), f"{out}/alerts", batch)
        _write(new, f"{out}/sightings", batch)

    return (adverts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand: of each sighting the latest word, unless that withdrew it."""
    alerts = spark.read.schema(ALERTS).parquet(f"{out}/alerts")
    fields = [c for c in alerts.columns if c not in ("seq", "batch")]
    return (alerts.groupBy("seq").agg(F.max(F.struct("batch", *fields)).alias("_last"))
            .select("seq", *[f"_last.{c}" for c in fields]).filter("drop_pct is not null"))


def price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """An alert for each sighting of an advert at a lower price than at its previous one."""
    # A stream reads a folder or a pattern, not a single file; this pattern fits the table in either form.
    stream = spark.readStream.schema(read_table(spark, root, "adverts").schema).parquet(f"{root}/advert[s].parquet")
    out = scratch_path(spark, "price-alerts")
    start_price_alerts(stream, out, scratch_path(spark, "price-alerts-progress")).awaitTermination()
    return read_alerts(spark, out)


PRICE_DROP_ALERTS_SQL = f"""
WITH s AS (SELECT DISTINCT seq, run_id, {canon_url('url')} AS url, price FROM adverts),
p AS (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY seq) AS old_price FROM s
      WHERE url IS NOT NULL AND price > 0 AND isfinite(price))
SELECT seq, run_id, url, old_price, price AS new_price, 100 * (old_price - price) / old_price AS drop_pct
FROM p WHERE price < old_price"""
