"""Valuation requests answered as they arrive, from the saved forest and its lookups.

Each micro-batch completes its requests, values them and writes the answers under its own
label with dynamic partition overwrite, so a batch repeated after a failure replaces
what it wrote.  Requests that earlier batches answered are passed over.  Advert rows are read only when
the stream starts and the adverts have changed since the model was saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import forest_valuation as fv
from estatelens.operators import valuation as vl
from estatelens.plans.valuation_jobs import ValuationModel, valuation_forest
from estatelens.session import scratch_path
from estatelens.sources.tables import valuation_requests

ANSWERS = ("request_id long, estimate double, low double, high double, tier string, comp_n long, comp_median double, "
           "gap_pct double, grade string, batch string")


def answer_requests(requests: DataFrame, saved: ValuationModel, defaults: dict) -> DataFrame:
    """Estimate, band, comparables and grade of each request; comparables follow the labels that it gave itself."""
    valued = fv.value_with_forest(saved.forest, saved.features.transform(vl.fill_requests(requests, defaults)))
    comps = vl.pick_comparables(requests, saved.lookups)
    return (vl.grade_valuations(valued.select("request_id", "estimate", "band_low", "band_high"), comps)
            .join(comps.select("request_id", "tier", F.col("n").alias("comp_n")), "request_id")
            .select("request_id", "estimate", F.col("band_low").alias("low"), F.col("band_high").alias("high"),
                    "tier", "comp_n", "comp_median", "gap_pct", "grade"))


def start_valuation_stream(requests: DataFrame, saved: ValuationModel, out: str, checkpoint: str):
    """Start answering a stream of requests into ``out``; it stops once everything that has arrived is answered."""
    defaults = vl.saved_defaults(saved.lookups, saved.medians)
    requests.sparkSession.createDataFrame([], ANSWERS).write.partitionBy("batch").mode("ignore").parquet(out)

    def process(rows: DataFrame, batch_id: int) -> None:
        batch = f"b{batch_id:08d}"
        done = rows.sparkSession.read.schema(ANSWERS).parquet(out).filter(F.col("batch") != batch)
        new = rows.dropDuplicates(["request_id"]).join(done.select("request_id"), "request_id", "left_anti")
        (answer_requests(new, saved, defaults).withColumn("batch", F.lit(batch)).write.partitionBy("batch")
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out))

    return (requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def value_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every valuation request, read as a stream and valued once from the saved model."""
    schema, out = valuation_requests(spark, root).schema, scratch_path(spark, "valuations")
    # A stream reads a folder or a pattern, not a single file; this pattern fits the table in either form.
    stream = spark.readStream.schema(schema).parquet(f"{root}/valuation_request[s].parquet")
    start_valuation_stream(stream, valuation_forest(spark, root), out, scratch_path(spark, "valuations-progress")).awaitTermination()
    return spark.read.schema(ANSWERS).parquet(out).drop("batch")
