"""Incremental ingest of result pages as a Structured Streaming query.

Stored pages arrive as Parquet files in a landing folder.  Each micro-batch
runs the batch ingest (challenge check, card extraction, typing, labels,
first sighting per URL) and appends the URLs that neither the base master
nor earlier micro-batches hold.  The stream's own output table is the state:
keys never expire and no page is too late, so no watermark is used.  A
replayed micro-batch writes under its own run label with dynamic partition
overwrite and leaves that label out of the known URLs, so a retry after a
failure stores the same rows once.  A single writer is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.plans.ingest import ingest_pages
from estatelens.sources.sinks import append_listings


def stored_urls(spark: SparkSession, path: str) -> DataFrame:
    """What earlier micro-batches stored.  Only a missing folder counts as none: any other read error stops the stream."""
    schema = "seq long, url string, run_id string"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_ingest_stream(spark: SparkSession, landing: str, schema, base_master: DataFrame, out_path: str,
                        checkpoint: str, regions: DataFrame, categories: DataFrame,
                        files_per_batch: int | None = None):
    """Start the stream with ``availableNow``; it stops once every landed file is ingested.

    Without ``files_per_batch`` a micro-batch takes every file landed since the
    last one, so pages that landed together (one crawl run) are ingested
    together and their first sightings follow arrival order.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-{batch_id:06d}"
        done = stored_urls(spark, out_path).filter(F.col("run_id") != run)
        known = base_master.select("seq", "url").unionByName(done.select("seq", "url"))
        new = ingest_pages(batch, known, regions, categories, run)
        append_listings(new, out_path)

    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(landing)
            .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
