"""Writers for the master table and CSV exports.

The master is Parquet partitioned by ``run_id``.  Appends overwrite only the
partitions they write (dynamic partition overwrite), so retrying a failed or
repeated append can never store a run twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_listings(rows: DataFrame, master_path: str) -> bool:
    """Write ``rows`` into their ``run_id`` partitions of the master.

    Only the partitions present in ``rows`` are replaced, so a retry stores the
    same rows again instead of adding them twice.  An empty input writes
    nothing and leaves the master as it is; the result says whether anything
    was written.
    """
    # Kept until they are written, so looking for a first row does not compute them twice.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return False
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(master_path))
        return True
    finally:
        rows.unpersist()


def read_master_run(spark: SparkSession, master_path: str, run_id: str) -> DataFrame:
    """The rows of one run, read with partition pruning."""
    return spark.read.parquet(master_path).filter(F.col("run_id") == F.lit(run_id))


# Column types of the SQL listing table.
SQL_TYPES = {"price": "decimal(12,2)", "area_m2": "decimal(10,2)", "land_m2": "decimal(12,2)",
             "year_built": "smallint", "price_per_m2": "decimal(10,2)"}
SQL_COLUMNS = ["title", "location", "municipality", "price", "area_m2", "land_m2", "rooms", "year_built",
               "energy_class", "price_per_m2", "building_type", "scraped_at", "url", "description"]


def write_listings_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> int:
    """Insert listing rows into a SQL table keyed by unique URL, skipping URLs already there.

    The stored keys are read once over JDBC and removed with a left anti join,
    the rest is cast to the table's types and appended.  Returns the number of
    rows inserted; a second run with the same input inserts 0.  Write errors
    surface instead of being swallowed.
    """
    spark = rows.sparkSession
    props = dict(properties or {})
    typed = rows.select(*[F.col(c).cast(SQL_TYPES[c]).alias(c) if c in SQL_TYPES else F.col(c)
                          for c in SQL_COLUMNS])
    stored = spark.read.jdbc(url, f"(SELECT url FROM {table}) stored", properties=props)
    fresh = typed.join(stored, "url", "left_anti").cache()
    n = fresh.count()
    if n:
        fresh.write.jdbc(url, table, mode="append", properties=props)
    fresh.unpersist()
    return n
