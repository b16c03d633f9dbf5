"""Named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("adverts", "result_pages", "page_log", "detail_fields", "csv_exports",
          "valuation_requests", "region_codes", "category_codes")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def adverts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "adverts")


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_pages")


def page_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_log")


def detail_fields(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detail_fields")


def csv_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_exports")


def valuation_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "valuation_requests")


def region_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_codes")


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_codes")
