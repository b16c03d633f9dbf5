"""Projections and row filters over listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import trim_ws
from estatelens.operators.ranking import trim_by_rank, upper_cutoff_by_index


def filter_building_types(df: DataFrame, types: list[str]) -> DataFrame:
    """Rows whose building type equals an entry of ``types``, ignoring case and padding."""
    wanted = sorted({t.strip().lower() for t in types})
    return df.filter(F.lower(trim_ws("building_type")).isin(wanted))


def trim_upper_pairs(df: DataFrame, x: str = "area_m2", y: str = "price", q: float = 0.99,
                     min_keep: int = 5) -> DataFrame:
    """Keep pairs with both values at most their column's element at index floor(n*q).

    If fewer than ``min_keep`` pairs would remain all are kept; with fewer than
    ``min_keep`` pairs there is no result.  The cut-offs come from exact
    distributed ranks and reach the filter as scalar subqueries.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    cx = upper_cutoff_by_index(pairs, x, q).select(f"{x}_cut", f"{x}_n")
    cy = upper_cutoff_by_index(pairs, y, q).select(f"{y}_cut")
    x_cut, n = cx.select(f"{x}_cut").scalar(), cx.select(f"{x}_n").scalar()
    y_cut = cy.select(f"{y}_cut").scalar()
    inside = (F.col(x) <= x_cut) & (F.col(y) <= y_cut)
    kept = pairs.agg(F.count_if(inside).alias("_k")).select("_k").scalar()
    return pairs.filter((n >= min_keep) & (inside | (kept < min_keep)))


def model_ready_rows(market: DataFrame, year_floor: int = 1900) -> DataFrame:
    """Rows fit for the baseline model.

    Land and year medians are taken over all market rows first; then rows need
    a positive area, missing land and years at or below ``year_floor`` take the
    medians, and rows still incomplete are dropped.
    """
    year_ok = F.when(F.col("year_built") > year_floor, F.col("year_built"))
    med = market.agg(F.median("land_m2").alias("land_med"), F.median(year_ok).alias("year_med")).first()
    land_med, year_med = F.lit(med["land_med"]).cast("double"), F.lit(med["year_med"]).cast("double")
    out = (market.filter(F.col("area_m2") > 0)
           .withColumn("land_m2", F.coalesce(F.col("land_m2").cast("double"), land_med))
           .withColumn("year_built", F.coalesce(year_ok.cast("double"), year_med)))
    return out.dropna(subset=["price", "area_m2", "land_m2", "year_built"])


def model_ready_trimmed(market: DataFrame, min_rows: int = 40) -> DataFrame:
    """:func:`model_ready_rows` minus 5 % at each price end once there are ``min_rows``."""
    return trim_by_rank(model_ready_rows(market), "price", 0.05, min_rows=min_rows)
