"""Accuracy of price predictions, computed in one distributed aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.market import histogram


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: n, R² (0 for a constant target), MAE, RMSE, MAPE over non-zero
    actuals, and MAE as a percentage of the median actual value."""
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    s = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"), F.var_pop(a).alias("_var"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("_ape"), F.median(a).alias("_med"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n"))).otherwise(F.lit(0.0))
    return s.select("n", r2.alias("r2"), "mae", "rmse", (F.lit(100.0) * F.col("_ape")).alias("mape"),
                    F.try_divide(F.lit(100.0) * F.col("mae"), F.col("_med")).alias("mae_pct"))


def residual_report(scored: DataFrame, bins: int = 18, relative: bool = False,
                    actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Histogram of actual − predicted (or of it as a percentage of actual) with the mean error."""
    e = F.col(actual) - F.col(predicted)
    if relative:
        e = F.when(F.col(actual) != 0, F.lit(100.0) * e / F.col(actual))
    errors = scored.select(e.alias("error"))
    return histogram(errors, "error", bins, prefix="error", median=False)
