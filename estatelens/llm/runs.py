"""Carry out a plan made of runs: intervals of exact positions that share one treatment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_runs(ranked: DataFrame, runs: list[tuple[int, int, int]], fixed: str, counted: str) -> DataFrame:
    """Give rows what their run says, by their 1-based ``position``.

    ``runs`` holds (rows, value, first): the next ``rows`` positions get ``value`` in the column
    ``fixed`` and first, first + 1, ... in the column ``counted``.  The plan's length follows the
    number of different treatments, never the number of rows.
    """
    table = np.array([r for r in runs if r[0]] or [(0, 0, 0)], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(table[:, 0])[:-1]])

    @F.pandas_udf("value long, number long")
    def treat(position: pd.Series) -> pd.DataFrame:
        at = position.to_numpy() - 1
        run = np.searchsorted(starts, at, side="right") - 1
        return pd.DataFrame({"value": table[run, 1], "number": table[run, 2] + at - starts[run]})

    return (ranked.withColumn("_run", treat("position"))
            .withColumn(fixed, F.col("_run.value")).withColumn(counted, F.col("_run.number")).drop("_run"))
