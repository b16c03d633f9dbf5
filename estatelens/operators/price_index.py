"""Price index at constant quality: what a month adds to prices once region, category and size are accounted for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "month date, n long, price_index double, change_pct double"


def constant_quality_index(sales: DataFrame) -> DataFrame:
    """Monthly index of ``price``, 100 at the average sale, from one least-squares fit over all ``sales``.

    ln(price) is an effect of the month of ``scraped_at``, one of ``region``, one of ``category`` (null is
    a value of each) and a slope on ln(``area_m2``); prices and areas must be positive.  Spark sums up each month, region
    and category; the fit needs only these sums, and both labels come from short fixed lists.
    """
    x, y = F.log("area_m2"), F.log("price")
    cells = (sales.groupBy(F.trunc("scraped_at", "month").alias("month"), "region", "category")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"),
                  F.var_pop(x).alias("xx"), F.covar_pop(x, y).alias("xy")).toPandas())
    if cells.empty:
        return sales.sparkSession.createDataFrame([], INDEX)
    months, month = np.unique(cells["month"].to_numpy(), return_inverse=True)
    effects = [np.eye(len(months))[month]]
    for label in ("region", "category"):
        code = cells[label].factorize(use_na_sentinel=False)[0]
        effects.append(np.eye(code.max() + 1)[code])
    n, size = cells["n"].to_numpy(float), cells["x"].to_numpy() - np.average(cells["x"], weights=cells["n"])
    design = np.column_stack([*effects, size])
    gram, target = design.T @ (design * n[:, None]), design.T @ (n * cells["y"].to_numpy())
    gram[-1, -1] += n @ cells["xx"]
    target[-1] += n @ cells["xy"]
    effect = np.linalg.lstsq(gram, target, rcond=1e-12)[0][:len(months)]
    sold = np.bincount(month, n)
    index = 100 * np.exp(effect - np.average(effect, weights=sold))
    change = [None, *(100 * (index[1:] / index[:-1] - 1)).tolist()]
    return sales.sparkSession.createDataFrame(list(zip(months.tolist(), sold.astype(int).tolist(), index.tolist(), change)), INDEX)
