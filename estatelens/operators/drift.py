"""How far the values of newer rows have moved from those of older ones, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import clean_label
from estatelens.operators.ranking import running_sum
from estatelens.session import stage


def feature_drift(rows: DataFrame, numbers: list[str], labels: list[str], bins: int = 10) -> DataFrame:
    """Jensen-Shannon divergence (0: alike, 1: nothing in common) between old and new rows (``is_old``), per feature.

    Numbers are binned at the old rows' exact quantiles, labels by value; null is a bin.
    ``unseen_share`` is the share of new rows with a label that no old row has.  All steps after the
    first work on counts of distinct values, so no value's rows meet in one task.  Without old
    or without new rows there is nothing to compare, and both figures are null.
    """
    def value(name, number=None, label=None):
        return F.struct(F.lit(name).alias("feature"), (F.lit(None) if number is None else number).cast("double").alias("number"),
                        (F.lit(None) if label is None else label).cast("string").alias("label"))

    values = ([value(c, number=F.when(~F.isnan(F.col(c).cast("double")), F.col(c))) for c in numbers]
              + [value(c, label=clean_label(c)) for c in labels])
    counts = stage(rows.select("is_old", F.explode(F.array(*values)).alias("_v")).select("is_old", "_v.*")
                   .groupBy("feature", "number", "label")
                   .agg(F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")), "drift")

    known = running_sum(counts.filter("number is not null and old > 0"), "feature", ["number"], "old", "_upto")
    sizes = known.groupBy("feature").agg(F.max("_upto").alias("_all"))
    places = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda k: F.floor(k * F.col("_all") / bins))
    here = F.filter(places, lambda at: (at < F.col("_upto")) & (at >= F.col("_upto") - F.col("old")))
    cuts = (known.join(sizes, "feature").filter(F.size(here) > 0)
            .groupBy("feature").agg(F.collect_set("number").alias("_cuts")))  # at most bins - 1 values

    above = F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<double>")), lambda cut: cut <= F.col("number")))
    binned = (counts.join(cuts, "feature", "left")
              .withColumn("_bin", F.when(F.col("number").isNotNull(), above))
              .groupBy("feature", "_bin", "label").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    totals = binned.groupBy("feature").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"))
    p, q = F.try_divide("old", "n_old"), F.try_divide("new", "n_new")

    def part(share):
        return F.when(share == 0, 0.0).otherwise(share * F.log2(2 * share / (p + q)))

    unseen = F.when(F.col("label").isNotNull() & (F.col("old") == 0), q).otherwise(q * 0)
    return (binned.join(totals, "feature").groupBy("feature", "n_old", "n_new")
            .agg(F.sum((part(p) + part(q)) / 2).alias("drift"), F.sum(unseen).alias("unseen_share"))
            .withColumn("unseen_share", F.when(F.col("feature").isin(labels), F.col("unseen_share"))))
