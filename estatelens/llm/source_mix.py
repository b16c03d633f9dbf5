"""Mix sources to target weights by fitting whole documents into word budgets.

Every source gets a share of the mix by weight, at most ``max_repeats`` times its own
size.  What whole copies of the source leave of its target is a budget for single
documents.  Documents are counted by exact length: each length first gives its even
share, long lengths then give single documents while they fit, and a bounded knapsack
over the remaining counts fills the last words.  Which documents of a length are taken
follows from a seeded hash of their ids, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.ranking import with_position
from estatelens.session import ship_library, stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
LAST_WORDS = 4096


def source_targets(sizes: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, take the
    weights in turn and share ``share`` times all words.  A target stops at
    ``max_repeats`` times its source's size; the excess is shared out again by weight.
    """
    totals = with_position(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                           [F.col("source").isNull(), "source"], "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, len(weights)) + 1).cast("int"))
    totals = stage(totals.select("source", "source_no", "source_size", weight.alias("weight"),
                                 (F.col("source_size") * F.lit(float(max_repeats))).alias("most")), "sources")
    words = totals.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while before is None or level > before:
        before = level
        full = F.col("most") <= F.lit(level) * F.col("weight")
        used, free = totals.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        level = max(before, (share * words - used) / free) if free else before
    target = F.least("most", F.lit(level) * F.col("weight"))
    return totals.select("source", "source_no", "source_size", target.alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as they can from below."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order.tolist():
        if left <= LAST_WORDS:
            break
        more = min(int(counts[i] - taken[i]), max(0, left - LAST_WORDS) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # Bounded knapsack: bit w of ``reach`` says that exactly w more words can be taken.
    reach, steps, room = 1, [], (1 << (left + 1)) - 1
    for i in order[::-1].tolist():
        length, spare = int(lengths[i]), int(counts[i] - taken[i])
        if length > left or reach >> left & 1:
            break
        spare, size = min(spare, left // length), 1
        while spare:
            size = min(size, spare)
            steps.append((reach, i, size))
            reach = (reach | reach << (length * size)) & room
            spare, size = spare - size, 2 * size
    words = reach.bit_length() - 1
    for earlier, i, size in reversed(steps):
        if not earlier >> words & 1:
            taken[i] += size
            words -= size * int(lengths[i])
    return taken


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                share: float = 1.5, max_repeats: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
                seed: int = 0) -> DataFrame:
    """How often each document enters the mix: ``id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts words (null text: 0), ``taken`` is size times copies.  Documents
    without words cost nothing and enter once.  Rows that share an id are told apart
    by nothing but their size and source, so equal ones may trade places.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = stage(documents.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                                  F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
                                  .alias("size")), "sizes")
    sources = source_targets(rows, share, max_repeats, weights)
    lengths = (rows.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).alias("l")
               .join(sources.alias("s"), F.expr("l.source <=> s.source"))
               .select("source_no", "source_size", "target", "size", "n"))

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        whole = int(target // size)
        more = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), round(target - whole * size))
        return pd.DataFrame({"source_no": group["source_no"], "size": group["size"], "whole": whole, "more": more})

    plans = lengths.groupBy("source_no").applyInPandas(plan, "source_no long, size long, whole long, more long")
    numbered = (rows.alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source"))
                .select("id", "size", "source_no", "source_size", "target",
                        F.xxhash64(F.lit(seed), F.col("id")).alias("_draw")))
    ranked = with_position(numbered, ["source_no", "size", "_draw", "id"])
    cells = stage(ranked.groupBy("source_no", "size").agg(F.min("position").alias("start"))
                  .join(plans, ["source_no", "size"], "left"), "mixplan")
    copies = (F.when(F.col("size") == 0, 1)
              .otherwise(F.col("whole") + (F.col("position") - F.col("start") < F.col("more")).cast("long")))
    return (ranked.join(cells, ["source_no", "size"]).withColumn("copies", copies.cast("long"))
            .select("id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def repeat_documents(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` says, columns unchanged.

    Rows that share an id all follow the largest number of copies among them; rows without an id enter once.
    """
    mix = (mix_sources(documents, id_col, **options).filter("id is not null and copies != 1")
           .groupBy(F.col("id").alias("_mixed")).agg(F.max("copies").cast("int").alias("_copies")))
    times = F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1))))
    return (documents.join(mix, documents[id_col].cast("long") == mix["_mixed"], "left")
            .select(*[documents[c] for c in documents.columns], times.alias("_time")).drop("_time"))
