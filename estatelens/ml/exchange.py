"""Training in one Spark job: tasks keep their rows and add up small arrays among themselves.

Barrier execution starts all tasks of a stage together and lets them exchange messages,
so a training loop of hundreds of steps needs no job per step.  If an executor is
lost, Spark starts the whole stage again, which gives the same result.  An exchange takes
about a second and every task receives the messages of all others, so tasks
should hold many rows each; a single task exchanges nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import ship_library, stage

Total = Callable[[np.ndarray], np.ndarray]


def add_up(values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over all tasks of the stage; every task gets the same numbers."""
    context = BarrierTaskContext.get()
    if len(context.getTaskInfos()) == 1:
        return values
    messages = context.allGather(base64.b64encode(values.astype(np.float64).tobytes()).decode())
    return sum(np.frombuffer(base64.b64decode(m)) for m in messages).reshape(values.shape)


def labelled_rows(df: DataFrame, label: str = "label", held_out: Column | None = None) -> DataFrame:
    """The ``features`` as an array ``x``, the label ``y``, and ``held`` for the rows of ``held_out``."""
    return df.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"),
                     (F.lit(False) if held_out is None else held_out).alias("held"))


def spread_rows(rows: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Labelled rows dealt over ``tasks``; equal rows have equal places."""
    place = F.xxhash64(F.lit(seed), "x", "y")
    return rows.repartition(tasks, place).sortWithinPartitions(place, "y")


def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature matrix, labels and marks of held-out rows of a batch of labelled rows."""
    return (np.array(batch.column("x").flatten()).reshape(batch.num_rows, -1), np.array(batch.column("y")),
            batch.column("held").to_numpy(zero_copy_only=False))


def train_together(df: DataFrame, train: Callable[..., Iterator[pa.RecordBatch]], schema: str, rows_per_task: int,
                   seed: int, label: str = "label", held_out: Column | None = None) -> DataFrame:
    """Run ``train(x, y, held, total, task)`` once on each part of the rows, all at the same time.

    ``x`` is a matrix of the ``features``, ``y`` the label, ``held`` marks the rows of ``held_out``, ``total``
    is :func:`add_up`, and ``task`` the part's number.  All tasks must call ``total`` equally often; what the first
    one yields is the result, which is stored.  The number of parts follows the number of rows, within the cores
    that the session has at once.  Equal rows have equal places, so a seed fixes the result whatever the input's order.
    """
    spark = df.sparkSession
    ship_library(spark)
    rows = labelled_rows(df, label, held_out)
    n, first = rows.count(), rows.first()
    if first is None:
        raise ValueError("there are no rows to train on")
    none = np.zeros((0, len(first["x"]))), np.zeros(0), np.zeros(0, bool)
    tasks = min(-(-n // rows_per_task), spark.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = BarrierTaskContext.get().partitionId()
        parts = [none] + [arrays(b) for b in batches if b.num_rows]
        x, y, held = map(np.concatenate, zip(*parts))
        for out in train(x, y, held, add_up, task):
            if task == 0:
                yield out

    return stage(spread_rows(rows, tasks, seed).mapInArrow(run, schema, barrier=True), "trained")
