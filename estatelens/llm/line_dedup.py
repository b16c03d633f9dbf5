"""Drop lines that many documents repeat, with an index of line hashes kept in sorted runs.

The index is a set of runs in levels.  A run is a table with one row per line
key (hash, number of documents, largest document id), hash-partitioned and
sorted by hash, so runs are merged and anti-joined without being shuffled.
Each new batch of documents is anti-joined with the runs: keys that a run
already proves to be repeated and that the batch cannot change are left out,
the rest becomes a run of its own on level 0.  When a level holds ``fan_out``
runs, they are merged into one run on the next level.

A line's key is the line without ASCII white space at both ends and with A-Z
lower-cased.  Keys shorter than ``min_chars`` code points are never dropped.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import release_scratch, scratch_path, ship_library, stage

MIN_CHARS = 20
MIN_DOCUMENTS = 3
STRIP = b" \t\n\v\f\r"


def _key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key is too short to count."""
    key = line.strip(STRIP).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (``id``, ``key``) per document and distinct line key."""
    def keys(batches):
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
                own = {_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                found.extend(own)
                ids.extend([doc] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["id", "key"])

    ship_library(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.filter("id is not null").mapInArrow(keys, "id long, key binary")


class LineRuns:
    """Levelled sorted runs of line keys with their document counts."""

    def __init__(self, spark: SparkSession, fan_out: int = 4, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.fan_out, self.min_documents = spark, fan_out, min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]

    def _write(self, run: DataFrame, level: int) -> None:
        path, name = scratch_path(self.spark, "lines"), f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", path).saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append((name, path))

    def _drop(self, runs: list[tuple[str, str]]) -> None:
        for name, path in runs:
            self.spark.sql(f"DROP TABLE {name}")
            release_scratch(self.spark, [path])

    def _merged(self, runs: list[tuple[str, str]]) -> DataFrame:
        rows = self.spark.table(runs[0][0])
        for name, _ in runs[1:]:
            rows = rows.union(self.spark.table(name))
        return rows.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``id``, ``key``) rows; each document belongs to one batch."""
        new = lines.groupBy("key").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        for name, _ in [run for level in self.levels for run in level]:
            old = self.spark.table(name)
            new = new.join(old, (new["key"] == old["key"]) & (old["documents"] >= self.min_documents)
                           & (old["keeper"] >= new["keeper"]), "left_anti")
        self._write(new, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_out:
                self._write(self._merged(runs), level + 1)
                self._drop(runs)
                self.levels[level] = []

    def repeated(self) -> DataFrame:
        """Keys in at least ``min_documents`` documents, with the document that keeps them."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("documents") >= self.min_documents).select("key", "keeper")

    def close(self) -> None:
        """Delete the runs."""
        for runs in self.levels:
            self._drop(runs)
        self.levels = [[]]


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        batches: int = 4) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the largest id.

    Returns the documents with ``text_col`` replaced and ``n_lines`` (before),
    ``n_dropped`` added.  A null or empty text is one empty line; a text that
    loses all lines becomes empty.  Rows with one id count as one document.
    Rows without an id are kept whole and are not counted.  The documents enter the
    index in ``batches`` parts, as separate deliveries would.
    """
    spark = documents.sparkSession
    lines = stage(line_keys(documents, id_col, text_col, min_chars)
                  .withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")), "linekeys")
    runs = LineRuns(spark, min_documents=min_documents)
    for b in range(batches):
        runs.add(lines.filter(F.col("batch") == b).select("id", "key"))
    # Read from a plain table, the repeated keys are broadcast if small, else a hot key's lines can be split.
    drops = (lines.join(stage(runs.repeated(), "repeated"), "key").filter("id != keeper")
             .groupBy(F.col("id").alias("_line_doc")).agg(F.collect_set("key").alias("_drop")))
    drops = stage(drops, "linedrops")
    runs.close()

    at = documents.columns.index(text_col)

    def rewrite(parts):
        for batch in parts:
            texts, total, dropped = [], [], []
            for text, drop in zip(batch.column(at).cast(pa.large_binary()).to_pylist(), batch.column(-1).to_pylist()):
                own = (text or b"").split(b"\n")
                kept = own
                if drop:
                    drop = set(drop)
                    kept = [x for x in own if _key(x, min_chars) not in drop]
                texts.append(text if kept is own else b"\n".join(kept))
                total.append(len(own))
                dropped.append(len(own) - len(kept))
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*names, "n_lines", "n_dropped"])

    kept = documents.toDF(*(names := [f"c{i}" for i in range(len(documents.columns))]))
    key = kept[names[documents.columns.index(id_col)]].cast("long")
    schema = ", ".join(f"{n} {t}" for n, t in kept.dtypes) + ", n_lines long, n_dropped long"
    out = (kept.join(drops.hint("shuffle_hash"), key == drops["_line_doc"], "left").drop("_line_doc")
           .mapInArrow(rewrite, schema))
    return out.toDF(*documents.columns, "n_lines", "n_dropped")
