"""One-permutation MinHash fingerprints of whole documents.

Every shingle is hashed once: part of the hash picks one of ``BINS`` bins, the
rest competes for the bin's minimum.  An empty bin borrows the minimum of a bin
chosen by a fixed random sequence of its own, the same for all documents, until
it finds one that shingles filled, which keeps the share of equal bins an
unbiased estimate of the Jaccard likeness.  Only the lowest ``KEPT_BITS`` bits of each
bin are stored; bins that agree by chance are allowed for in ``likeness``.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.words import find_words, mix, slices
from estatelens.session import ship_library, stage

BINS = 512
KEPT_BITS = 2
SHINGLE = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEPS = np.array([0x9E3779B97F4A7C15 * k + 0x165667B19E3779F9 | 1 for k in range(1, 65)],
                  dtype=object) % (1 << 64)


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """Row ``t`` holds, for each bin, the bin it asks at its t-th attempt."""
    return np.random.default_rng(5).integers(0, BINS, (8 * BINS, BINS))


def shingle_hashes(words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text is one run."""
    counts = np.diff(words.first)
    text_of = words.text_of
    left = np.repeat(words.first[1:], counts) - np.arange(len(text_of))  # words from here to the text's end
    runs = np.flatnonzero((left >= size) | (np.arange(len(text_of)) == words.first[text_of]))
    h = np.zeros(len(runs), np.uint64)
    for k in range(size):
        inside = left[runs] > k
        h[inside] += words.hashes[runs[inside] + k] * np.uint64(_STEPS[k])
    none = np.flatnonzero(counts == 0)
    return np.concatenate([mix(h), np.full(len(none), 1, np.uint64)]), np.concatenate([text_of[runs], none])


def fingerprints(column: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """Packed fingerprints, one row of bytes per text; null counts as empty."""
    n = len(column)
    hashes, text = shingle_hashes(find_words(column), size)
    lowest = np.full(n * BINS, _EMPTY)
    np.minimum.at(lowest, text * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    lowest = lowest.reshape(n, BINS)
    filled = lowest != _EMPTY
    out, (rows, bins) = lowest.copy(), np.nonzero(~filled)
    for donors in _donors():
        if not len(rows):
            break
        asked = donors[bins]
        ok = filled[rows, asked]
        out[rows[ok], bins[ok]] = lowest[rows[ok], asked[ok]]
        rows, bins = rows[~ok], bins[~ok]
    if len(rows):  # all attempts failed: the first filled bin
        out[rows, bins] = lowest[rows, filled[rows].argmax(1)]
    # Bits are drawn for each bin anew, so one shingle that fills many bins does not agree by chance in all of them.
    kept = mix(out ^ mix(np.arange(BINS, dtype=np.uint64))) & np.uint64((1 << KEPT_BITS) - 1)
    bits = (kept[:, :, None] >> np.arange(KEPT_BITS, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.reshape(n, -1).astype(np.uint8), axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard likeness of packed fingerprints, row by row, from 0 to 1."""
    differ = np.unpackbits(a ^ b, axis=1).reshape(len(a), BINS, KEPT_BITS).any(2)
    chance = 0.5**KEPT_BITS
    return ((1 - differ.mean(1) - chance) / (1 - chance)).clip(0, 1)


def add_fingerprints(documents: DataFrame, text_col: str = "text", size: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` (binary) to every row; equal texts get equal fingerprints."""
    at = documents.columns.index(text_col)
    names = [f"c{i}" for i in range(len(documents.columns))]

    def run(batches):
        for batch in batches:
            for part in slices(batch, names[at]):
                made = pa.array([row.tobytes() for row in fingerprints(part.column(at), size)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*names, "fingerprint"])

    ship_library(documents.sparkSession)
    plain = documents.toDF(*names)
    schema = ", ".join(f"{n} {t}" for n, t in plain.dtypes) + ", fingerprint binary"
    return plain.mapInArrow(run, schema).toDF(*documents.columns, "fingerprint")


_RESULT = ("id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def _edited(text: str, following: str) -> str:
    """The last quarter of ``text`` replaced by as many leading characters of ``following``."""
    part = len(text) // 4
    return text[:len(text) - part] + following[:part]


def _compare(ids: list, texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray) -> list[pa.Array]:
    edits = [_edited(a, b) for a, b in zip(texts, following)]
    changed = fingerprints(pa.array(edits, pa.large_string()))
    packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (own, changed)]
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edits]), *packed,
            pa.array(likeness(own, changed)), pa.array(likeness(own, after))]


def compare_with_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure how fingerprints follow an edit: each text against itself with its last quarter replaced.

    The replacement comes from the next document in ascending id (the first one after
    the last), and the next document itself is the contrast.  Returns ``id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null
    text is an empty one; rows without an id come first.

    Rows are sorted into ranges of ids and compared as they stream by.  Only the
    first and last text of each range are set aside, to be paired across ranges.
    """
    spark = documents.sparkSession
    ship_library(spark)
    names = [f.split()[0] for f in _RESULT.split(", ")] + ["part", "edge", "text"]

    def run(batches):
        from pyspark import TaskContext
        part, before = TaskContext.get().partitionId(), None

        def edge(kind, row):
            doc, text, own = row
            values = [doc, None, None, own.tobytes(), None, None, None, part, kind, text]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(),
                 pa.int32(), pa.string(), pa.string()]
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, texts = piece.column(0).to_pylist(), [t or "" for t in piece.column(1).to_pylist()]
                own = fingerprints(piece.column(1))
                if before is None:
                    yield edge("first", (ids[0], texts[0], own[0]))
                else:
                    ids, texts = [before[0], *ids], [before[1], *texts]
                    own = np.concatenate([before[2][None], own])
                before = ids[-1], texts[-1], own[-1]
                if len(ids) > 1:
                    done = _compare(ids[:-1], texts[:-1], texts[1:], own[:-1], own[1:])
                    rest = [pa.nulls(len(ids) - 1, t) for t in types[7:]]
                    yield pa.RecordBatch.from_arrays([*done, *rest], names)
        if before is not None:
            yield edge("last", before)

    def join_edges(batches):
        for batch in batches:
            cols = batch.to_pydict()
            as_rows = lambda name: np.frombuffer(b"".join(cols[name]), np.uint8).reshape(batch.num_rows, -1)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(_compare(cols["id"], cols["text"], cols["next_text"], as_rows("own"),
                                                          as_rows("next_own")), names[:7])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = stage(rows.repartitionByRange(ranges, "id").sortWithinPartitions("id", "text")
                 .mapInArrow(run, f"{_RESULT}, part int, edge string, text string"), "minhash")
    first, last = made.filter("edge = 'first'"), made.filter("edge = 'last'")
    # One row per range: the number of the range that holds each range's next document.
    order = Window.orderBy("part")
    following = (first.select("part").withColumn("next", F.lead("part").over(order))
                 .withColumn("next", F.coalesce("next", F.min("part").over(order))))
    pairs = (last.select("id", "text", F.col("fingerprint").alias("own"), "part").join(following, "part")
             .join(first.select(F.col("part").alias("next"), F.col("text").alias("next_text"),
                                F.col("fingerprint").alias("next_own")), "next")
             .select("id", "text", "own", "next_text", "next_own").mapInArrow(join_edges, _RESULT))
    return made.filter("edge is null").select(*names[:7]).union(pairs)
