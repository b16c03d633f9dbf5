"""Hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class in its context times that of the word in
its class and context.  Frequent words are classes of their own; the others are classed by
their last two bytes, and one class stands for the end of a text.  Both factors are chains
of softmaxes over 16 branches: from groups to classes, and from a class to its words by the
digits of their hashes, with as many digits as the vocabulary needs.  Every softmax starts from the
corpus counts below its branches and is log-linear in hashed context features: the last
word, the last two words, and skips over one and two words.

Every training text takes part in one of a few rounds of distributed gradient steps; further
passes fit the training texts closer, but not others.  Tasks hold about equally much text, and
their weights are averaged row by row on the executors.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.frequent import most_frequent
from estatelens.llm.words import Words, find_words, slices
from estatelens.session import release_scratch, scratch_path, ship_library, stage

KNOWN_WORDS = 1 << 17
BRANCHES = 16
WORD_CLASSES = 159
SHAPES = BRANCHES**2 - WORD_CLASSES - 1
MOST_DIGITS = 4
#: Weight rows (one weight per branch) are at least the vocabulary's size, within these powers of two.
LEAST_BITS, MOST_BITS = 18, 20
BLOCK = 1 << 12
ROUNDS = 4
LEAST_TASKS = 6
TASK_BYTES = 64 << 20
STEP = 0.15
BATCH = 8192
END = np.uint64(0x5E0F7E875E0F7E87)
_ONES = np.ones(BRANCHES, np.float32)
_START = np.uint64(0x51A7751A7751A775)
_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, shape and text of every token: the words of each text, then its end."""
    counts = np.diff(words.first)
    n = len(counts)
    ends = np.cumsum(counts + 1) - 1
    is_word = np.ones(len(words.hashes) + n, bool)
    is_word[ends] = False
    hashes, shapes = np.full(len(is_word), END), np.full(len(is_word), -1, np.int64)
    hashes[is_word] = words.hashes
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0)
    shapes[is_word] = (last * 31 + before * 7) % SHAPES
    return hashes, shapes, np.repeat(np.arange(n), counts + 1)


def contexts(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Hashes of the four context features of every token."""
    def back(k: int) -> np.ndarray:
        out = np.full(len(hashes), _START)
        same = text_of[k:] == text_of[:-k]
        out[k:][same] = hashes[:-k][same]
        return out

    one, two, three = back(1), back(2), back(3)
    return np.stack([one * _SALTS[0], (one * _SALTS[1]) ^ (two * _SALTS[0]), two * _SALTS[2], three * _SALTS[3]], 1)


@dataclass
class Choices:
    """The branches taken on the way to every token: whose token, at which node, which branch."""

    token: np.ndarray
    node: np.ndarray
    branch: np.ndarray


@dataclass
class Vocabulary:
    """Corpus totals, the most frequent words and the tree of classes and words; rarer words are looked up by a join."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    size: int
    digits: int
    prior: np.ndarray  # by node, log counts below its branches; those of words that share all digits come last
    unknown: float  # count of an unknown word

    def classify(self, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of every token and its count, 0 where the word is not among the frequent ones."""
        shaped = np.where(shapes < 0, WORD_CLASSES, WORD_CLASSES + 1 + shapes)
        if not len(self.hashes):
            return shaped, np.zeros(len(hashes), np.int64)
        distinct, which = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct).clip(0, len(self.hashes) - 1)[which]
        known = self.hashes[at] == hashes
        own = np.where(known, self.classes[at], -1)
        return np.where(own >= 0, own, shaped), np.where(known, self.counts[at], 0)

    def leaf(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Place of words among the leaves; their classes must be those by shape."""
        size = BRANCHES**self.digits
        return (classes - WORD_CLASSES - 1) * size + (hashes & np.uint64(size - 1)).astype(np.int64)

    def leaf_log10(self, leaf: np.ndarray) -> np.ndarray:
        """log10 count of the words at each leaf."""
        return self.prior.ravel()[-SHAPES * BRANCHES**self.digits:][leaf] / np.log(10)

    def choices(self, hashes: np.ndarray, classes: np.ndarray) -> Choices:
        every, group = np.arange(len(classes)), classes // BRANCHES
        shaped = np.flatnonzero(classes > WORD_CLASSES)
        leaf = self.leaf(hashes[shaped], classes[shaped])
        token, node, branch = [every, every], [np.zeros_like(group), 1 + group], [group, classes % BRANCHES]
        first = 1 + BRANCHES
        for below in range(self.digits - 1, -1, -1):
            at = leaf // BRANCHES**below
            token.append(shaped)
            node.append(first + at // BRANCHES)
            branch.append(at % BRANCHES)
            first += SHAPES * BRANCHES**(self.digits - 1 - below)
        return Choices(*map(np.concatenate, (token, node, branch)))


class Weights:
    """Weights of hashed pairs of a context feature and a node, one for each of the node's branches."""

    def __init__(self, table: np.ndarray):
        self.table = table.astype(np.float32)
        self.shift = np.uint64(64 - (len(table).bit_length() - 1))

    def _scores(self, found: np.ndarray, node: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = (found ^ (node.astype(np.uint64) * _SALTS[1])[:, None]) * _SALTS[0]
        rows = (((mixed ^ (mixed >> np.uint64(32))) * _SALTS[3]) >> self.shift).view(np.int64)
        scores = prior.take(node, axis=0)
        for k in range(rows.shape[1]):
            scores += self.table.take(rows[:, k], axis=0)
        # Folding halves is several times faster than a maximum over so short an axis.
        most = scores
        while most.shape[1] > 1:
            half = most.shape[1] // 2
            most = np.maximum(most[:, :half], most[:, half:])
        scores -= most
        return rows, scores

    def log10(self, found: np.ndarray, ways: Choices, prior: np.ndarray) -> np.ndarray:
        """log10 probability of the way to each token, given its context features."""
        out = np.empty(len(ways.token))
        for at in range(0, len(out), BATCH):
            part = slice(at, at + BATCH)
            scores = self._scores(found[ways.token[part]], ways.node[part], prior)[1]
            out[part] = scores[np.arange(len(scores)), ways.branch[part]] - np.log(np.exp(scores) @ _ONES)
        return np.bincount(ways.token, out, minlength=len(found)) / np.log(10)

    def train(self, found: np.ndarray, ways: Choices, prior: np.ndarray, past: np.ndarray, rng: np.random.Generator) -> None:
        """One pass of adaptive gradient steps over shuffled small batches; ``past`` sums each row's squared slopes."""
        order = rng.permutation(len(ways.token))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            rows, slope = self._scores(found[ways.token[part]], ways.node[part], prior)
            np.exp(slope, out=slope)
            slope *= (1 / (slope @ _ONES))[:, None]
            slope[np.arange(len(part)), ways.branch[part]] -= 1
            # Row and place share one number, so a plain sort brings equal rows together.
            pairs = np.sort((rows << 16 | np.arange(len(part))[:, None]).ravel())
            rows, place = pairs >> 16, pairs & 0xFFFF
            first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            times = np.diff(first, append=len(rows))
            sums, often = slope.take(place[first], axis=0), np.flatnonzero(times > 1)
            if len(often):  # most rows come once in a batch and need no adding up
                again = np.repeat(times > 1, times)
                sums[often] = np.add.reduceat(slope.take(place[again], axis=0), np.cumsum(times[often]) - times[often], axis=0)
            rows = rows[first]
            squares = past.take(rows) + np.einsum("ij,ij->i", sums, sums) / BRANCHES
            past[rows] = squares
            sums *= (STEP / np.sqrt(1 + squares))[:, None]
            self.table[rows] = self.table.take(rows, axis=0) - sums


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``shape`` and ``n`` for every distinct token of the one text column."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, batch.schema.names[0]):
                hashes, shapes, _ = tokens(find_words(part.column(0)))
                word, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(shapes[first]), pa.array(n)],
                                                 ["word", "shape", "n"])

    ship_library(texts.sparkSession)
    return (texts.mapInArrow(count, "word long, shape long, n long").groupBy("word")
            .agg(F.max("shape").alias("shape"), F.sum("n").alias("n")))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total, size = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    top = most_frequent(counts, "n", KNOWN_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    classes = np.full(len(top), -1)
    own = np.flatnonzero(hashes != END)[:WORD_CLASSES]
    classes[own] = np.arange(len(own))
    digits = next((d for d in range(1, MOST_DIGITS) if SHAPES * BRANCHES**d >= size), MOST_DIGITS)
    below = BRANCHES**digits
    # Smoothed size of each leaf: its tokens, its distinct words and its share of as many unknown words.
    unknown = min(1.0, size / (SHAPES * below)) or 1.0
    leaves = np.full(SHAPES * below, unknown, np.float32)
    rare = counts.filter("shape >= 0").filter(~F.col("word").isin(top["word"].to_numpy()[own].tolist()))
    sums = (rare.groupBy((F.col("shape") * below + F.col("word").bitwiseAND(F.lit(below - 1))).cast("int").alias("leaf"))
            .agg(F.sum(F.col("n") + 1).cast("float").alias("n")).toArrow())
    for batch in sums.to_batches():
        leaves[batch.column(0).to_numpy()] += batch.column(1).to_numpy()
    del sums
    levels = [leaves]
    while len(levels[-1]) > SHAPES:
        levels.append(levels[-1].reshape(-1, BRANCHES).sum(1))
    words = np.ones(WORD_CLASSES + 1, np.float32)
    words[:len(own)] += n[own]
    words[-1] += n[hashes == END].sum()
    levels.append(np.concatenate([words, levels.pop()]))
    levels.append(levels[-1].reshape(-1, BRANCHES).sum(1))
    prior = np.concatenate(levels[::-1]).reshape(-1, BRANCHES)
    np.log(prior, out=prior)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], classes[order], int(total or 0), int(size), digits, prior, unknown)


def weight_rows(vocabulary: int) -> int:
    return 1 << min(max(vocabulary.bit_length(), LEAST_BITS), MOST_BITS)


@contextmanager
def _freed_shuffles(spark: SparkSession):
    """Let Spark delete the shuffle files of every write as soon as it is done; each frame is written only once here."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def _average(batches):
    """Mean of each block's weights over all tasks, row by row, weighted by their squared slopes; NaN where no task came."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for block, past, table in zip(*(c.to_pylist() for c in batch.columns)):
            past = np.frombuffer(past, np.float32)
            mine = sums.setdefault(block, [np.zeros(BLOCK, np.float32), np.zeros((BLOCK, BRANCHES), np.float32)])
            mine[0] += past
            mine[1] += past[:, None] * np.frombuffer(table, np.float16).reshape(BLOCK, BRANCHES)
    for block, (past, table) in sums.items():
        mean = np.where(past[:, None] > 0, table / np.where(past > 0, past, 1)[:, None], np.nan).astype(np.float16)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([mean.tobytes()], pa.binary())], ["block", "weights"])


def _fit(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights learned from all ``texts`` (``id``, ``text``): in each round, every task takes gradient steps from shared weights."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(LEAST_TASKS, -(-size // TASK_BYTES))
    with _freed_shuffles(spark):
        texts = stage(texts.select("text", F.pmod(F.xxhash64("id"), F.lit(ROUNDS)).alias("turn")).repartition(tasks), "fit")
    words = spark.sparkContext.broadcast(vocabulary)
    table = np.zeros((weight_rows(vocabulary.size), BRANCHES), np.float16)
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(table)

        def improve(batches, shared=shared, turn=turn):
            own, past = Weights(shared.value), np.zeros(len(shared.value), np.float32)
            for batch in batches:
                for part in slices(batch, batch.schema.names[0]):
                    hashes, shapes, text_of = tokens(find_words(part.column(0)))
                    ways = words.value.choices(hashes, words.value.classify(hashes, shapes)[0])
                    own.train(contexts(hashes, text_of), ways, words.value.prior, past, np.random.default_rng(turn))
            for at in range(0, len(past), BLOCK):
                seen = past[at:at + BLOCK]
                if seen.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at // BLOCK]), pa.array([seen.tobytes()], pa.binary()),
                         pa.array([own.table[at:at + BLOCK].astype(np.float16).tobytes()], pa.binary())], ["block", "past", "weights"])

        steps = texts.filter(F.col("turn") == turn).select("text").mapInArrow(improve, "block long, past binary, weights binary")
        mean = steps.repartition(min(tasks, len(table) // BLOCK), "block").mapInArrow(_average, "block long, weights binary")
        path = scratch_path(spark, "weights")
        with _freed_shuffles(spark):
            mean.write.parquet(path)
        for block, packed in spark.read.schema(mean.schema).parquet(path).toLocalIterator():
            new, old = np.frombuffer(packed, np.float16).reshape(BLOCK, BRANCHES), table[block * BLOCK:(block + 1) * BLOCK]
            np.copyto(old, new, where=~np.isnan(new))
        release_scratch(spark, [path])
        shared.destroy()
    return table


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text under a model learned from ``training`` (columns ``id``, ``text``).

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score``, both log10 probabilities of the text.
    A null or empty text is one end token.
    """
    spark = documents.sparkSession
    ship_library(spark)
    counts = stage(count_words(training.select("text")), "vocabulary")
    vocabulary = _vocabulary(counts)
    table = _fit(training.select("id", "text"), vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, table))

    def score(batches):
        words, weights = shared.value[0], Weights(shared.value[1])
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, shapes, text_of = tokens(find_words(part.column(1)))
                found, seen = words.classify(hashes, shapes)
                size = part.num_rows
                by_text = lambda values: np.bincount(text_of, values, minlength=size)
                logs = np.log10(seen + 1.0)
                own = weights.log10(contexts(hashes, text_of), words.choices(hashes, found), words.prior)
                shaped = np.flatnonzero(found > WORD_CLASSES)
                own[shaped] += logs[shaped] - words.leaf_log10(words.leaf(hashes[shaped], found[shaped]))
                rare = np.flatnonzero(seen == 0)
                ends = np.searchsorted(text_of[rare], np.arange(size + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(by_text(None).astype(np.int64)),
                     pa.array(by_text((seen > 0).astype(float)).astype(np.int64)), pa.array(by_text(logs)),
                     pa.array(by_text(own)), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))],
                    ["id", "n_tokens", "n_known", "logs", "own", "rare"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = stage(rows.mapInArrow(score, "id long, n_tokens long, n_known long, logs double, own double, "
                                          "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"),
                    (F.col("logs") + more - F.col("n_tokens") * F.log10(F.lit(float(vocabulary.total + vocabulary.size + 1))))
                    .alias("base_score"), (F.col("own") + more + (F.col("n_tokens") - F.col("n_known") - F.coalesce("more", F.lit(0)))
                     * F.log10(F.lit(vocabulary.unknown))).alias("score")))
