"""Language identification with error-correcting output codes.

Every language has a codeword, and one binary classifier per code bit tells the
languages with a one from those with a zero by their letter trigrams.  A text gets the
language whose codeword costs least: each bit costs a logistic loss of how far its
classifier leans the wrong way, weighted by how clearly that classifier separates the
language.  Texts whose two best languages cost nearly the same are flagged.

The classifiers are log-odds of trigram frequencies, so training is one count over
all labelled texts; only one table of languages by trigram buckets reaches the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.words import LOWER, slices, text_buffer
from estatelens.session import ship_library

BUCKETS = 1 << 16
UNKNOWN = "und"
AMBIGUOUS = 0.2
_SHARPNESS = 4.0
_LETTER = re.compile(rb"[A-Za-z]")
#: Bytes that are no letters (ASCII digits, signs and white space) count as one separator.
_LETTERS = np.where(np.array([chr(b).isalpha() or b > 127 for b in range(256)]), LOWER, 32).astype(np.uint8)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace")))


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams with a letter in the middle, and the text of each."""
    data, offsets = text_buffer(column)
    n = len(offsets) - 1
    # Texts are set apart by two separators, so no trigram spans two of them.
    padded = np.full(len(data) + 2 * n + 2, 32, np.uint8)
    text_of = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * text_of + 1] = _LETTERS[data]
    middle = np.flatnonzero(padded != 32)
    code = (padded[middle - 1].astype(np.uint32) << 16) | (padded[middle].astype(np.uint32) << 8) | padded[middle + 1]
    owner = np.searchsorted(offsets[1:] + 2 * np.arange(1, n + 1), middle - 1, side="right")
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), owner


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: all splits of up to 7 languages, else random even ones."""
    if languages <= 7:
        splits = [[(s >> k) & 1 for k in range(languages)] for s in range(1, 1 << (languages - 1))] or [[1]]
    else:
        rng = np.random.default_rng(11)
        half = np.arange(languages) % 2
        splits = [rng.permutation(half) for _ in range(int(15 * np.log2(languages)))]
    return np.array(splits, np.float64).T * 2 - 1


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    clarity: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        codes = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
        mean = lambda side: (side.T @ shares + 1e-12) / side.sum(0)[:, None].clip(1)
        weights = np.log(mean(ones)) - np.log(mean(zeros))
        return cls(languages, codes, weights.T.astype(np.float32).copy(), np.abs(shares @ weights.T).clip(1e-6))

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and ambiguity of each text."""
        n = len(column)
        grams, owner = trigrams(column)
        counts = np.bincount(owner, minlength=n)
        lean = np.stack([np.bincount(owner, self.weights[grams, b], minlength=n)
                         for b in range(self.codes.shape[1])], 1) / counts.clip(1)[:, None]
        margin = self.codes[None] * lean[:, None] / self.clarity[None]
        trust = self.clarity / self.clarity.sum(1, keepdims=True)
        cost = (trust[None] * np.logaddexp(0, -_SHARPNESS * margin)).sum(2)
        chance = np.exp(cost.min(1, keepdims=True) - cost)
        chance /= chance.sum(1, keepdims=True)
        best, ranked = chance.argmax(1), np.sort(chance, 1)
        unsure = (ranked[:, -1] - ranked[:, -2] < AMBIGUOUS) if len(self.languages) > 1 else np.zeros(n, bool)
        spoken = np.array([has_letter(t) for t in column.cast(pa.large_binary()).to_pylist()], bool)
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)]
        return names, np.where(spoken, chance.max(1), 0.0), np.where(spoken, unsure, False)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from every row with a text and a language; None if there is none."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                grams, owner = trigrams(part.column(0))
                names, which = np.unique(np.array(part.column(1).to_pylist(), dtype=object), return_inverse=True)
                for k, name in enumerate(names):
                    own = np.bincount(grams[which[owner] == k], minlength=BUCKETS)
                    totals[name] = totals.get(name, 0) + own
        for name, counts in totals.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), pa.array(some), pa.array(counts[some])],
                                             ["lang", "gram", "n"])

    ship_library(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = (rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
             .agg(F.sum("n").alias("n")).toPandas())
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, found["lang"]), found["gram"]] = found["n"]
    return LanguageModel.from_counts(languages, counts)


def identify(documents: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row, from its whole text alone.

    Texts that are null or have no letter get ``und`` and score 0, and so do all texts without a model.
    """
    if model is None:
        return (documents.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
                .withColumn("ambiguous", F.lit(False)))
    spark, at = documents.sparkSession, documents.columns.index(text_col)
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)
    names = [f"c{i}" for i in range(len(documents.columns))]
    added = ["lang_pred", "score", "ambiguous"]

    def run(batches):
        for batch in batches:
            for part in slices(batch, names[at]):
                found = [pa.array(x) for x in shared.value.predict(part.column(at))]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names + added)

    plain = documents.toDF(*names)
    schema = ", ".join(f"{n} {t}" for n, t in plain.dtypes) + ", lang_pred string, score double, ambiguous boolean"
    return plain.mapInArrow(run, schema).toDF(*documents.columns, *added)
