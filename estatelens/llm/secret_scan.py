"""Find secrets in documents and remove false positives with a random forest.

Every long run of key-like characters is a candidate, and so is every value, however short and
with any signs, that is assigned to a name such as ``password`` or ``api_key``.  The forest judges it by its
length, its character transitions, how much of it the corpus's own vocabulary covers, the
path it comes from and the words beside it.  It learns from labelled findings.
All steps are DataFrame operations and Spark ML, which stay in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frequent import most_frequent
from estatelens.session import stage

#: A value after a key-like name and = or :, up to its closing quote if it has one.  The first look back is cheap and fails nearly everywhere.
_ASSIGNED = (r"""(?<=[=:\s"'])(?<=[=:]\s{0,4}["']?)(?<=(?i:pass|pwd|secret|token|key|auth|credential)[\w\-]{0,16}["']?\s{0,4}[=:]\s{0,4}["']?)"""
             r"""(?:(?<=")[^"\r\n]{4,}(?=")|(?<=')[^'\r\n]{4,}(?=')|(?<!["'])[^\s"'][^\s"]{2,}[^\s"'.,;:)\]}>])""")
CANDIDATE = _ASSIGNED + r"|[A-Za-z0-9+/_\-]{16,}={0,2}"
_MARK = "\0"
DICTIONARY_WORDS = 20_000
LONGEST_WORD = 24
MOST_FINDINGS = 50_000
CONTEXT = 48
NUMBERS = ["size", "transitions", "coverage"]
NAMES = ["path", "word_before", "word_after"]


def dictionary(documents: DataFrame, text_col: str = "text", words: int = DICTIONARY_WORDS) -> DataFrame:
    """Distinct ``gram``s (four letters) of the corpus's most frequent words; the table's size is bounded."""
    found = (documents.select(F.explode(F.split(F.lower(text_col), r"[^a-z]+")).alias("word"))
             .filter(F.length("word").between(4, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return most_frequent(stage(found, "words"), "n", words).select(F.explode(_grams(F.col("word"))).alias("gram")).distinct()


def _grams(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - 3, F.lit(1))), lambda i: F.substring(word, i, 4))


def candidates(documents: DataFrame, text_col: str = "text", path_col: str = "source",
               keep: list[str] | None = None) -> DataFrame:
    """One row per candidate: the ``keep`` columns, ``number`` (from 1), ``found``, ``path`` and the words beside it.

    Null and empty texts have no candidates; a missing path or neighbour is an empty string.
    """
    keep = keep or []
    # The expression runs once over a text: it sets a mark on both sides of every candidate, so the pieces
    # between marks are text, candidate, text, and so on.
    marked = F.regexp_replace(F.translate(text_col, _MARK, " "), f"(?:{CANDIDATE})", f"{_MARK}$0{_MARK}")
    piece = lambda i: F.get("_pieces", i)
    near = F.transform(F.sequence(F.lit(1), F.size("_pieces") - 2, F.lit(2)), lambda i: F.struct(
        ((i + 1) / 2).cast("int").alias("number"), piece(i).alias("found"),
        F.substring(piece(i - 1), -CONTEXT, CONTEXT).alias("before"), F.substring(piece(i + 1), 1, CONTEXT).alias("after")))
    return (documents.select(*keep, F.coalesce(F.regexp_replace(F.lower(path_col), r"\d+", "#"), F.lit("")).alias("path"),
                             F.split(marked, _MARK, -1).alias("_pieces"))
            # Texts without a candidate go after the explosion: a filter before it would run the expression again.
            .select(*keep, "path", F.explode_outer(F.when(F.size("_pieces") > 1, near)).alias("_one"))
            .filter("_one is not null").select(*keep, "path", "_one.*")
            .withColumn("word_before", F.regexp_extract(F.lower("before"), r"([\p{L}_]+)[^\p{L}_]*$", 1))
            .withColumn("word_after", F.regexp_extract(F.lower("after"), r"^[^\p{L}_]*([\p{L}_]+)", 1))
            .drop("before", "after"))


def add_features(found: DataFrame, grams: DataFrame) -> DataFrame:
    """Add ``size``, ``transitions`` (changes between kinds of characters) and ``coverage``.

    Coverage is the share of a candidate's four-letter sequences that ``grams`` holds,
    computed once per distinct candidate.
    """
    kinds = F.col("found")
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0"), ("[^aA0]", "-")):
        kinds = F.regexp_replace(kinds, f"(?:{pattern})+", kind)
    parts = (found.select("found").distinct().withColumn("gram", F.explode(_grams(F.lower("found"))))
             .join(F.broadcast(grams.withColumn("known", F.lit(1.0))), "gram", "left"))
    covered = parts.groupBy(F.col("found").alias("_covered")).agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("coverage"))
    return (found.withColumn("size", F.length("found").cast("double"))
            .withColumn("transitions", (F.length(kinds) - 1).cast("double"))
            .join(stage(covered, "coverage"), F.col("found") == F.col("_covered")).drop("_covered"))


def fit_filter(findings: DataFrame, grams: DataFrame, text_col: str = "text", path_col: str = "source",
               label_col: str = "is_secret", most: int = MOST_FINDINGS, seed: int = 7) -> PipelineModel | None:
    """Train the forest on labelled findings: texts around one candidate each, their path and a boolean label.

    At most about ``most`` findings are used, chosen by a hash of their text.  Findings
    without a label or without a candidate are left out; if none remains, there is no model.
    """
    n = findings.count()
    chosen = findings.filter(F.col(label_col).isNotNull()).filter(
        F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < int(min(1.0, most / max(n, 1)) * (1 << 30)))
    rows = candidates(chosen, text_col, path_col, [label_col]).filter("number = 1")
    rows = stage(add_features(rows, grams).withColumn("label", F.col(label_col).cast("double")), "findings")
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featureSubsetStrategy="0.4")
    hasher = FeatureHasher(inputCols=NUMBERS + NAMES, outputCol="features", numFeatures=256)
    return Pipeline(stages=[hasher, forest]).fit(rows)


def scan_secrets(documents: DataFrame, model: PipelineModel | None, grams: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source", threshold: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets, with their probability.

    Returns the id, ``number`` (the how-many-th candidate of the text), ``found``, ``size``,
    ``word_before`` and ``probability``.  Without a model nothing is taken for a secret.
    """
    if model is None:
        documents = documents.limit(0)
    found = stage(candidates(documents, text_col, path_col, [id_col]), "candidates")
    scored = add_features(found, grams)
    scored = model.transform(scored) if model else scored.withColumn("probability", F.array(F.lit(0.0)))
    chance = vector_to_array("probability") if model else F.col("probability")
    return (scored.withColumn("probability", F.get(chance, F.lit(1)))
            .filter(F.col("probability") >= threshold)
            .select(id_col, "number", "found", F.col("size").cast("int").alias("size"), "word_before", "probability"))
