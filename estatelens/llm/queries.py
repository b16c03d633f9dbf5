"""Corpus jobs over whole tables: each applies one operator and derives compact columns from its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (conversation_repair, embedding_dedup, hash_ring, language_id, line_dedup, maxent_lm, minhash,
                            packing, secret_scan, simhash, source_mix, token_alignment, url_rules)
from estatelens.session import stage
from estatelens.sources.tables import read_table


def _held_out(folds: int) -> Column:
    """Whether a document is set aside for evaluation, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, their groups, and the one vector to keep of each."""
    found = embedding_dedup.near_vectors(read_table(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.expr("id <=> component").alias("kept"))


def found_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Secrets in all documents by a forest trained on labelled findings; found strings appear as checksums."""
    documents = documents.select("doc_id", "text", "source")
    grams = stage(secret_scan.dictionary(documents), "dictionary")
    found = secret_scan.scan_secrets(documents, secret_scan.fit_filter(findings, grams), grams)
    return found.withColumn("found_sha256", F.sha2("found", 256)).drop("found")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when lines that three or more documents share stay in one of them only."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under the maximum-entropy model and under single-word counts."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    training = documents.filter(~_held_out(7)).select(F.col("doc_id").alias("id"), "text")
    scores = maxent_lm.score_texts(documents, training)
    return (scores.withColumnRenamed("id", "doc_id").withColumn("held_out", _held_out(7))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of those at most four bits apart."""
    found = simhash.near_groups(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of all documents, compared with an edited copy and with the next document."""
    found = minhash.compare_with_edits(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
                        F.lower(F.hex("fingerprint")).alias("fingerprint"),
                        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts side by side."""
    text = F.col("text")
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = hash_ring.assign_shards(rows, "text_key", "doc_id", 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(documents.filter(~_held_out(4)))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of 150 % of the corpus with sources weighted 5, 2, 1."""
    mix = source_mix.mix_sources(read_table(spark, root, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in packed sequences of 1,024 tokens."""
    pieces = stage(packing.token_pieces(read_table(spark, root, "documents"), keep_ids=False), "pieces")
    return packing.place_pieces(pieces, ["id", "piece"]).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document, and how usual those overlaps are."""
    found = token_alignment.align_tokens(read_table(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stage(found.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return token_alignment.count_links(aligned).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page may enter a corpus, by the longest rule that fits its URL."""
    found = url_rules.judge_urls(read_table(spark, root, "pages"), url_rules.RULES)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """Faults of all conversations, the cheapest edits that mend their structure, and a digest of the mended texts."""
    marked = conversation_repair.mark_faults(messages)
    plans = stage(conversation_repair.plan_repairs(marked), "repairs")
    digests = conversation_repair.text_digests(conversation_repair.apply_repairs(marked, plans))
    return (plans.join(digests, "conversation", "left")
            .select("conversation.id", *(c for c in plans.columns if c != "conversation"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
            .withColumnRenamed("id", "conv_id"))
