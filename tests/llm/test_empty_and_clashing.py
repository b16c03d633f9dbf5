"""Empty tables, clashing column names and repeated rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estatelens.llm import hash_ring, packing, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("name", ["repeated_lines", "language_model_scores", "near_duplicate_documents", "document_fingerprints",
                                  "document_shards", "document_languages", "mixed_sources", "packed_documents"])
def test_empty_table(spark, tmp_path, name):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).count() == 0


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    # Made-up documents that repeat, lack values and carry columns the operators use themselves.
    rows = [(i % 7, None if i == 3 else f"text number {i} has some more words\nline {i}", "en", None if i % 2 else "a", 5, "x", 1)
            for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + ", id string, size int")
    for name, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        docs = corpus_pipeline.stage(out, name)
    assert docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() >= docs.count()


def test_new_shard_moves_little(spark):
    rows = spark.range(20_000).withColumn("key", F.col("id") % 15_000)
    old, new = (hash_ring.assign_shards(rows, "key", "id", n).select("id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    assert old.join(new, "id").filter("s8 != s9").count() < 0.3 * 20_000  # a ninth must move


def test_equal_keys_share_a_shard(spark):
    # Groups of 1 to 40 equal keys, null among them, and one group larger than a shard.
    keys = [k for k in range(200) for _ in range(1 + k * k % 41)] + [None] * 30 + [-1] * 900
    rows = spark.createDataFrame([(i, k, 1) for i, k in enumerate(keys)], "id long, key long, slot int").drop("slot")
    found = hash_ring.assign_shards(rows, "key", "id", 8).collect()
    slots, homes = {}, {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(r["key"], set()).add(r["shard"])
    assert len(found) == len(keys) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {k for k, shards in homes.items() if len(shards) > 1} == {-1}


def test_composition_uses_every_piece_once():
    counts = {n: 1 + n * 7 % 13 for n in range(1, 1025)}
    used = dict.fromkeys(counts, 0)
    parts = packing.compose(counts)
    for times, lengths in parts:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for t, _ in parts) <= 1.01 * sum(n * c for n, c in counts.items()) / 1024 + 1
