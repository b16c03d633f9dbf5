"""What the language model learns from: every training text, also for rare words, with room for a large vocabulary."""

import numpy as np
from pyspark.sql import functions as F

from estatelens.llm import maxent_lm


def test_every_training_text_is_fitted(spark, monkeypatch):
    texts = spark.range(20_000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    seen, fit = [], maxent_lm._fit
    monkeypatch.setattr(maxent_lm, "_fit", lambda rows, words: seen.append(rows.count()) or fit(rows, words))
    maxent_lm.score_texts(texts.limit(1), texts, "id")
    assert seen == [20_000]


def test_context_tells_words_of_a_class_apart(spark):
    # Made-up words: each rare one ends in "xx", is as frequent as the others and always follows the same word.
    common = " ".join(f"common{i}" for i in range(200))
    rows = [(i, f"{common} before{i % 40} rare{i % 40}xx") for i in range(400)]
    training = spark.createDataFrame(rows, "id long, text string")
    pairs = spark.createDataFrame([(i, f"before{i % 40} rare{(i % 40 + i // 40) % 40}xx") for i in range(80)], "id long, text string")
    score = {r["id"]: r["score"] for r in maxent_lm.score_texts(pairs, training, "id").collect()}
    assert sum(score[i] for i in range(40)) > sum(score[i] for i in range(40, 80)) + 4


def test_weights_follow_the_vocabulary():
    assert maxent_lm.weight_rows(1000) >= 8192 * maxent_lm.BRANCHES
    assert maxent_lm.weight_rows(700_000) >= 700_000


def test_branches_of_every_node_add_up_to_one():
    rng = np.random.default_rng(2)
    weights = maxent_lm.Weights(rng.normal(size=(1 << 10, maxent_lm.BRANCHES)))
    prior = rng.normal(size=(5, maxent_lm.BRANCHES)).astype(np.float32)
    found = rng.integers(0, 1 << 60, (5, 4)).astype(np.uint64)
    every = np.arange(5)
    ways = [maxent_lm.Choices(every, every, np.full(5, b)) for b in range(maxent_lm.BRANCHES)]
    assert np.allclose(sum(10 ** weights.log10(found, way, prior) for way in ways), 1, atol=1e-5)


def test_training_follows_the_plain_gradient():
    """One small batch, with repeated rows, against sums made pair by pair."""
    rng = np.random.default_rng(4)
    prior = rng.normal(size=(3, maxent_lm.BRANCHES)).astype(np.float32)
    found = rng.integers(0, 3, (50, 4)).astype(np.uint64)
    ways = maxent_lm.Choices(np.arange(50), rng.integers(0, 3, 50), rng.integers(0, maxent_lm.BRANCHES, 50))
    start = rng.normal(size=(1 << 8, maxent_lm.BRANCHES)).astype(np.float32)
    model, past = maxent_lm.Weights(start), np.zeros(1 << 8, np.float32)
    rows = model._scores(found, ways.node, prior)[0].astype(int)
    slopes = np.zeros(start.shape)
    for i in range(50):
        chance = np.exp(prior[ways.node[i]] + start[rows[i]].sum(0))
        chance /= chance.sum()
        chance[ways.branch[i]] -= 1
        for row in rows[i]:
            slopes[row] += chance
    model.train(found, ways, prior, past, rng)
    squares = (slopes ** 2).sum(1) / maxent_lm.BRANCHES
    assert np.allclose(past, squares, atol=1e-3)
    assert np.allclose(model.table, start - maxent_lm.STEP * slopes / np.sqrt(1 + squares)[:, None], atol=1e-3)
