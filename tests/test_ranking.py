"""Exact distributed ranks agree with a brute-force sort, whatever the partitioning."""

import random
import statistics

from pyspark.sql import functions as F

from estatelens.operators import ranking as rk


def _rows(n=500, seed=3):
    rng = random.Random(seed)
    # Many equal prices (one value holds a third of the rows) to exercise ties.
    return [(i, float(rng.choice([100.0, 100.0, 100.0, rng.randint(1, 50) * 10.0]))) for i in range(n)]


def test_position_matches_sort(spark):
    rows = _rows()
    expected = {seq: i + 1 for i, (seq, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "seq long, price double").repartition(parts)
        got = {r["seq"]: r["position"] for r in rk.with_position(df, ["price", "seq"], ranges=5).collect()}
        assert got == expected


def test_trim_by_rank_exact(spark):
    rows = _rows(200)
    df = spark.createDataFrame(rows, "seq long, price double")
    kept = rk.trim_by_rank(df, "price", 0.05).collect()
    assert len(kept) == 200 - 2 * 10
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert {r["seq"] for r in kept} == {s for s, _ in order[10:190]}
    small = spark.createDataFrame(rows[:20], "seq long, price double")
    assert rk.trim_by_rank(small, "price", 0.05, min_rows=30).count() == 20
    assert rk.trim_by_rank(small, "price", 0.05).count() == 18


def test_split_sizes_and_stability(spark):
    rows = _rows(333)
    a = spark.createDataFrame(rows, "seq long, price double").repartition(3)
    b = spark.createDataFrame(rows, "seq long, price double").repartition(11)
    sa = {r["seq"]: r["is_train"] for r in rk.split_train_test(a, 0.8, 42).collect()}
    sb = {r["seq"]: r["is_train"] for r in rk.split_train_test(b, 0.8, 42).collect()}
    assert sa == sb
    assert sum(sa.values()) == int(333 * 0.8)


def test_stride_and_folds(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(2000)], "seq long, price double")
    kept = sorted(r["seq"] for r in rk.stride_sample(df, 800).collect())
    assert kept == list(range(0, 2000, 2))
    folds = rk.assign_folds(df, 5, 42).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds) == [400] * 5
    odd = spark.createDataFrame([(i, 1.0) for i in range(13)], "seq long, price double")
    sizes = sorted(r["count"] for r in rk.assign_folds(odd, 5, 42).groupBy("fold").count().collect())
    assert sizes == [2, 2, 2, 2, 5]


def test_upper_cutoff(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(100)], "seq long, v double")
    assert rk.upper_cutoff_by_index(df, "v", 0.99).first()["v_cut"] == 99.0


def test_running_sum_matches_brute_force(spark):
    rng = random.Random(11)
    # One group ("hot") holds most rows so that it spans several ranges; values include nulls.
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), i, rng.choice([None, 0, 1, 2, 5]))
            for i in range(400)] + [("lone", 0, 7)]
    expected = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, o, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            total += v or 0
            expected[(g, o)] = total if any(x[2] is not None for x in rows if x[0] == g and x[1] <= o) else None
    for parts in (1, 6):
        df = spark.createDataFrame(rows, "g string, o long, v long").repartition(parts)
        got = {(r["g"], r["o"]): r["s"] for r in rk.running_sum(df, "g", ["o"], "v", "s", ranges=5).collect()}
        assert got == expected


def test_exact_medians_match_a_sort(spark):
    rng = random.Random(5)
    # One category ("hot") holds most rows; null is a category, and "none" has no value at all.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.choice([None, rng.random(), 0.5])) for _ in range(401)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault((g, False), []).append(v)
            groups.setdefault((None, True), []).append(v)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["overall"]): r["median"] for r in rk.exact_medians(df, F.col("v"), "g").collect()}
    assert got == {k: statistics.median(v) for k, v in groups.items()}
    assert rk.exact_median(df, F.col("v")) == statistics.median(groups[None, True])
    assert rk.exact_median(df.filter("v > 9"), F.col("v")) is None
