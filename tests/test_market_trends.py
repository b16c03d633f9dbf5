"""Price periods over runs in any order, and the constant-quality index against a plain regression."""

import itertools
from datetime import datetime, timedelta

import numpy as np

from estatelens.operators.price_history import add_to_price_history, read_price_history
from estatelens.operators.price_index import constant_quality_index

SCHEMA = "url string, scraped_at timestamp_ntz, seq long, price double"


def _day(n):
    return datetime(2025, 1, 1) + timedelta(n)


def test_runs_in_any_order_give_one_history(spark, tmp_path):
    # Made-up sightings: a late one splits a period, another shares its time with an earlier row, prices may be missing.
    runs = [[("a", _day(0), 1, 10.0), ("a/", _day(4), 2, 10.0), ("b/", _day(0), 3, float("nan")), (" ", _day(0), 4, 1.0)],
            [("a/", _day(2), 5, 8.0), ("b/", _day(1), 6, None)],
            [("a/", _day(4), 7, 9.0), ("a/", _day(6), 8, 10.0), (None, _day(1), 9, 1.0), ("b/", None, 10, 5.0)]]
    want = {("a/", _day(0), _day(2), 10.0, 1), ("a/", _day(2), _day(4), 8.0, 1), ("a/", _day(4), _day(6), 9.0, 1),
            ("a/", _day(6), None, 10.0, 1), ("b/", _day(0), None, None, 2)}
    for i, order in enumerate(itertools.permutations(runs)):
        if i % 2:
            continue
        path = f"{tmp_path}/{i}"
        for run in (*order, order[0], []):  # one run is replayed, and one is empty
            add_to_price_history(spark.createDataFrame(run, SCHEMA), path)
        got = [tuple(r) for r in read_price_history(spark, path).collect()]
        assert len(got) == len(want) and set(got) == want


def test_a_run_that_stopped_halfway_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    from estatelens.operators import price_history as ph
    first, second = ([(u, _day(d), d, p)] for u, d, p in (("a/", 1, 1.0), ("b/", 2, 2.0)))
    with monkeypatch.context() as m:
        m.setattr(ph, "price_periods", lambda rows: 1 / 0)
        try:
            add_to_price_history(spark.createDataFrame(first, SCHEMA), str(tmp_path))
        except ZeroDivisionError:
            pass
    add_to_price_history(spark.createDataFrame(second, SCHEMA), str(tmp_path))
    assert {r["url"] for r in read_price_history(spark, str(tmp_path)).collect()} == {"a/", "b/"}


def test_index_matches_a_regression_over_all_rows(spark):
    rng = np.random.default_rng(5)
    n = 600
    month, region, kind = rng.integers(0, 5, n), rng.integers(0, 4, n), rng.integers(0, 3, n)
    area = rng.uniform(20, 300, n)
    y = 8 + 0.03 * month + 0.2 * region - 0.1 * kind + 0.8 * np.log(area) + rng.normal(scale=0.2, size=n)
    names = ["north", "south", "east", None]
    rows = [(datetime(2025, int(m) + 1, 9), names[r], f"kind {k}", float(a), float(np.exp(v)))
            for m, r, k, a, v in zip(month, region, kind, area, y)]
    sales = spark.createDataFrame(rows, "scraped_at timestamp_ntz, region string, category string, area_m2 double, price double")
    design = np.column_stack([np.eye(5)[month], np.eye(4)[region][:, 1:], np.eye(3)[kind][:, 1:], np.log(area)])
    effect = np.linalg.lstsq(design, y, rcond=None)[0][:5]
    want = 100 * np.exp(effect - effect[month].mean())
    got = constant_quality_index(sales).orderBy("month").collect()
    assert [r["n"] for r in got] == np.bincount(month).tolist()
    assert np.allclose([r["price_index"] for r in got], want)
    assert got[0]["change_pct"] is None and np.isclose(got[3]["change_pct"], 100 * (want[3] / want[2] - 1))
    assert constant_quality_index(sales.limit(0)).count() == 0
