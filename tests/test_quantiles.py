"""The rank-selected exact median against a brute-force median of the same values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabreport.functions.dates import MICROS_PER_DAY
from tabreport.operators import quantiles
from tabreport.operators.quantiles import exact_median_micros, exact_medians, exact_quantiles


def brute_median(values):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    lo, hi = v[(len(v) - 1) // 2], v[len(v) // 2]
    return lo + (hi - lo) // 2


CASES = {
    "empty": [],
    "only_nulls": [None, None],
    "one": [5],
    "two_days_apart": [0, 3 * MICROS_PER_DAY + 1],
    "negative": [-5, -MICROS_PER_DAY - 1, 3, None],
    "repeats": [7, 7, 7, 8],
    "one_hot_day": [10 * MICROS_PER_DAY + i for i in range(50)] + [0, 99 * MICROS_PER_DAY],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_edge_cases(spark, name):
    values = CASES[name]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    assert exact_median_micros(df, F.col("x")).first()["median"] == brute_median(values)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_values(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 400)
    values = [rng.randint(-10**14, 10**15) for _ in range(n)]
    values += rng.sample(values, min(20, n))
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(7)
    assert exact_median_micros(df, F.col("x")).first()["median"] == brute_median(values)


def quantile(values, p):
    v = sorted(values)
    place = (len(v) - 1) * p
    low = int(place)
    return v[low] + (v[min(low + 1, len(v) - 1)] - v[low]) * (place - low)


@pytest.mark.parametrize("most", [10, 100_000])
def test_quantiles_per_group_equal_a_sorted_list(spark, monkeypatch, most):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", most)
    rng = random.Random(4)
    rows = [("hot", float(rng.randint(0, 2000)), rng.random()) for _ in range(3000)]
    rows += [(None, float(i), None) for i in range(7)] + [("one", 5.0, 1.0), ("none", None, None)]
    rows += [("same", 3.0, 3.0)] * 50 + [("ties", float(i % 2), -1.0 if i < 30 else i / 7) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, a double, b double").repartition(5)
    got = {(r["k"], r["column_name"]): r["quantiles"]
           for r in exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75], ["k"]).collect()}
    expected = {}
    for k, a, b in rows:
        for name, x in (("a", a), ("b", b)):
            if x is not None:
                expected.setdefault((k, name), []).append(x)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx([quantile(values, p) for p in (0.25, 0.5, 0.75)], rel=1e-12)


def test_medians_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "k string, a double")
    assert exact_medians(empty, ["a"], ["k"]).count() == 0
    assert exact_medians(empty, ["a"]).first()["a_median"] is None
