"""Global positions match a brute-force sort whatever the input partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabreport.operators.ordering import first_n, with_position


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_positions_match_sorted_order(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.choice(["b", "a", None, "c"]), rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, v int").repartition(partitions)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()]
    got = [(r["pos"], r["id"]) for r in with_position(df, order).orderBy("pos").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", -r[2], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]
    top = [(r["pos"], r["id"]) for r in first_n(df, 10, order).orderBy("pos").collect()]
    assert top == got[:10]
