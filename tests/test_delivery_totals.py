"""Summaries from stored totals against one pass over the lines that count."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tabreport.operators.coerce import type_order_lines
from tabreport.operators.repair import backfill_revenue
from tabreport.plans import sales
from tabreport.streaming import delivery_totals
from tabreport.streaming.delivery_totals import SUMMARIES, merge_deliveries, publish_summaries, read_summaries


def one_pass(lines) -> dict:
    clean = backfill_revenue(type_order_lines(lines, by=["source_file"]).where("order_date is not null")).toPandas()
    found = {}
    for name, keys in SUMMARIES.items():
        groups = clean.groupby(keys, dropna=False) if keys else [((), clean)]
        for key, rows in groups:
            key = [None if x != x or x is None else x for x in (key if isinstance(key, tuple) else (key,))]
            found[(name, *(key + [None, None])[:2])] = (len(rows), rows["revenue"].sum(), rows["revenue"].mean())
    return found


def assert_same(summaries, lines) -> None:
    got = {(r.summary, r.group_key, r.product_name): (r.orders, r.revenue_total, r.revenue_avg) for r in summaries.collect()}
    expected = one_pass(lines)
    assert got.keys() == expected.keys()
    for key, (orders, total, mean) in expected.items():
        assert got[key][0] == orders and math.isclose(got[key][1], total, rel_tol=1e-9, abs_tol=1e-6)
        assert got[key][2] is None and math.isnan(mean) or math.isclose(got[key][2], mean, rel_tol=1e-9)


def test_new_and_corrected_deliveries_count_once(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery_totals, "DELIVERIES_AT_ONCE", 200)
    out, lines = str(tmp_path), sales.raw_lines(spark, odd_dir)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    first = lines.where(F.col("source_file") <= files[len(files) // 2])
    merge_deliveries(spark, first, out)
    assert_same(publish_summaries(spark, out), first)
    merge_deliveries(spark, lines, out)
    assert_same(publish_summaries(spark, out), lines)
    batches = len(os.listdir(f"{out}/merged"))
    merge_deliveries(spark, lines, out)  # nothing new
    assert len(os.listdir(f"{out}/merged")) == batches
    # One delivery is withdrawn whole, another loses a part of its lines.
    corrected = lines.where(F.col("source_file").isin(files[:2]))
    left = corrected.where((F.col("source_file") == files[1]) & F.col("order_id").endswith("1"))
    merge_deliveries(spark, left, out, corrected.select("source_file"))
    assert_same(publish_summaries(spark, out), lines.where(~F.col("source_file").isin(files[:2])).unionByName(left))


def test_there_is_an_overall_row_without_lines(spark, odd_dir, tmp_path):
    merge_deliveries(spark, sales.raw_lines(spark, odd_dir).limit(0), str(tmp_path))
    publish_summaries(spark, str(tmp_path))
    assert [tuple(r) for r in read_summaries(spark, str(tmp_path)).collect()] == [("overall", None, None, 0, 0.0, None)]
