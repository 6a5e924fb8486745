"""Load-test data, exact random masking, imputation evaluation and approximate statistics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabreport.plans import approx, sales, sampling, subscribers


def test_mask_is_exact_and_independent_of_partitioning(spark, sf0001):
    lines = sales.raw_lines(spark, sf0001)
    n = lines.count()
    a = sampling.mask_dates(lines, 0.05, seed=7)
    b = sampling.mask_dates(lines.repartition(5), 0.05, seed=7)
    assert a.filter("masked").count() == round(n * 0.05)
    assert a.exceptAll(b).count() == 0
    # Only the date column changes, and only on masked rows.
    kept = a.filter(~F.col("masked")).drop("masked")
    assert kept.exceptAll(lines).count() == 0
    assert a.filter("masked AND order_date IS NOT NULL").count() == 0


def test_mask_edge_shares(spark, sf0001):
    lines = sales.raw_lines(spark, sf0001)
    assert sampling.mask_dates(lines, 0.0).filter("masked").count() == 0
    assert sampling.mask_dates(lines, 1.0).filter("masked").count() == lines.count()


def test_synthetic_lines_shape(spark, sf0001):
    syn = sampling.synthetic_order_lines(spark, sf0001, n=3000, seed=3)
    again = sampling.synthetic_order_lines(spark, sf0001, n=3000, seed=3)
    assert syn.count() == 3000
    assert syn.filter(F.col("order_date").isNull()).count() == 150
    assert syn.select("order_id").distinct().count() == 3000
    assert syn.exceptAll(again).count() == 0
    stats = syn.agg(F.min(F.col("unit_price").cast("double")), F.max(F.col("unit_price").cast("double")),
                    F.min(F.col("quantity").cast("int")), F.max(F.col("quantity").cast("int"))).first()
    assert 100 <= stats[0] and stats[1] <= 900 and stats[2] >= 1 and stats[3] <= 14
    with_time = syn.filter(F.length("order_date") > 10).count() / syn.filter(
        F.col("order_date").isNotNull()).count()
    assert 0.3 < with_time < 0.5


def test_imputation_eval(spark, sf0001):
    typed = sales.order_lines_typed(spark, sf0001)
    valid = typed.filter(F.col("order_date").isNotNull()).count()
    rows = {r["mode"]: r for r in sampling.imputation_error(typed, 0.05, seed=1).collect()}
    assert set(rows) == {"median", "mean"}
    assert rows["median"]["masked"] == round(valid * 0.05)
    assert rows["median"]["mae_days"] > 0 and rows["mean"]["fill_value"] is not None


def test_approx_quantiles_within_rank_error(spark, sf001):
    typed = sales.order_lines_typed(spark, sf001)
    got = {r["column_name"]: r for r in approx.approx_profile_quantiles(spark, sf001).collect()}
    for c in ("unit_price", "quantity", "discount", "revenue"):
        values = sorted(v[0] for v in typed.select(c).dropna().collect())
        n = len(values)
        assert got[c]["count"] == n and got[c]["min"] == values[0] and got[c]["max"] == values[-1]
        for p, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[c][key]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    raw = sales.raw_lines(spark, sf001)
    for r in approx.approx_profile_distinct(spark, sf001).collect():
        exact = raw.select(r["column_name"]).dropna().distinct().count()
        assert abs(r["unique"] - exact) <= 0.05 * exact + 1


def test_approx_category_medians_close_to_exact(spark, sf001):
    exact = {r["Categoria"]: r for r in subscribers.category_stats(spark, sf001).collect()}
    for r in approx.approx_category_medians(spark, sf001).collect():
        e = exact[r["Categoria"]]
        assert r["row_count"] == e["row_count"] and r["Edad_sum"] == e["Edad_sum"]
        if e["Edad_median"] is not None:
            assert math.isclose(r["Edad_median"], e["Edad_median"], abs_tol=2)
