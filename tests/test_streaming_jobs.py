"""Streaming jobs over a landing folder that receives files in several deliveries."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabreport.plans import sales
from tabreport.streaming import merge
from tabreport.streaming import sales as streaming_sales


def _land(spark, lines, folder, months):
    """Deliver the lines of the given load months into the landing folder, one folder each."""
    part = lines.filter(F.date_format("loaded_at", "yyyy-MM").isin(months)).withColumn(
        "load_month", F.date_format("loaded_at", "yyyy-MM"))
    part.repartition("load_month").write.mode("append").partitionBy("load_month").parquet(folder)


def _months(lines):
    return sorted(r[0] for r in lines.select(F.date_format("loaded_at", "yyyy-MM")).distinct()
                  .collect())


def test_summary_survives_restart_and_counts_each_line_once(spark, sf0001):
    lines = sales.raw_lines(spark, sf0001)
    days = _months(lines)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="summary-")
    ckpt = os.path.join(out, "_checkpoint")
    _land(spark, lines, landing, days[: len(days) // 2])
    streaming_sales.start_sales_summary(spark, landing, lines.schema, out, ckpt,
                                        max_files_per_trigger=5).awaitTermination()
    _land(spark, lines, landing, days[len(days) // 2:])
    # A new query on the same checkpoint resumes with the files not yet counted.
    streaming_sales.start_sales_summary(spark, landing, lines.schema, out, ckpt,
                                        max_files_per_trigger=5).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "summary"))
    expected = streaming_sales.parse_stream(lines.select(*lines.columns)).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"))
    assert got.select("category", "orders").exceptAll(expected).count() == 0
    assert got.agg(F.sum("orders")).first()[0] == expected.agg(F.sum("orders")).first()[0]


def test_invalid_dates_stream_matches_month_first_rule(spark, sf0001):
    lines = sales.raw_lines(spark, sf0001)
    got = streaming_sales.streaming_invalid_dates(spark, sf0001, tempfile.mkdtemp(prefix="q-"))
    from tabreport.operators.coerce import add_parsed_dates

    expected = add_parsed_dates(lines, {"order_date": "p"}, day_first=False).filter(
        "p IS NULL").drop("p")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_merge_over_deliveries_equals_one_pass_and_is_idempotent(spark, sf0001):
    lines = sales.raw_lines(spark, sf0001)
    days = _months(lines)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="merge-")
    ckpt = os.path.join(out, "_checkpoint")
    _land(spark, lines, landing, days[::2])
    merge.start_merge(spark, landing, lines.schema, out, ckpt, max_files_per_trigger=50) \
        .awaitTermination()
    _land(spark, lines, landing, days[1::2])
    merge.start_merge(spark, landing, lines.schema, out, ckpt, max_files_per_trigger=50) \
        .awaitTermination()
    got = merge.read_merged(spark, out)
    expected = merge.latest_with_versions(lines)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Merging lines already merged changes nothing.
    merge.merge_batch(spark, lines, 10_000, out)
    again = merge.read_merged(spark, out)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_lines_added_to_a_replaced_file_are_merged(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "order_lines.parquet"))
    tables, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="merge-")
    for rows in (len(table) // 3, len(table), len(table)):
        pq.write_table(table.slice(0, rows), os.path.join(tables, "order_lines.parquet"))
        got = merge.incremental_clean_orders(spark, tables, out)
        expected = merge.latest_with_versions(sales.raw_lines(spark, tables))
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert len(os.listdir(os.path.join(out, "target"))) == 2  # the third run found nothing new
