"""How jobs treat large tables: rows move between tasks once, and what a task holds is bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabreport.operators import partitions
from tabreport.operators.coerce import ORDER_LINE_COLUMNS, type_order_lines
from tabreport.plans import reports, sales
from tabreport.streaming.merge import latest_with_versions


def made_up_lines(spark, rows):
    """Sales lines made up for these tests: ``rows`` give order id, status, file and day loaded."""
    given = spark.createDataFrame(rows, "order_id string, status string, source_file string, day int")
    fixed = {"order_date": "2024-03-05", "category": "A", "region": None, "unit_price": "2", "quantity": "3", "discount": "0"}
    made = given.withColumns({c: F.lit(fixed.get(c)).cast("string") for c in ORDER_LINE_COLUMNS[:12] if c not in given.columns})
    return made.withColumn("loaded_at", F.timestamp_seconds(F.col("day") * 86400)).select(*ORDER_LINE_COLUMNS)


def moves(df):
    """How many times the plan of ``df`` deals rows to tasks by keys."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


LINES = [("a", "new", "f1", 1), ("a", "new", "f2", 2), ("a", None, "f2", 2), ("a", None, "f2", 2), ("b", "new", "f1", 1), ("c", "x", "f1", 1), ("c", "x", "f1", 1)]


def test_lines_stay_where_they_are_when_dates_are_read_by_file(spark, tmp_path):
    # Few files, many lines: only the files' date order is sent to the tasks.
    lines = made_up_lines(spark, LINES).crossJoin(spark.range(20_000)).drop("id")
    lines.write.parquet(f"{tmp_path}/lines")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4000")
    try:
        typed = type_order_lines(spark.read.parquet(f"{tmp_path}/lines"), by=["source_file"])
        assert moves(typed) == 0
        assert typed.where("order_date = '2024-03-05'").count() == 140_000
    finally:
        spark.conf.set(limit, before)


def test_latest_lines_and_versions_come_from_one_move(spark):
    latest = latest_with_versions(made_up_lines(spark, LINES))
    assert moves(latest) == 1
    assert sorted((r.order_id, r.status, r.source_file, r.versions) for r in latest.collect()) == [
        ("a", "new", "f2", 2), ("b", "new", "f1", 1), ("c", "x", "f1", 1)]


def test_repeated_orders_are_counted_after_one_move(spark, tmp_path):
    made_up_lines(spark, LINES).write.parquet(f"{tmp_path}/order_lines.parquet")
    found = sales.order_id_duplicates(spark, str(tmp_path))
    assert moves(found) == 1
    assert sorted(map(tuple, found.collect())) == [("a", 4, 2, 2), ("c", 2, 1, 1)]


def test_more_rows_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    made_up_lines(spark, LINES * 30).write.parquet(f"{tmp_path}/order_lines.parquet")
    once = sales.order_lines_dedup(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" in once._jdf.queryExecution().executedPlan().toString() and moves(once) == 1
    assert partitions.spread(made_up_lines(spark, LINES * 30), "order_id").rdd.getNumPartitions() == 21
    assert sorted(r.copies for r in once.collect()) == [30, 30, 30, 60, 60]


def test_exported_files_have_an_upper_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "CSV_FILE_LINES", 10)
    made_up_lines(spark, LINES * 30).coalesce(1).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert reports.clean_orders_csv_export(spark, str(tmp_path), f"{tmp_path}/out").first().rows_written == 210
    assert len(list((tmp_path / "out/clean_orders").glob("*.csv"))) == 21
