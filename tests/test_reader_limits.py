"""Uploads and cells at the edge of what readers take; all contents are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabreport.functions.numbers import parse_whole
from tabreport.plans.sampling import mask_dates
from tabreport.plans.uploads import ingest_folder, read_ingested, utf16_upload_rows
from tabreport.session import work_dir
from tabreport.sources.uploads import detect_delimiters, normalize_name, text_records

SCHEMA = "file_id long, file_name string, uploaded_at timestamp, size_bytes long, content binary"


@pytest.mark.parametrize("field", ["x" * 1_000_000, 'say ""hi"" ' * 50_000])
def test_long_quoted_fields_are_read_whole(spark, field):
    texts = spark.createDataFrame([(1, f'a;b\n"{field}";2\n')], "file_id long, text string")
    delimiters = detect_delimiters(texts)
    assert delimiters.first()["delimiter"] == ";"
    rows = text_records(texts.join(delimiters, "file_id")).orderBy("record_no").collect()
    assert rows[1]["fields"] == [field.replace('""', '"'), "2"]


def test_an_unclosed_quote_takes_the_rest_of_the_file(spark):
    texts = spark.createDataFrame([(1, 'a,b\n"' + "1,2\n" * 60_000, ",")], "file_id long, text string, delimiter string")
    assert [r["n_fields"] for r in text_records(texts).orderBy("record_no").collect()] == [2, 1]


def test_an_empty_upload_table_gives_an_empty_summary(spark):
    assert ingest_folder(spark, spark.createDataFrame([], SCHEMA), work_dir(spark, "empty-uploads")).count() == 0


def test_whole_numbers_keep_all_digits(spark):
    cells = ["9007199254740993", "9223372036854775807", "9223372036854775808", "12.0", "1.5", "1e3", "x"]
    got = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").select("i", parse_whole(F.col("c")).alias("n"))
    assert [r["n"] for r in got.orderBy("i").collect()] == [9007199254740993, 9223372036854775807, None, 12, None, 1000, None]


def test_header_names_lose_no_break_spaces_at_their_ends(spark):
    assert spark.createDataFrame([(" Order date ",)], "c string").select(normalize_name(F.col("c"))).first()[0] == "Order_date"


def test_copies_of_a_row_are_masked_apart(spark):
    lines = spark.createDataFrame([("A", "2024-01-01")] * 400, "order_id string, order_date string")
    masked = mask_dates(lines, 0.25)
    assert masked.where("masked").count() == 100
    assert masked.where("order_date is null").count() == 100


def test_a_damaged_workbook_is_set_aside_with_its_error(spark, tmp_path):
    uploads = spark.createDataFrame([(1, "a.xlsx", None, 3, b"not a zip"), (2, "b.csv", None, 3, b"a,b\n1,2\n")], SCHEMA)
    out = str(tmp_path / "out")
    assert {r["file_id"]: r["rows_read"] for r in ingest_folder(spark, uploads, out).collect()} == {1: 0, 2: 1}
    (row,) = read_ingested(spark, out, "unreadable").collect()
    assert row["file_id"] == 1 and row["error"].startswith("BadZipFile")


@pytest.mark.parametrize("codec", ["utf-16-le", "utf-16-be"])
def test_marked_utf16_files_are_read_as_such(spark, tmp_path, codec):
    text = "\ufeffaño;b\n\"x;y\";NA\n3\n4;5;6\n"
    files = [(1, "a.csv", None, 3, text.encode(codec)), (2, "b.csv", None, 3, b"a;b\n1;2\n")]
    spark.createDataFrame(files, SCHEMA).write.parquet(str(tmp_path / "upload_files.parquet"))
    rows = utf16_upload_rows(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [tuple(r) for r in rows] == [(1, 1, ["x;y", None]), (1, 2, ["3", None])]


def test_a_damaged_utf16_file_is_read_and_stops_no_other(spark, tmp_path):
    # An unpaired surrogate and half a unit at the end, both put in on purpose.
    damaged = "\ufeffa;b\nx\ud800y;2\n".encode("utf-16-le", "surrogatepass") + b"\x41"
    files = [(1, "a.csv", None, 3, damaged), (2, "b.csv", None, 3, "a;b\n1;2\n".encode("utf-16"))]
    spark.createDataFrame(files, SCHEMA).write.parquet(str(tmp_path / "upload_files.parquet"))
    rows = {r["file_id"]: r["fields"] for r in utf16_upload_rows(spark, str(tmp_path)).collect()}
    assert rows == {1: ["x\ufffdy", "2"], 2: ["1", "2"]}
