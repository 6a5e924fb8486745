"""The column-wide day-first switch on made-up date columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabreport.functions.dates import parse_date
from tabreport.functions.numbers import parse_amount
from tabreport.operators.coerce import add_parsed_dates, date_order_stats


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    out = add_parsed_dates(df, {"d": "ts"})
    return [r["ts"] for r in out.orderBy(F.monotonically_increasing_id()).collect()], df


def test_switches_to_day_first_when_most_fail(spark):
    texts = ["13/01/2023", "25/12/2023", "02/03/2023", "2023-04-05", "31/01/2024"]
    parsed, df = _parse(spark, texts)
    assert parsed[0] == dt.datetime(2023, 1, 13)
    assert parsed[2] == dt.datetime(2023, 3, 2)
    assert parsed[3] == dt.datetime(2023, 4, 5)
    s = date_order_stats(df, ["d"]).first()
    assert (s["cells"], s["month_first_failed"], s["day_first_failed"]) == (5, 3, 0)
    assert s["day_first"]


def test_stays_month_first_at_forty_percent(spark):
    texts = ["13/01/2023", "25/12/2023", "02/03/2023", "2023-04-05", "01/31/2024"]
    parsed, df = _parse(spark, texts)
    assert parsed[0] is None and parsed[2] == dt.datetime(2023, 2, 3)
    assert not date_order_stats(df, ["d"]).first()["day_first"]


def test_blank_column_and_no_valid_dates(spark):
    parsed, df = _parse(spark, ["", "NA", "sin fecha"])
    assert parsed == [None, None, None]
    s = date_order_stats(df, ["d"]).first()
    assert s["month_first_ratio"] == 1.0 and not s["day_first"]


def test_a_cell_is_taken_apart_once(spark):
    # A cell that an expression names several times is parsed several times.
    assert str(parse_amount(F.col("cell"))).count("cell") == 1 and str(parse_date(F.col("cell"))).count("cell") == 1
    cells = [("\t13/01/2024 9:05\n", " 1,5 "), ("20240230", "1.2.3"), ("2024-1/2", "5.")]
    rows = spark.createDataFrame(cells, "d string, n string").select(parse_date(F.col("d"), True), parse_amount(F.col("n"))).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2024, 1, 13, 9, 5), 1.5), (None, None), (None, None)]
