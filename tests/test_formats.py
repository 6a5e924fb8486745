"""Export formats chosen by column name, and Latin-1 cleaning, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabreport.functions.formats import format_columns
from tabreport.functions.text import latin1_safe, non_latin1_count


def test_formats_by_column_name(spark):
    # Made-up rows for the test.
    rows = [(1, 30, 1234.5, 0.125, 71.005, dt.datetime(2024, 1, 2, 3, 4, 5), True, "x"),
            (2, None, -350.0, None, None, None, False, None),
            (3, 7, 1.005, 1.0, 2.0, None, None, "y")]
    df = spark.createDataFrame(rows, "ID long, Edad long, Ingreso_Mensual double, "
                                     "Porcentaje_Uso double, Puntaje double, "
                                     "Fecha_Registro timestamp, Activo boolean, Nota string")
    got = {r["ID"]: r for r in format_columns(df).collect()}
    assert got["1"]["Ingreso_Mensual"] == "$1,234.50"
    assert got["2"]["Ingreso_Mensual"] == "-$350.00"
    assert got["3"]["Ingreso_Mensual"] == "$1.01"
    assert got["1"]["Porcentaje_Uso"] == "12.50%" and got["3"]["Porcentaje_Uso"] == "100.00%"
    assert got["1"]["Puntaje"] == "71.01" and got["3"]["Puntaje"] == "2.00"
    assert got["1"]["Edad"] == "30" and got["2"]["Edad"] is None
    assert got["1"]["Fecha_Registro"] == "2024-01-02 03:04:05"
    assert got["1"]["Activo"] == "TRUE" and got["2"]["Activo"] == "FALSE"
    assert got["3"]["Activo"] is None and got["2"]["Nota"] is None


def test_latin1_safe(spark):
    texts = ["Ana – Pérez", "★ Premium", "Básico", "Ba\u0301sico", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(latin1_safe(F.col("t")),
                                           non_latin1_count(F.col("t"))).collect()]
    assert got == [("Ana ? Pérez", 1), ("? Premium", 1), ("Básico", 0), ("Ba?sico", 1), (None, 0)]
