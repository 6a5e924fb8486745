"""Reading delimited files and workbooks from folders, CSV round trips, column helpers."""

from __future__ import annotations

import os
import tempfile

import pytest

from tabreport.operators.columns import normalize_headers, resolve_column, select_canonical
from tabreport.sources import files
from tests.test_upload_jobs import _xlsx

# Made-up rows for the test: ids, names and amounts are invented.
ROWS = [("1", 'Ana "A", Pérez', "10,5", "true"), ("2", None, "3", "false"),
        ("3", "Luis\nsecond line", "-4", None), ("4", "  spaced  ", "0", "TRUE")]


def _write(folder: str, name: str, text: str, encoding: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def _csv(sep: str, rows=ROWS, header=("id", "name", "amount", "flag")) -> str:
    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in (sep, '"', "\n")) or v == "":
            return '"' + v.replace('"', '""') + '"'
        return v
    lines = [sep.join(header)] + [sep.join(field(v) for v in r) for r in rows]
    return "\r\n".join(lines) + "\r\n"


@pytest.mark.parametrize("sep", [",", ";", "\t", "|"])
@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_read_csv_text_every_dialect(spark, sep, encoding):
    d = tempfile.mkdtemp(prefix="csv-")
    _write(d, "f.csv", _csv(sep), encoding)
    got = files.read_csv_text(spark, d, sep=sep, encoding=encoding, multiline=True)
    rows = sorted(tuple(r) for r in got.collect())
    expected = sorted((a, b, c or None if c != "" else None, e) for a, b, c, e in ROWS)
    assert rows == expected


def test_csv_round_trip(spark):
    df = spark.createDataFrame(ROWS, "id string, name string, amount string, flag string")
    out = os.path.join(tempfile.mkdtemp(prefix="w-"), "out")
    files.write_csv(df, out)
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema(df.schema).csv(out))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_read_csv_typed(spark):
    d = tempfile.mkdtemp(prefix="typed-")
    _write(d, "f.csv", "a,b,c,d\n1,1.5,true,x\n-2,2e3,FALSE,y\n,NA,,\n", "utf-8")
    df = files.read_csv_typed(spark, d)
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string"}
    assert sorted(df.collect(), key=lambda r: str(r["a"]))[0]["b"] == 2000.0


def test_read_csv_lenient_sets_aside_long_lines(spark):
    d = tempfile.mkdtemp(prefix="lenient-")
    _write(d, "f.csv", 'a,b,c\n1,2,3\n4,5,6,7\n8,9\n"x,y",z,w\n', "utf-8")
    rows, bad = files.read_csv_lenient(spark, d)
    assert sorted(tuple(r) for r in rows.collect()) == [("1", "2", "3"), ("8", "9", None),
                                                        ("x,y", "z", "w")]
    assert [r[0] for r in bad.collect()] == ["4,5,6,7"]


def test_read_folder_mixes_dialects_and_workbooks(spark):
    d = tempfile.mkdtemp(prefix="folder-")
    _write(d, "a.csv", "ID,Nombre\n1,Ana\n", "utf-8")
    _write(d, "b.csv", "ID;Edad\n2;30\n", "latin-1")
    with open(os.path.join(d, "c.xlsx"), "wb") as fh:
        fh.write(_xlsx([["ID", "Nombre"], [3, "Eva"]]))
    df = files.read_folder(spark, d)
    got = sorted((r["ID"], r["Nombre"], r["Edad"]) for r in df.collect())
    assert got == [("1", "Ana", None), ("2", None, "30"), ("3", "Eva", None)]
    wb = files.read_workbooks(spark, d)
    assert [(r["ID"], r["Nombre"]) for r in wb.collect()] == [("3", "Eva")]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "` Fecha Registro` int, Categoria string, revenue double")
    norm = normalize_headers(df)
    assert norm.columns == ["Fecha_Registro", "Categoria", "revenue"]
    assert resolve_column(norm, "date") == "Fecha_Registro"
    assert resolve_column(norm, "category", explicit="missing") == "Categoria"
    assert resolve_column(norm, "region") is None
    assert select_canonical(norm, 0, 1, 9).columns == ["Date", "Category", "Revenue"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "a int, `A ` int"))
