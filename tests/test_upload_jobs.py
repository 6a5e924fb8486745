"""Upload jobs on small made-up uploads with known dialects, records and headers."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tabreport.plans import uploads

WHEN = dt.datetime(2024, 1, 1, 12, 0, 0)


def _xlsx(rows: list[list[object]], shared: bool = False) -> bytes:
    """A minimal workbook: one sheet, inline or shared strings, numbers as written."""
    strings: list[str] = []
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if shared:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" '
                                      f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
        if shared:
            sis = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sis}</sst>")
    return buf.getvalue()


# Made-up uploads for the test; names, amounts and dates are invented.
UPLOADS = [
    (1, "a.csv", "ID,Registration_Date,Category,Monthly_Income,Status\r\n"
                 "1,2024-01-05,Audio,10.5,Completed\r\n2,,Audio,NA,Pending\r\n"
                 "3,2024-01-07,\"Red, Blue\",20,Completed\r\n".encode("utf-8")),
    (2, "b.txt", "﻿ID;Nombre;Edad\n1;\"Ana \"\"A\"\" Pérez\";30\n2;Luis;41;extra\n3;Eva\n\n"
                 .encode("utf-8")),
    (3, "c.csv", "order_id\torder_date\tnote\nOD1\t01/02/2024\t\"two\nlines\"\nOD2\t02/03/2024\tPeñón\n"
     .encode("latin-1")),
    (4, "d.csv", "x|y\n1|2\n3|4\n".encode("utf-8")),
    (5, "e.csv", "x,y\n".encode("utf-8")),
    (6, "f.csv", "Nombre,Edad\nJosé,3\n".encode("latin-1")),
    (7, "g.csv", "ID,Registration_Date\n1,2024-01-01\n".encode("utf-16")),
    (8, "h.xlsx", _xlsx([["ID", "Registration_Date", "Monthly_Income"], [1, "2024-02-01", 5.5],
                         [2, None, 4], [3, "2024-02-03"]])),
    (9, "i.xlsx", _xlsx([[" Fecha Registro", "Categoria"], ["2024-03-01", "A"]], shared=True)),
    (10, "a.csv", b""),
]
UPLOADS[-1] = (10, "a.csv", UPLOADS[0][2])  # the same file uploaded again under a new id


@pytest.fixture(scope="module")
def tables_dir(spark):
    d = tempfile.mkdtemp(prefix="uploads-")
    rows = [(fid, name, WHEN, len(content), bytearray(content)) for fid, name, content in UPLOADS]
    df = spark.createDataFrame(rows, "file_id long, file_name string, uploaded_at timestamp, "
                                     "size_bytes long, content binary")
    df.write.parquet(os.path.join(d, "upload_files.parquet"))
    return d


def _by_id(df, col):
    return {r["file_id"]: r[col] for r in df.collect()}


def test_encodings(spark, tables_dir):
    enc = _by_id(uploads.upload_encodings(spark, tables_dir), "encoding")
    assert enc == {1: "utf-8", 2: "utf-8", 3: "latin-1", 4: "utf-8", 5: "utf-8", 6: "latin-1",
                   7: "latin-1", 10: "utf-8"}


def test_delimiters(spark, tables_dir):
    d = _by_id(uploads.upload_delimiters(spark, tables_dir), "delimiter")
    assert d[1] == "," and d[2] == ";" and d[3] == "\t" and d[4] == "|" and d[5] == ","


def test_rows_read_and_bad_lines(spark, tables_dir):
    rows = {(r["file_id"], r["record_no"]): r["fields"]
            for r in uploads.upload_rows_read(spark, tables_dir).collect()}
    assert rows[(1, 2)] == ["2", None, "Audio", None, "Pending"]
    assert rows[(1, 3)] == ["3", "2024-01-07", "Red, Blue", "20", "Completed"]
    assert rows[(2, 1)] == ["1", 'Ana "A" Pérez', "30"]
    assert rows[(2, 3)] == ["3", "Eva", None]
    assert (2, 2) not in rows
    assert rows[(3, 1)] == ["OD1", "01/02/2024", "two\nlines"]
    assert rows[(3, 2)] == ["OD2", "02/03/2024", "Peñón"]
    assert not [k for k in rows if k[0] == 5]
    bad = [(r["file_id"], r["record_no"], r["field_count"], r["header_count"])
           for r in uploads.upload_bad_lines(spark, tables_dir).collect()]
    assert bad == [(2, 2, 4, 3)]


def test_inferred_types(spark, tables_dir):
    t = {(r["file_id"], r["pos"]): (r["name"], r["type"])
         for r in uploads.upload_inferred_types(spark, tables_dir).collect()}
    assert t[(1, 1)] == ("ID", "bigint")
    assert t[(1, 4)] == ("Monthly_Income", "double")
    assert t[(1, 2)][1] == "string"
    assert t[(4, 1)] == ("x", "bigint")


def test_workbook_rows(spark, tables_dir):
    rows = {(r["file_id"], r["row_no"]): r["fields"]
            for r in uploads.workbook_rows(spark, tables_dir).collect()}
    assert rows[(8, 2)] == ["1", "2024-02-01", "5.5"]
    assert rows[(8, 3)] == ["2", None, "4"]
    assert rows[(8, 4)] == ["3", "2024-02-03", None]
    assert rows[(9, 2)] == ["2024-03-01", "A"]


def test_normalized_headers_and_roles(spark, tables_dir):
    h = {(r["file_id"], r["pos"]): (r["raw"], r["name"], r["collision"])
         for r in uploads.upload_normalized_headers(spark, tables_dir).collect()}
    assert h[(9, 1)] == (" Fecha Registro", "Fecha_Registro", False)
    roles = {r["file_id"]: r for r in uploads.upload_column_roles(spark, tables_dir).collect()}
    assert roles[1]["date_col"] == "Registration_Date" and roles[1]["revenue_col"] == "Monthly_Income"
    assert roles[9]["date_col"] == "Fecha_Registro" and roles[9]["category_col"] == "Categoria"
    assert roles[4]["date_col"] is None


def test_ingest_summary_and_restart(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = {r["file_id"]: r for r in uploads.ingest_folder(
        spark, uploads.uploads_table(spark, tables_dir).filter("file_id <= 4"), out).collect()}
    assert set(first) == {1, 2, 3, 4}
    again = uploads.upload_ingest(spark, tables_dir, out)
    summary = {r["file_id"]: r for r in again.collect()}
    assert set(summary) == {fid for fid, _, _ in UPLOADS}
    assert summary[1]["header_kind"] == "registrations" and summary[1]["rows_read"] == 3
    assert summary[10]["rows_read"] == 3
    assert summary[2]["header_kind"] == "subscribers" and summary[2]["bad_lines"] == 1
    assert summary[3]["header_kind"] == "sales"
    assert summary[8]["encoding"] is None and summary[8]["rows_read"] == 3
    regs = uploads.read_ingested(spark, out, "registrations")
    assert regs.filter("file_id = 1").count() == 3
    # A second run over the same folder adds nothing.
    uploads.upload_ingest(spark, tables_dir, out)
    assert uploads.read_ingested(spark, out, "registrations").count() == regs.count()


def test_kpi_per_upload(spark, tables_dir):
    k = {r["file_id"]: r for r in uploads.upload_kpi_report(spark, tables_dir).collect()}
    assert set(k) == {1, 8, 10}
    assert k[1]["rows_before"] == 3 and k[1]["nat_before"] == 1
    assert k[1]["imputed_value"] == "2024-01-06 00:00:00"
    assert k[1]["total_revenue"] == pytest.approx(30.5)
    assert k[8]["total_revenue"] == pytest.approx(9.5) and k[8]["nat_before"] == 1


def test_union_by_header(spark, tables_dir):
    u = uploads.upload_union_by_header(spark, tables_dir)
    assert {"ID", "Registration_Date", "Nombre", "order_id", "x"} <= set(u.columns)
    assert u.filter(F.col("file_id") == 1).select("Category").orderBy("row").first()[0] == "Audio"


def test_ingest_ignores_a_batch_stopped_before_its_summary(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="ingest-stop-")
    ups = uploads.uploads_table(spark, tables_dir)
    uploads.ingest_folder(spark, ups.filter("file_id = 1"), out)
    # A run that stopped after writing its rows but before its summary left this folder.
    stale = uploads.read_ingested(spark, out, "registrations").withColumn("row", F.col("row") + 100)
    stale.drop("batch").write.parquet(os.path.join(out, "registrations", "batch=stopped"))
    uploads.ingest_folder(spark, ups, out)
    regs = uploads.read_ingested(spark, out, "registrations")
    assert regs.filter("file_id = 1").count() == 3
    assert regs.filter("row > 100").count() == 0
