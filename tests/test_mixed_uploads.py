"""Jobs over users' and partners' uploads; all files are made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from tabreport.plans import mixed_uploads
from tabreport.sources.uploads import detect_delimiters
from tabreport.sources.workbooks import date_cell_text

SCHEMA = "file_id long, file_name string, uploaded_at timestamp, size_bytes long, content binary"
DAY_FIRST_SALES = "order_id;order_date;unit_price;quantity;category\nA;13/01/2024;2,5;2;X\nB;bad;1;1;X\n".encode()
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook() -> bytes:
    """Subscribers with a date-formatted number, a boolean cell and a blank row."""
    names = "".join(f'<c t="inlineStr"><is><t>{x}</t></is></c>' for x in ("Nombre", "Edad", "Fecha_Registro", "Suscripcion_Activa"))
    row = '<c t="inlineStr"><is><t>Ana</t></is></c><c><v>30</v></c><c s="1"><v>45292.5</v></c><c t="b"><v>1</v></c>'
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1">{names}</row><row r="2"/><row r="3">{row}</row></sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("uploads")
    own = [(1, "a.csv", DAY_FIRST_SALES), (2, "again.csv", DAY_FIRST_SALES), (3, "c.csv", b"ID,Nombre\n1,x\n"), (4, "empty.csv", b"")]
    partners = [(1, "s.xlsx", workbook()), (2, "p.csv", b"order_id,Fecha_Registro,revenue,region\nC,2024-02-01,7,N\nD,,3,N\n"), (3, "broken.xlsx", b"no zip")]
    for name, files in (("upload_files", own), ("partner_files", partners)):
        rows = [(i, file, None, len(content), content) for i, file, content in files]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_sales_job_uses_the_columns_that_a_file_has(spark, tables_dir, tmp_path):
    rows = {tuple(r) for r in mixed_uploads.upload_sales_report(spark, tables_dir, str(tmp_path)).collect()}
    nothing = ("no date column", *[None] * 7)
    assert rows == {
        ("upload_files", 1, "OK", 2, 1, 2, 6.0, 3.0, 1, None), ("upload_files", 2, "OK", 2, 1, 2, 6.0, 3.0, 1, None),
        ("upload_files", 3, *nothing), ("upload_files", 4, *nothing),
        ("partner_files", 2, "OK", 2, 1, 0, 10.0, 5.0, None, 1)}
    assert spark.read.parquet(f"{tmp_path}/overall").count() == 2
    # Many uploads don't make many folders.
    assert not [x for x in (tmp_path / "clean_data").iterdir() if x.is_dir()]


def test_one_job_over_all_sales_files_counts_a_repeated_upload_once(spark, tables_dir, tmp_path):
    rows = {tuple(r) for r in mixed_uploads.folder_sales_report(spark, tables_dir, str(tmp_path)).collect()}
    assert rows == {("X", 1, 1, 5.0, 5.0), (None, 1, 1, 7.0, 7.0)}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/repeated_uploads").collect()] == [("upload_files", 2, "upload_files", 1)]
    assert spark.read.parquet(f"{tmp_path}/invalid_dates").count() == 2


def test_workbook_dates_and_flags_are_read_as_such(spark, tables_dir, tmp_path):
    (row,) = mixed_uploads.subscriber_ingest_typed(spark, tables_dir, str(tmp_path)).collect()
    assert tuple(row) == ("partner_files", 1, 3, None, "Ana", 30, None, dt.datetime(2024, 1, 1, 12), True, None, None)
    assert spark.read.parquet(f"{tmp_path}/unreadable").first()["file_id"] == 3


def test_day_numbers():
    assert date_cell_text("1", dt.datetime(1899, 12, 30)) == "1900-01-01 00:00:00"
    assert date_cell_text("61", dt.datetime(1899, 12, 30)) == "1900-03-01 00:00:00"
    assert date_cell_text("0", dt.datetime(1904, 1, 1)) == "1904-01-01 00:00:00"
    assert date_cell_text("1e99", dt.datetime(1904, 1, 1)) == "1e99"


@pytest.mark.parametrize("text, delimiter", [
    ("a;b\n1,5;2,5\n1,5;2\n3,4\n5,6\n", ";"), ('"a,b"\n1,2\n', ","), ('"a;b"\n1;2\n', ","), ("\n\na\tb\n1;2;3\n", "\t"), ("", ",")])
def test_only_delimiters_in_the_header_count(spark, text, delimiter):
    assert detect_delimiters(spark.createDataFrame([(1, text)], "file_id long, text string")).first()["delimiter"] == delimiter
