"""Reading the first sheet of ``.xlsx`` workbooks held as bytes in a table.

A workbook is a zip of XML parts; the decoder needs only the standard library
(``zipfile`` and ``xml.etree``). Each workbook is decoded inside one task by a
grouped ``applyInPandas`` keyed by file id, so parallelism is per file and a
task holds one workbook at a time.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

# Built-in number formats that show dates or times; other formats are judged by their letters.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')  # parts of a format that aren't placeholders

WORKBOOK_SCHEMA = "file_id long, row_no int, fields array<string>, error string"


def column_index(letters: str) -> int:
    """1 for A, 26 for Z, 27 for AA."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id") if sheet is not None else None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target", "")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles whose number format shows a date or a time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for f in root.iter(f"{_MAIN}numFmt"):
        code = _LITERAL.sub("", f.get("formatCode", "").split(";")[0]).lower()
        if "general" not in code and re.search("[ymdhs]", code):
            dates.add(int(f.get("numFmtId", -1)))
    styles = root.findall(f"{_MAIN}cellXfs/{_MAIN}xf")
    return {i for i, xf in enumerate(styles) if int(xf.get("numFmtId", 0)) in dates}


def _first_day(z: zipfile.ZipFile) -> dt.datetime:
    """The date of day number 0: workbooks count from 1900 (with a 29 February) or from 1904."""
    props = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    from_1904 = props is not None and props.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)


def date_cell_text(number: str, first_day: dt.datetime) -> str:
    """A day number as date and time to the nearest second; the number itself if it is no date."""
    try:
        seconds = round(float(number) * 86400)
        if first_day.year == 1899 and seconds < 60 * 86400:
            seconds += 86400  # before the 29 February 1900 that never was
        return (first_day + dt.timedelta(seconds=seconds)).isoformat(" ")
    except (ValueError, OverflowError):
        return number


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return "".join(t.text or "" for t in node.iter(f"{_MAIN}t")) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        i = int(v.text)
        return shared[i] if 0 <= i < len(shared) else None
    return v.text


def sheet_rows(content: bytes, typed: bool = False) -> Iterator[tuple[int, dict[int, str]]]:
    """``(row number, {column index: text})`` for every row of the first sheet with a cell.

    ``typed`` gives numbers in a date format as dates and boolean cells as true or false.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
        dates, first_day = (_date_styles(z), _first_day(z)) if typed else (set(), None)
    data = sheet.find(f"{_MAIN}sheetData")
    if data is None:
        return
    next_row = 1
    for row in data.iter(f"{_MAIN}row"):
        r = int(row.get("r", next_row))
        next_row = r + 1
        cells: dict[int, str] = {}
        next_col, filled = 1, False
        for c in row.iter(f"{_MAIN}c"):
            m = _REF.match(c.get("r", ""))
            col = column_index(m.group(1)) if m else next_col
            next_col = col + 1
            filled = True
            text = _cell_text(c, shared)
            if text is not None and typed:
                kind = c.get("t", "n")
                if kind == "b":
                    text = "true" if text == "1" else "false"
                elif kind == "d":
                    text = text.replace("T", " ").removesuffix("Z")
                elif kind == "n" and int(c.get("s", 0)) in dates:
                    text = date_cell_text(text, first_day)
            if text is not None:
                cells[col] = text
        if filled:
            yield r, cells


def _decode_group(pdf: pd.DataFrame, typed: bool) -> pd.DataFrame:
    out = []
    for file_id, content in zip(pdf["file_id"], pdf["content"]):
        try:
            rows = list(sheet_rows(bytes(content), typed))
        except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, RuntimeError,
                NotImplementedError, EOFError, TypeError) as e:  # damaged, encrypted or missing content
            out.append((file_id, None, None, f"{type(e).__name__}: {e}"))
            continue
        if not rows or rows[0][0] != 1:  # row 1 holds the header
            continue
        header_no, header = rows[0]
        width = max(header) if header else 0
        out.append((file_id, header_no, [header.get(i) for i in range(1, width + 1)], None))
        for r, cells in rows[1:]:
            out.append((file_id, r, [cells.get(i) for i in range(1, width + 1)], None))
    pdf = pd.DataFrame(out, columns=["file_id", "row_no", "fields", "error"])
    return pdf.astype({"row_no": "Int32"})


def workbook_records(uploads: DataFrame, typed: bool = False) -> DataFrame:
    """Rows of the first sheet of every workbook upload: ``file_id``, ``row_no``,
    ``fields`` (one text per header column; the header row itself included).

    A workbook that cannot be opened gives one row with only ``file_id`` and ``error``.
    Numbers are given as written, unless ``typed`` (see :func:`sheet_rows`).
    """
    books = uploads.select("file_id", "content")
    return books.groupBy("file_id").applyInPandas(lambda pdf: _decode_group(pdf, typed), WORKBOOK_SCHEMA)
