"""Uploaded files held as bytes in a table: dialect detection and record reading.

Detection is plain Spark: the encoding is a UTF-8 validity test on the bytes,
the delimiter is chosen from per-line counts of each candidate (lines exploded,
quoted text removed). Splitting a file into records needs the quoted-field
rules, so one small helper tokenizes each file with Python's ``csv`` module in
a grouped ``applyInPandas`` keyed by file id (one file per call). Everything
after that (headers, padding, bad lines, type inference) is DataFrame work.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreport.functions.text import NULL_TOKENS, strip_ws
from tabreport.sources.workbooks import workbook_records

# Candidate delimiters in order of preference for ties: comma, semicolon, tab, pipe.
DELIMITERS = (",", ";", "\t", "|")
WORKBOOK_SUFFIX = ".xlsx"
RECORD_SCHEMA = "file_id long, record_no long, fields array<string>, n_fields int"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A double-quoted span; a doubled quote inside makes two spans that touch.
_QUOTED = r'"[^"]*"'


def is_workbook(name: Column) -> Column:
    return F.lower(name).endswith(WORKBOOK_SUFFIX)


def text_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(~is_workbook(F.col("file_name")))


def workbook_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(is_workbook(F.col("file_name")))


def encoding(content: Column) -> Column:
    """``utf-8`` when every byte sequence is valid UTF-8 (a BOM is valid), else ``latin-1``."""
    return F.when(F.is_valid_utf8(content.cast("string")), F.lit("utf-8")).otherwise(
        F.lit("latin-1"))


def decoded_text(content: Column, enc: Column) -> Column:
    """The bytes decoded with the detected encoding, a leading U+FEFF removed."""
    text = F.when(enc == "utf-8", F.decode(content, "UTF-8")).otherwise(
        F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def marked_utf16(content: Column) -> Column:
    """Whether the bytes start with the byte order mark of UTF-16."""
    return F.hex(F.substring(content, 1, 2)).isin("FFFE", "FEFF")


def text_in(content: Column, codec: str) -> Column:
    """The bytes decoded as a named encoding; what is not valid in it becomes U+FFFD.

    Spark's own ``decode`` fails the whole query for one damaged file.
    """
    @F.pandas_udf("string")
    def decoded(contents: pd.Series) -> pd.Series:
        return contents.map(lambda x: None if x is None else bytes(x).decode(codec, "replace"))

    return decoded(content)


def with_text(uploads: DataFrame, chosen: str | None = None) -> DataFrame:
    """Text uploads with ``encoding`` and decoded ``text``.

    ``chosen`` names the encoding of all of them in place of the detected one. Half a UTF-16
    unit at the end of a file is left out.
    """
    if chosen:
        whole = F.col("content")
        if chosen.lower().startswith("utf-16"):
            whole = F.substring(whole, F.lit(1), F.length(whole) - F.length(whole) % 2)
        text = F.regexp_replace(text_in(whole, chosen), r"^\x{FEFF}", "")
        return text_uploads(uploads).withColumns({"encoding": F.lit(chosen.lower()), "text": text})
    t = text_uploads(uploads).withColumn("encoding", encoding(F.col("content")))
    return t.withColumn("text", decoded_text(F.col("content"), F.col("encoding")))


def detect_delimiters(texts: DataFrame) -> DataFrame:
    """``file_id`` and ``delimiter`` for every text upload.

    Candidates are the delimiters found in the header, the first line that isn't blank, so
    decimal commas further down don't turn a semicolon file into a comma file. Per candidate:
    its count on each line (quoted text aside), its mode (most common non-zero count, ties to
    the smaller), and its score (lines with exactly that count). The best score wins; ties go
    to the larger total, then to the earlier candidate. Without a candidate, comma.
    """
    # A quote stays in place of quoted text, so that a line of nothing else isn't blank.
    unquoted = F.split(F.regexp_replace(F.col("text"), _QUOTED, '"'), "\n")
    lines = F.filter(F.transform(unquoted, lambda x: F.regexp_replace(x, "\r$", "")),
                     lambda x: F.length(x) > 0)
    split = texts.select("file_id", lines.alias("lines"))
    known = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(d).alias("d"))
                      for i, d in enumerate(DELIMITERS)])
    header = F.try_element_at("lines", F.lit(1))
    found = split.select("file_id", "lines",
                         F.filter(known, lambda c: F.contains(header, c["d"])).alias("found"))
    per_line = found.select("file_id", "found", F.explode("lines").alias("line")).select(
        "file_id", "line", F.explode("found").alias("c")).select(
        "file_id", F.col("c.idx").alias("idx"), F.col("c.d").alias("delimiter"),
        (F.length("line") - F.length(F.replace(F.col("line"), F.col("c.d"), F.lit(""))))
        .alias("cnt"))
    by_count = per_line.where("cnt > 0").groupBy("file_id", "idx", "delimiter", "cnt").agg(
        F.count(F.lit(1)).alias("n"))
    per_cand = by_count.groupBy("file_id", "idx", "delimiter").agg(
        F.max("n").alias("score"), F.sum(F.col("cnt") * F.col("n")).alias("total"))
    best = per_cand.groupBy("file_id").agg(
        F.max_by("delimiter", F.struct("score", "total", -F.col("idx"))).alias("delimiter"))
    return texts.select("file_id").join(best, "file_id", "left").select(
        "file_id", F.coalesce(F.col("delimiter"), F.lit(",")).alias("delimiter"))


def _tokenize_group(pdf: pd.DataFrame) -> pd.DataFrame:
    csv.field_size_limit(sys.maxsize)  # fields may be as long as their file
    out = []
    for file_id, text, delim in zip(pdf["file_id"], pdf["text"], pdf["delimiter"]):
        reader = csv.reader(io.StringIO(text or "", newline=""), delimiter=delim, quotechar='"',
                            doublequote=True, strict=False)
        n = 0
        for record in reader:
            if not record:
                continue
            out.append((file_id, n, record, len(record)))
            n += 1
    return pd.DataFrame(out, columns=["file_id", "record_no", "fields", "n_fields"])


def text_records(texts_with_delimiter: DataFrame) -> DataFrame:
    """All records of each text upload, header included as ``record_no`` 0.

    One file per ``applyInPandas`` call, so a task holds one upload at a time.
    """
    src = texts_with_delimiter.select("file_id", "text", "delimiter")
    return src.groupBy("file_id").applyInPandas(_tokenize_group, RECORD_SCHEMA)


def null_tokens_array(fields: Column) -> Column:
    return F.transform(fields, lambda x: F.when(~x.isin(*NULL_TOKENS), x))


class UploadFolder:
    """Views over one read of an upload table, shared by the upload jobs.

    The decoded pieces (dialects, text records, workbook rows) are computed
    lazily; :meth:`stage` writes them once so that a job with many outputs reads
    them back instead of decoding every upload again for each output. ``typed_cells``
    is passed on to :func:`workbook_records`.
    """

    def __init__(self, uploads: DataFrame, dialects: DataFrame | None = None,
                 records: DataFrame | None = None, workbook: DataFrame | None = None,
                 chosen_encoding: str | None = None, typed_cells: bool = False):
        self.uploads = uploads
        self._typed_cells = typed_cells
        self._chosen_encoding = chosen_encoding
        self._texts: DataFrame | None = None
        self._delimiters: DataFrame | None = None
        self._dialects = dialects
        self._records = records
        self._workbook = workbook

    @property
    def texts(self) -> DataFrame:
        if self._texts is None:
            self._texts = with_text(self.uploads, self._chosen_encoding)
        return self._texts

    @property
    def delimiters(self) -> DataFrame:
        if self._delimiters is None:
            self._delimiters = detect_delimiters(self.texts)
        return self._delimiters

    def dialects(self) -> DataFrame:
        """``file_id``, ``encoding`` and ``delimiter`` per text upload."""
        if self._dialects is None:
            self._dialects = self.texts.select("file_id", "encoding").join(
                self.delimiters, "file_id")
        return self._dialects

    def records(self) -> DataFrame:
        if self._records is None:
            texts = self.texts.select("file_id", "text").join(self.delimiters, "file_id")
            self._records = text_records(texts)
        return self._records

    def _decoded_workbooks(self) -> DataFrame:
        if self._workbook is None:
            self._workbook = workbook_records(workbook_uploads(self.uploads), self._typed_cells)
        return self._workbook

    def workbook(self) -> DataFrame:
        return self._decoded_workbooks().where("error is null").drop("error")

    def unreadable(self) -> DataFrame:
        """``file_id`` and ``error`` of the workbooks that cannot be opened."""
        return self._decoded_workbooks().where("error is not null").select("file_id", "error")

    def stage(self, path: str) -> "UploadFolder":
        """Write the decoded pieces under ``path`` and return a folder that reads them."""
        spark = self.uploads.sparkSession
        parts = {
            "uploads": self.uploads.select("file_id", "file_name"),
            "dialects": self.dialects(),
            "records": self.records(),
            "workbook": self._decoded_workbooks(),
        }
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{path}/{name}")
        back = {name: spark.read.parquet(f"{path}/{name}") for name in parts}
        return UploadFolder(back["uploads"], back["dialects"], back["records"], back["workbook"])

    def headers(self) -> DataFrame:
        """``file_id`` and raw header ``names`` of every upload (text and workbook)."""
        text_h = self.records().filter(F.col("record_no") == 0).select(
            "file_id", F.col("fields").alias("names"))
        wb = self.workbook()
        first = wb.groupBy("file_id").agg(F.min("row_no").alias("row_no"))
        wb_h = wb.join(first, ["file_id", "row_no"]).select("file_id", F.col("fields").alias("names"))
        return text_h.unionByName(wb_h)

    def rows_read(self) -> DataFrame:
        """Records after the header with at most the header's fields, padded with nulls."""
        recs = self.records()
        header = recs.filter(F.col("record_no") == 0).select(
            "file_id", F.col("n_fields").alias("header_count"))
        body = recs.filter(F.col("record_no") > 0).join(header, "file_id")
        ok = body.filter(F.col("n_fields") <= F.col("header_count"))
        pad = F.array_repeat(F.lit(None).cast("string"), F.col("header_count") - F.col("n_fields"))
        return ok.select("file_id", "record_no",
                         null_tokens_array(F.concat(F.col("fields"), pad)).alias("fields"))

    def bad_lines(self) -> DataFrame:
        """Records after the header with more fields than the header."""
        recs = self.records()
        header = recs.filter(F.col("record_no") == 0).select(
            "file_id", F.col("n_fields").alias("header_count"))
        body = recs.filter(F.col("record_no") > 0).join(header, "file_id")
        return body.filter(F.col("n_fields") > F.col("header_count")).select(
            "file_id", "record_no", F.col("n_fields").cast("int").alias("field_count"),
            F.col("header_count").cast("int"))

    def workbook_rows(self) -> DataFrame:
        """Workbook rows after the header row."""
        wb = self.workbook()
        first = wb.groupBy("file_id").agg(F.min("row_no").alias("header_row"))
        return wb.join(first, "file_id").filter(F.col("row_no") > F.col("header_row")).select(
            "file_id", F.col("row_no").cast("int"), "fields")

    def inferred_types(self) -> DataFrame:
        """bigint, double, boolean or string per text upload column."""
        cells = self.rows_read().select("file_id", F.posexplode("fields").alias("i", "v"))
        v = strip_ws(F.col("v"))
        per = cells.filter(F.col("v").isNotNull()).groupBy("file_id", "i").agg(
            F.bool_and(v.rlike(INTEGER_TEXT)).alias("all_int"),
            F.bool_and(v.rlike(NUMBER_TEXT)).alias("all_num"),
            F.bool_and(F.lower(v).isin("true", "false")).alias("all_bool"))
        header = self.records().filter(F.col("record_no") == 0).select(
            "file_id", F.posexplode("fields").alias("i", "name"))
        out = header.join(per, ["file_id", "i"], "left")
        t = (F.when(F.col("all_int"), F.lit("bigint")).when(F.col("all_num"), F.lit("double"))
             .when(F.col("all_bool"), F.lit("boolean")).otherwise(F.lit("string")))
        return out.select("file_id", (F.col("i") + 1).cast("int").alias("pos"), "name",
                          t.alias("type"))


def normalize_name(raw: Column) -> Column:
    """Trim, spaces to underscores, then tabs, CR and LF to spaces; case and accents kept."""
    name = F.regexp_replace(strip_ws(raw), " ", "_")
    return F.regexp_replace(name, "[\t\r\n]", " ")


def normalized_headers(headers: DataFrame) -> DataFrame:
    """One row per upload and header position: raw name, normalized name, collision."""
    cells = headers.select("file_id", F.posexplode("names").alias("i", "raw"))
    named = cells.withColumn("name", normalize_name(F.col("raw"))).withColumn(
        "folded", F.lower(F.col("name")))
    same = named.groupBy("file_id", "folded").agg(F.count(F.lit(1)).alias("same"))
    out = named.join(same, ["file_id", "folded"], "left")
    return out.select("file_id", (F.col("i") + 1).cast("int").alias("pos"), "raw", "name",
                      (F.coalesce(F.col("same"), F.lit(1)) > 1).alias("collision"))
