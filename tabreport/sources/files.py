"""Reading delimited text and workbooks from folders of files, and writing CSV.

A folder may mix dialects and header layouts. :func:`read_folder` loads it with
Spark's ``binaryFile`` source, detects each file's encoding and delimiter with
the same Spark jobs as the upload table, reads its records and aligns every
file's columns by header name. For a folder known to share one dialect,
:func:`read_csv_text` is a plain Spark CSV scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.functions.text import null_if_token, strip_ws
from tabreport.sources.uploads import INTEGER_TEXT, NUMBER_TEXT, UploadFolder

# The CSV reader rejects "latin-1"; its Java name is ISO-8859-1.
ENCODING_NAMES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf8": "UTF-8"}


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                  encoding: str = "utf-8", multiline: bool = False) -> DataFrame:
    """Delimited text with a header, every column as text, null tokens as null.

    Doubled quotes inside quoted fields are read as one quote. UTF-16 files and
    quoted line breaks need ``multiline``, which reads each file in one task.
    """
    enc = ENCODING_NAMES.get(encoding.lower(), encoding)
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", enc)
          .option("quote", '"').option("escape", '"').option("multiLine", multiline)
          .option("inferSchema", False).csv(paths))
    return df.select(*[null_if_token(F.col(f"`{c}`")).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> dict[str, str]:
    """bigint, double, boolean or string for each text column, from one aggregate.

    Over a column's non-null trimmed values: all integers gives bigint, all plain
    numbers double, all true/false boolean; anything else (and an empty column)
    string. Dates are never inferred. The result shapes the schema, so this one
    row of flags is collected.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = strip_ws(F.col(f"`{c}`"))
        aggs += [F.bool_and(v.rlike(INTEGER_TEXT)).alias(f"i{i}"),
                 F.bool_and(v.rlike(NUMBER_TEXT)).alias(f"n{i}"),
                 F.bool_and(F.lower(v).isin("true", "false")).alias(f"b{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(df.columns):
        out[c] = ("bigint" if row[f"i{i}"] else "double" if row[f"n{i}"]
                  else "boolean" if row[f"b{i}"] else "string")
    return out


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols: list[Column] = []
    for c in df.columns:
        x = strip_ws(F.col(f"`{c}`"))
        t = types.get(c, "string")
        if t == "boolean":
            cols.append(F.when(F.lower(x) == "true", True).when(F.lower(x) == "false", False)
                        .alias(c))
        elif t in ("bigint", "double"):
            cols.append(x.try_cast(t).alias(c))
        else:
            cols.append(F.col(f"`{c}`").alias(c))
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                   encoding: str = "utf-8") -> DataFrame:
    """Delimited text with integer, float and boolean columns inferred; dates stay text."""
    text = read_csv_text(spark, paths, sep, encoding)
    return apply_types(text, infer_types(text))


def read_csv_lenient(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                     encoding: str = "utf-8") -> tuple[DataFrame, DataFrame]:
    """Delimited text where over-long lines are set aside instead of failing the read.

    Returns ``(rows, bad_lines)``: short lines are kept and padded with nulls,
    lines with more fields than the header go to ``bad_lines`` as ``line`` (the
    raw text) followed by the header's fields as read. Column pruning is switched
    off so the reader sees every field of a line.
    """
    enc = ENCODING_NAMES.get(encoding.lower(), encoding)
    header = read_csv_text(spark, paths, sep, encoding).columns
    schema = ", ".join(f"`{c}` string" for c in header) + ", _corrupt_record string"
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", enc)
          .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("columnPruning", False).schema(schema).csv(paths))
    n_fields = F.size(F.split(F.regexp_replace(F.col("_corrupt_record"), r'"[^"]*"', ""), "\\" + sep if sep in "|.^$" else sep))
    bad = F.col("_corrupt_record").isNotNull() & (n_fields > len(header))
    rows = df.filter(~bad).select(*[null_if_token(F.col(f"`{c}`")).alias(c) for c in header])
    # The reader refuses a query of the raw-record column alone, so the parsed
    # fields travel with it.
    bad_lines = df.filter(bad).select(F.col("_corrupt_record").alias("line"),
                                      *[F.col(f"`{c}`") for c in header])
    return rows, bad_lines


def binary_folder(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Files of a folder as an upload table: ``file_id`` (a hash of the path),
    ``file_name``, ``uploaded_at``, ``size_bytes`` and ``content``."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.xxhash64("path").alias("file_id"), F.col("path").alias("file_name"),
                        F.col("modificationTime").alias("uploaded_at"),
                        F.col("length").alias("size_bytes"), "content")


def read_folder(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All delimited-text and ``.xlsx`` files of a folder as one table, every file
    read with its own detected dialect and aligned by normalized header name."""
    from tabreport.plans.uploads import union_by_header

    return union_by_header(UploadFolder(binary_folder(spark, paths)))


def read_workbooks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The first sheet of every ``.xlsx`` file in a folder, aligned by header name."""
    from tabreport.plans.uploads import union_by_header
    from tabreport.sources.uploads import workbook_uploads

    return union_by_header(UploadFolder(workbook_uploads(binary_folder(spark, paths))))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """UTF-8 delimited text with a header in every file; quotes doubled inside
    quoted fields, nulls as empty fields, white space kept; replaces ``path``."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
