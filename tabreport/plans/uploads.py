"""Upload jobs over a folder of uploaded files (the ``upload_files`` table).

Each upload is handled on its own: its encoding and delimiter are detected,
its records read with that dialect, over-long records quarantined, its header
normalized and its kind (sales, subscribers, registrations) recognized.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabreport.functions.numbers import parse_amount
from tabreport.operators.coerce import add_parsed_dates
from tabreport.operators.repair import with_median_date
from tabreport.session import output_dir
from tabreport.sources.tables import read_table
from tabreport.sources.uploads import (
    UploadFolder,
    encoding,
    marked_utf16,
    normalized_headers,
    text_uploads,
)

# Role name lists, tried in order; the first name present in the header wins.
ROLE_NAMES = {
    "date_col": ("order_date", "Fecha_Registro", "Registration_Date"),
    "category_col": ("category", "Categoria", "Category"),
    "region_col": ("region", "Region"),
    "revenue_col": ("revenue", "Ingreso_Mensual", "Monthly_Income"),
}
HEADER_KINDS = ("sales", "subscribers", "registrations", "unknown")
SUMMARY_COLUMNS = ("file_id", "file_name", "encoding", "delimiter", "header_kind", "rows_read",
                   "bad_lines")


def uploads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_files")


def folder(spark: SparkSession, tables_dir: str) -> UploadFolder:
    return UploadFolder(uploads_table(spark, tables_dir))


def upload_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_text_encoding(uploads_table(spark, tables_dir))


def with_text_encoding(uploads: DataFrame) -> DataFrame:
    """``file_id`` and detected ``encoding`` of every text upload (bytes only, no decoding)."""
    return text_uploads(uploads).select("file_id", encoding(F.col("content")).alias("encoding"))


def upload_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder(spark, tables_dir).delimiters


def upload_rows_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder(spark, tables_dir).rows_read()


def utf16_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the uploads that carry a UTF-16 mark, read as UTF-16, which is never detected."""
    marked = uploads_table(spark, tables_dir).where(marked_utf16(F.col("content")))
    return UploadFolder(marked, chosen_encoding="utf-16").rows_read()


def upload_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder(spark, tables_dir).bad_lines()


def upload_inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder(spark, tables_dir).inferred_types()


def workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder(spark, tables_dir).workbook_rows()


def upload_normalized_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_headers(folder(spark, tables_dir).headers())


def header_names(f: UploadFolder) -> DataFrame:
    """``file_id`` and the array of normalized header ``names`` in position order."""
    norm = normalized_headers(f.headers())
    return norm.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"])
        .alias("names"))


def _first_present(names: Column, candidates: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.when(F.array_contains(names, F.lit(c)), F.lit(c)) for c in candidates])


def column_roles(names: DataFrame) -> DataFrame:
    return names.select("file_id", *[_first_present(F.col("names"), c).alias(role)
                                     for role, c in ROLE_NAMES.items()])


def upload_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = folder(spark, tables_dir)
    ids = f.uploads.select("file_id")
    roles = column_roles(header_names(f))
    return ids.join(roles, "file_id", "left")


def header_kind(names: Column) -> Column:
    def has(n: str) -> Column:
        return F.coalesce(F.array_contains(names, F.lit(n)), F.lit(False))

    return (F.when(has("order_id") & has("order_date"), F.lit("sales"))
            .when(has("Nombre") & has("Edad"), F.lit("subscribers"))
            .when(has("Registration_Date") | has("Estado"), F.lit("registrations"))
            .otherwise(F.lit("unknown")))


def body_rows(f: UploadFolder) -> DataFrame:
    """Every data row of every upload: ``file_id``, ``row`` number and text ``fields``."""
    text_rows = f.rows_read().select("file_id", F.col("record_no").alias("row"), "fields")
    wb_rows = f.workbook_rows().select("file_id", F.col("row_no").cast("long").alias("row"),
                                       "fields")
    return text_rows.unionByName(wb_rows)


def ingest_summary(f: UploadFolder) -> DataFrame:
    """One row per upload: encoding, delimiter, header kind, rows read and bad lines."""
    ups = f.uploads.select("file_id", "file_name")
    names = header_names(f)
    rows = body_rows(f).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    bad = f.bad_lines().groupBy("file_id").agg(F.count(F.lit(1)).alias("bad_lines"))
    out = (ups.join(f.dialects(), "file_id", "left").join(names, "file_id", "left")
           .join(rows, "file_id", "left").join(bad, "file_id", "left"))
    return out.select(
        "file_id", "file_name", "encoding", "delimiter",
        header_kind(F.col("names")).alias("header_kind"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long").alias("bad_lines"))


def output_names(columns: list[str]) -> list[str]:
    """Column names for a table: Spark compares names ignoring case, so a name equal
    to an earlier one ignoring case gets a ``__2``, ``__3``... suffix."""
    seen: dict[str, int] = {"file_id": 1, "row": 1}
    out = []
    for c in columns:
        key = c.lower()
        seen[key] = seen.get(key, 0) + 1
        out.append(c if seen[key] == 1 else f"{c}__{seen[key]}")
    return out


def aligned_rows(rows: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with one text column per header name: the field under that name, by the
    first position the name takes in the file's header; null when absent."""
    j = rows.join(names, "file_id")
    cols = []
    for c, out in zip(columns, output_names(columns)):
        pos = F.array_position(F.col("names"), F.lit(c)).cast("int")
        cols.append(F.when(pos > 0, F.element_at(F.col("fields"), pos)).alias(out))
    return j.select("file_id", "row", *cols)


def _ordered_names(names: DataFrame) -> list[str]:
    """Distinct header names in order of first appearance. They shape the output schema,
    so this bounded list (the header vocabulary) is collected."""
    flat = names.select("file_id", F.posexplode("names").alias("pos", "name")).filter(
        F.col("name").isNotNull())
    first = flat.groupBy("name").agg(F.min(F.struct("file_id", "pos")).alias("first"))
    return [r["name"] for r in first.orderBy("first").collect()]


def union_by_header(f: UploadFolder) -> DataFrame:
    """All uploads' rows in one table, columns aligned by normalized header name."""
    names = header_names(f)
    return aligned_rows(body_rows(f), names, _ordered_names(names))


def upload_union_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_by_header(folder(spark, tables_dir))


def _committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.option("mergeSchema", True).parquet(f"{out_dir}/summary")
    except AnalysisException:
        return None


def ingest_folder(spark: SparkSession, uploads: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the uploads not yet recorded in ``out_dir`` and return the full summary.

    Each run is a batch named after its pending file ids. The kind tables and the
    quarantine are written first and the summary last, so the summary commits the
    batch: a stopped run is redone under the same name (its folders are replaced),
    and readers keep only rows of committed ``(file_id, batch)`` pairs.
    """
    done = _committed(spark, out_dir)
    pending = uploads.join(done.select("file_id"), "file_id", "left_anti") if done is not None \
        else uploads
    stats = pending.agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("lo"),
                        F.max("file_id").alias("hi"),
                        F.sum(F.pmod(F.xxhash64("file_id"), F.lit(1_000_000_007))).alias("h")).first()
    if stats["n"] == 0:
        seen = done if done is not None else ingest_summary(UploadFolder(pending))
        return seen.select(*SUMMARY_COLUMNS)
    batch = f"{stats['lo']}-{stats['hi']}-{stats['n']}-{stats['h'] & 0xFFFFFFFF:08x}"
    f = UploadFolder(pending).stage(f"{out_dir}/_staging/batch={batch}")
    summary = ingest_summary(f)
    names = header_names(f)
    kinds = names.select("file_id", header_kind(F.col("names")).alias("kind"))
    rows = body_rows(f).join(kinds, "file_id")
    for kind in HEADER_KINDS:
        kind_names = names.join(kinds.filter(F.col("kind") == kind), "file_id").select(
            "file_id", "names")
        cols = _ordered_names(kind_names)
        table = aligned_rows(rows.filter(F.col("kind") == kind).drop("kind"), kind_names, cols)
        table.write.mode("overwrite").parquet(f"{out_dir}/{kind}/batch={batch}")
    f.bad_lines().write.mode("overwrite").parquet(f"{out_dir}/bad_lines/batch={batch}")
    f.unreadable().write.mode("overwrite").parquet(f"{out_dir}/unreadable/batch={batch}")
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary/batch={batch}")
    return _committed(spark, out_dir).select(*SUMMARY_COLUMNS)


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A kind table (or ``bad_lines``, or ``unreadable`` files and their errors) restricted to committed batches."""
    data = spark.read.option("mergeSchema", True).parquet(f"{out_dir}/{table}")
    committed = spark.read.parquet(f"{out_dir}/summary").select("file_id", "batch")
    return data.join(committed, ["file_id", "batch"], "left_semi")


def upload_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_dir(spark, "upload_ingest", tables_dir)
    return ingest_folder(spark, uploads_table(spark, tables_dir), out_dir)


def kpi_per_file(rows: DataFrame, roles: DataFrame, names: DataFrame) -> DataFrame:
    """The KPI job (median policy) run per file on raw text rows: the bound date
    column parsed with the file's own day-first decision, strict amounts (decimal
    commas count as 0)."""
    j = rows.join(roles, "file_id").join(names, "file_id")
    def pos(role: str) -> Column:
        return F.array_position(F.col("names"), F.col(role)).cast("int")

    picked = j.select(
        "file_id",
        F.when(F.col("date_col").isNotNull(), F.element_at("fields", pos("date_col"))).alias("d"),
        F.when(F.col("revenue_col").isNotNull(), F.element_at("fields", pos("revenue_col")))
        .alias("amount_text"))
    typed = add_parsed_dates(picked, {"d": "date"}, by=["file_id"])
    amount = F.coalesce(parse_amount(F.col("amount_text"), decimal_comma=False), F.lit(0.0))
    per = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows_before"),
        F.count_if(F.col("date").isNull()).cast("long").alias("nat_before"),
        F.coalesce(F.sum(amount), F.lit(0.0)).cast("double").alias("total_revenue"))
    per = with_median_date(per, typed, "date", ["file_id"], "fill")
    return per.select(
        "file_id", "rows_before", "nat_before",
        F.coalesce(F.date_format("fill", "yyyy-MM-dd HH:mm:ss"), F.lit("")).alias("imputed_value"),
        F.col("rows_before").alias("orders"), "total_revenue",
        F.coalesce(F.try_divide(F.col("total_revenue"), F.col("rows_before")), F.lit(0.0))
        .cast("double").alias("avg_revenue"))


def upload_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI figures for every registration upload, text or workbook."""
    f = folder(spark, tables_dir)
    names = header_names(f)
    reg = names.filter(header_kind(F.col("names")) == "registrations")
    return kpi_per_file(body_rows(f), column_roles(reg), reg)
