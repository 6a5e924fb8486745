"""Sales and subscriber jobs over all uploaded files: users' own and those of partner companies.

Both tables hold the same kinds of files, but number them on their own, so ``source`` (the table's
name) and ``file_id`` together name a file. Partners leave columns out and name some in Spanish;
each file is read with the columns it has. Uploads are decoded once per job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.functions.numbers import parse_amount
from tabreport.operators.coerce import SUBSCRIBER_COLUMNS, add_parsed_dates, type_subscribers
from tabreport.operators.summaries import product_totals, revenue_by, revenue_overall, top_products
from tabreport.plans.report_writer import write_tables
from tabreport.plans.reports import top_products_per
from tabreport.plans.uploads import aligned_rows, body_rows, column_roles, header_kind, header_names
from tabreport.session import output_dir, work_dir
from tabreport.sources.tables import read_table
from tabreport.sources.uploads import UploadFolder, text_uploads

SOURCES = ("upload_files", "partner_files")
FILE = ["source", "file_id"]
# Columns of sales files that are found by their own name, besides those found by role.
SALES_TEXTS = ("order_id", "customer_id", "product_id", "product_name", "status")
SALES_AMOUNTS = ("unit_price", "quantity", "discount")


def decoded_folders(spark: SparkSession, tables_dir: str, job: str, typed_cells: bool = False,
                    only: Callable[[DataFrame], DataFrame] = lambda uploads: uploads) -> dict[str, UploadFolder]:
    """The uploads of each table that ``only`` lets through, decoded once into the shared folder."""
    path = work_dir(spark, job)
    return {source: UploadFolder(only(read_table(spark, tables_dir, source)), typed_cells=typed_cells).stage(f"{path}/{source}")
            for source in SOURCES}


def from_all(folders: dict[str, UploadFolder], rows: Callable[[UploadFolder], DataFrame]) -> DataFrame:
    """``rows`` of every table's uploads, with their ``source``."""
    return reduce(DataFrame.unionByName, [rows(f).select(F.lit(s).alias("source"), "*") for s, f in folders.items()])


def subscriber_rows(f: UploadFolder) -> DataFrame:
    """Text rows of the subscriber files; a column that a file lacks is null."""
    names = header_names(f).where(header_kind(F.col("names")) == "subscribers")
    return aligned_rows(body_rows(f), names, list(SUBSCRIBER_COLUMNS)).withColumnRenamed("row", "record_no")


def subscriber_ingest_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of all uploaded subscriber files, with dates read day-first or month-first file by file.

    Written beside them: ``bad_lines``, records with more fields than their header, and
    ``unreadable``, workbooks that can't be opened and why.
    """
    out_dir = out_dir or output_dir(spark, "subscriber_ingest_typed", tables_dir)
    folders = decoded_folders(spark, tables_dir, "subscriber-uploads", typed_cells=True)
    tables = [("subscribers", type_subscribers(from_all(folders, subscriber_rows), by=FILE)),
              ("bad_lines", from_all(folders, UploadFolder.bad_lines)),
              ("unreadable", from_all(folders, UploadFolder.unreadable))]
    return write_tables(out_dir, tables)["subscribers"]


def sales_headers(f: UploadFolder) -> DataFrame:
    """Every file with its header ``names``, the names that play a role, and ``priced``: whether
    line revenue can be computed."""
    names = header_names(f)
    headers = f.uploads.select("file_id").join(names.join(column_roles(names), "file_id"), "file_id", "left")
    return headers.withColumn("priced", F.coalesce(_has("unit_price") & _has("quantity"), F.lit(False)))


def _has(name: str) -> Column:
    return F.array_contains("names", F.lit(name))


def _field(name: Column) -> Column:
    """The text under the first header column of that name."""
    place = F.array_position("names", name).cast("int")
    return F.when(place > 0, F.element_at("fields", place))


def sales_rows(f: UploadFolder) -> DataFrame:
    """Text rows of the files that have a date column, under the names of the sales job."""
    files = sales_headers(f).where("date_col is not null")
    roles = {"order_date": "date_col", "category": "category_col", "region": "region_col", "revenue": "revenue_col"}
    return f.rows_read().join(files, "file_id").select(
        "file_id", "record_no", "priced", _has("discount").alias("discounted"),
        *[_field(F.col(role)).alias(name) for name, role in roles.items()],
        *[_field(F.lit(name)).alias(name) for name in (*SALES_TEXTS, *SALES_AMOUNTS)])


def typed_sales(rows: DataFrame) -> DataFrame:
    """Sales lines with parsed dates (read file by file) and amounts, and null revenue computed
    where the file has prices and quantities; ``recalculated`` marks those lines.

    ``order_date_text`` keeps the date as it was written.
    """
    dated = add_parsed_dates(rows.withColumnRenamed("order_date", "order_date_text"), {"order_date_text": "order_date"}, by=FILE)
    typed = dated.withColumns({c: parse_amount(F.col(c), decimal_comma=True) for c in (*SALES_AMOUNTS, "revenue")})
    discount = F.when(F.col("discounted"), F.col("discount")).otherwise(0.0)
    computed = F.when(F.col("priced"), F.col("unit_price") * F.col("quantity") * (1 - discount))
    return typed.withColumns({
        "revenue": F.coalesce("revenue", computed),
        "recalculated": F.col("priced") & F.col("revenue").isNull()}).drop("priced", "discounted")


def upload_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales job on every uploaded text file, as far as its columns allow.

    Every table that is written holds the rows of all files, those of a file side by side. Files
    without a category, region or product column have no summary by it; ``overall`` is for
    those without regions. Returns one row per file; files without a date column are only named.
    """
    out_dir = out_dir or output_dir(spark, "upload_sales_report", tables_dir)
    folders = decoded_folders(spark, tables_dir, "sales-uploads", only=text_uploads)
    first = write_tables(out_dir, [("clean_data", typed_sales(from_all(folders, sales_rows)))], FILE)
    lines = first["clean_data"]
    headers = from_all(folders, sales_headers)

    def having(condition: str | Column) -> DataFrame:
        return lines.join(headers.where(condition).select(*FILE), FILE, "leftsemi")

    written = write_tables(out_dir, [
        ("invalid_dates", lines.where("order_date is null")),
        ("by_category", revenue_by(having("category_col is not null"), [*FILE, "category"])),
        ("by_region", revenue_by(having("region_col is not null"), [*FILE, "region"])),
        ("overall", revenue_by(having("region_col is null"), FILE)),
        ("top_products", top_products_per(having(_has("product_id") & _has("product_name")), FILE)),
    ], FILE)
    totals = lines.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("order_date").isNull()).alias("nulls"),
        F.count_if("recalculated").alias("recalculated"), F.sum("revenue").alias("total"), F.avg("revenue").alias("mean"))
    for groups, name in (("by_category", "categories"), ("by_region", "regions")):
        totals = totals.join(written[groups].groupBy(*FILE).agg(F.count(F.lit(1)).alias(name)), FILE, "left")
    dated, valued = F.col("date_col").isNotNull(), F.col("revenue_col").isNotNull() | F.col("priced")

    def or_zero(name: str, condition: Column = F.lit(True)) -> Column:
        return F.when(dated & condition, F.coalesce(name, F.lit(0)))

    metrics = headers.join(totals, FILE, "left").select(
        *FILE, F.when(dated, "OK").otherwise("no date column").alias("status"),
        or_zero("rows").alias("rows_final"), or_zero("nulls").alias("nat_before"), or_zero("recalculated").alias("revenue_recalc"),
        or_zero("total", valued).cast("double").alias("revenue_total"), F.when(dated & valued, F.col("mean")).alias("revenue_avg"),
        or_zero("categories", valued & F.col("category_col").isNotNull()).alias("categories"),
        or_zero("regions", valued & F.col("region_col").isNotNull()).alias("regions"))
    return write_tables(out_dir, [("metrics", metrics)])["metrics"]


def folder_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One sales job over all uploaded sales files together, each content counted once.

    Writes the lines with valid dates and the file that each came from, those with invalid
    dates, the summaries, and ``repeated_uploads``: files left out, with the file counted instead.
    """
    out_dir = out_dir or output_dir(spark, "folder_sales_report", tables_dir)
    digests = reduce(DataFrame.unionByName, [
        text_uploads(read_table(spark, tables_dir, s)).select(F.lit(s).alias("source"), "file_id", F.sha2("content", 256).alias("digest"))
        for s in SOURCES])
    folders = decoded_folders(spark, tables_dir, "sales-uploads", only=text_uploads)
    sales = from_all(folders, sales_headers).where(F.col("date_col").isNotNull() & _has("order_id")).select(*FILE)
    files = digests.join(sales, FILE)
    # The first upload of each content: users' own before partners', then by number.
    order = F.struct((F.col("source") != SOURCES[0]).alias("late"), "file_id")
    counted = files.groupBy("digest").agg(F.min_by(F.struct(*FILE), order).alias("counted"))
    files = write_tables(out_dir, [("_files", files.join(counted, "digest").drop("digest"))])["_files"]
    own = F.struct(*FILE) == F.col("counted")
    lines = typed_sales(from_all(folders, sales_rows).join(files.where(own).select(*FILE), FILE, "leftsemi"))
    lines = write_tables(out_dir, [("_lines", lines)])["_lines"]
    first = write_tables(out_dir, [
        ("clean_data", lines.where("order_date is not null").drop("order_date_text")),
        ("invalid_dates", lines.where("order_date is null").drop("order_date")),
        ("repeated_uploads", files.where(~own).select(*FILE, F.col("counted.source").alias("counted_source"), F.col("counted.file_id").alias("counted_file_id"))),
    ])
    kept = first["clean_data"]
    per_file = revenue_by(kept, ["category", *FILE]).groupBy("category").agg(F.count(F.lit(1)).alias("files"))
    by_category = revenue_by(kept, ["category"]).join(per_file.withColumnRenamed("category", "same"), F.col("category").eqNullSafe(F.col("same")))
    return write_tables(out_dir, [
        ("by_category", by_category.select("category", "files", "orders", "revenue_total", "revenue_avg")),
        ("by_region", revenue_by(kept, ["region"])),
        ("overall", revenue_overall(kept)),
        ("top_products", top_products(product_totals(kept), 50)),
    ])["by_category"]
