"""The profile job on every uploaded subscriber file, each as its own run.

All files are handled together, so a folder of many small uploads costs a few jobs, not a few per
file. A file may lack columns; what depends on an absent column is left out of its report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreport.operators import groups, ordering, profile, validate
from tabreport.operators.coerce import SUBSCRIBER_COLUMNS, date_order_stats, type_subscribers
from tabreport.operators.quantiles import join_groups
from tabreport.plans.mixed_uploads import FILE, decoded_folders, from_all, subscriber_rows
from tabreport.plans.report_writer import write_tables
from tabreport.plans.subscribers import AS_OF
from tabreport.plans.uploads import header_kind, header_names
from tabreport.session import output_dir
from tabreport.sources.uploads import UploadFolder


def subscriber_files(f: UploadFolder) -> DataFrame:
    """Every subscriber file, header-only ones included: its dialect and which columns it has."""
    names = header_names(f).where(header_kind(F.col("names")) == "subscribers")
    return names.join(f.dialects(), "file_id", "left").select("file_id", "encoding", "delimiter", "names")


def _has(name: str) -> Column:
    return F.array_contains("names", F.lit(name))


def flagged_rows(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows that break a validation rule, once for each ``rule``; absent columns break none."""
    counts = typed.groupBy(*FILE, "ID").agg(F.count(F.lit(1)).alias("same_id"))
    rows = join_groups(typed, counts, [*FILE, "ID"]).join(files.select(*FILE, "names"), FILE)
    incomplete = reduce(lambda a, b: a | b, [_has(c) & F.col(c).isNull() for c in SUBSCRIBER_COLUMNS])
    broken = {
        "duplicate_ids": _has("ID") & (F.col("same_id") > 1),
        "age_out_of_range": (F.col("Edad") < 0) | (F.col("Edad") > 120),
        "invalid_income": _has("Ingreso_Mensual") & (F.col("Ingreso_Mensual").isNull() | (F.col("Ingreso_Mensual") <= 0)),
        "incomplete_rows": incomplete,
    }
    rules = F.filter(F.array(*[F.when(broken[r], F.lit(r)) for r in validate.RULES]), lambda r: r.isNotNull())
    return rows.select(*typed.columns, F.explode(rules).alias("rule"))


def validation_summary(flagged: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file and rule in fixed order: ``pos``, ``rule``, ``status``, ``violations``."""
    rules = F.posexplode(F.array(*map(F.lit, validate.RULES))).alias("i", "rule")
    counts = flagged.groupBy(*FILE, "rule").agg(F.count(F.lit(1)).alias("violations"))
    found = files.select(*FILE, rules).join(counts, [*FILE, "rule"], "left")
    violations = F.coalesce("violations", F.lit(0))
    return found.select(*FILE, (F.col("i") + 1).alias("pos"), "rule",
                        F.when(violations == 0, "OK").otherwise("FAIL").alias("status"), violations.alias("violations"))


def ordered_by_priority(clean: DataFrame) -> DataFrame:
    """Clean rows with ``pos``, their place in their own file; all files are sorted together."""
    order = ordering.priority_order(clean.select(*SUBSCRIBER_COLUMNS))
    placed = ordering.with_position(clean, [*map(F.col, FILE), *order])
    first = placed.groupBy(*FILE).agg(F.min("pos").alias("first"))
    return placed.join(first, FILE).withColumn("pos", F.col("pos") - F.col("first") + 1).drop("first")


def column_profiles(clean: DataFrame, files: DataFrame) -> DataFrame:
    """The profile of every column that a file has, in fixed column order; without rows all counts are 0."""
    profiles = profile.profile_table(clean, AS_OF, by=FILE)
    kinds = {c: k for c, k in profile.kinds(clean).items() if c not in FILE}
    known = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("of_kind")) for c, k in kinds.items()]))
    present = files.select(*FILE, "names", known.alias("known")).select(*FILE, "names", "known.*").where(F.array_contains("names", F.col("column_name")))
    place = F.array_position(F.array(*map(F.lit, kinds)), F.col("column_name"))
    rows = present.drop("names").withColumn("place", place).join(profiles.drop("pos", "kind"), [*FILE, "column_name"], "left")
    pos = F.row_number().over(Window.partitionBy(*FILE).orderBy("place"))  # a file has few columns
    unique = F.when(F.col("of_kind").isin("text", "boolean"), F.coalesce("unique", F.lit(0)))
    return rows.withColumns({"pos": pos, "kind": F.col("of_kind"), "count": F.coalesce("count", F.lit(0)), "unique": unique}).select(
        *FILE, *profile.PROFILE_COLUMNS)


def upload_profile_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coerce, validate, clean, order, profile and group every uploaded subscriber file.

    Each table holds the reports of all files, the rows of a file side by side: ``clean_data`` in priority order, ``profile``,
    ``category_stats`` with its TOTAL row (``category_notes`` says which files have no plans),
    ``validations``, ``validation_rows`` and ``parameters``. Returns one row of metrics per file.
    """
    out_dir = out_dir or output_dir(spark, "upload_profile_report", tables_dir)
    folders = decoded_folders(spark, tables_dir, "profile-uploads", typed_cells=True)
    raw = from_all(folders, subscriber_rows)
    order = date_order_stats(raw, ["Fecha_Registro"], by=FILE).select(*FILE, "day_first")
    files = from_all(folders, subscriber_files).join(order, FILE, "left").withColumn(
        "day_first", _has("Fecha_Registro") & F.coalesce("day_first", F.lit(False)))
    staged = write_tables(f"{out_dir}/_staging", [("files", files), ("typed", type_subscribers(raw, by=FILE))])
    files, typed = staged["files"], staged["typed"].select(*FILE, *SUBSCRIBER_COLUMNS)

    empty = validate.all_null(SUBSCRIBER_COLUMNS)
    first = write_tables(out_dir, [("clean_data", ordered_by_priority(typed.where(~empty).dropDuplicates())),
                                   ("validation_rows", flagged_rows(typed, files))], FILE)
    clean = first["clean_data"].select(*FILE, *SUBSCRIBER_COLUMNS)
    planned = clean.join(files.where(_has("Categoria")).select(*FILE), FILE, "leftsemi")
    by_plan = groups.group_stats(planned, [*FILE, "Categoria"], groups.numeric_columns(clean, exclude=FILE))
    ranked = groups.category_ranking(groups.with_total_row(by_plan, within=FILE), within=FILE)
    parameters = F.stack(F.lit(4), *[x for name, value in (
        ("encoding", F.col("encoding")), ("delimiter", F.col("delimiter")), ("day_first", F.col("day_first").cast("string")),
        ("as_of", F.lit(AS_OF.isoformat(sep=" ")))) for x in (F.lit(name), value)]).alias("name", "value")
    written = write_tables(out_dir, [
        ("profile", column_profiles(clean, files)), ("category_stats", ranked),
        ("category_notes", files.where(~_has("Categoria")).select(*FILE, F.lit("The file has no Categoria column.").alias("note"))),
        ("validations", validation_summary(first["validation_rows"], files)),
        ("parameters", files.select(*FILE, parameters))], FILE)

    counts = typed.groupBy(*FILE).agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(empty).alias("empty_rows"))
    parts = [counts, clean.groupBy(*FILE).agg(F.count(F.lit(1)).alias("rows_clean")),
             written["category_stats"].where("not is_total").groupBy(*FILE).agg(F.count(F.lit(1)).alias("groups")),
             written["validations"].where("status = 'FAIL'").groupBy(*FILE).agg(F.count(F.lit(1)).cast("int").alias("failed_rules"))]
    rows = reduce(lambda a, b: a.join(b, FILE, "left"), parts, files.select(*FILE, "day_first")).fillna(0)
    metrics = rows.select(*FILE, "rows_in", "empty_rows", (F.col("rows_in") - F.col("empty_rows") - F.col("rows_clean")).alias("duplicate_rows"),
                          "rows_clean", "day_first", "groups", "failed_rules")
    return write_tables(out_dir, [("metrics", metrics)])["metrics"]
