"""Whole jobs that write a set of report tables and return their run metrics.

Outputs go under ``out_dir`` (by default one folder per job and input folder,
see :func:`tabreport.session.output_dir`); running a job again replaces them.
The parsed lines are stored first and every table is made from them, so the raw
input is parsed once per job rather than once per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreport.operators import groups, ordering, profile, validate
from tabreport.operators.coerce import (
    date_order_stats,
    type_order_lines,
    type_subscribers,
)
from tabreport.operators.columns import resolve_column
from tabreport.operators.quantiles import materialize
from tabreport.operators.repair import (
    FILL_MODES,
    POLICIES,
    SALES_CONST_FILL,
    apply_date_policy,
    backfill_revenue,
    date_fill_stats,
    derive_revenue,
    fill_value_column,
)
from tabreport.operators.summaries import (
    product_totals,
    revenue_by,
    revenue_subtotals,
    subtotals_by,
    top_products,
)
from tabreport.plans.report_writer import write_manifest, write_tables
from tabreport.plans.subscribers import AS_OF
from tabreport.session import output_dir
from tabreport.sources.tables import read_table

PROFILE_METRICS = ("rows_in", "empty_rows", "duplicate_rows", "rows_clean", "day_first", "groups",
                   "failed_rules")


def decide_day_first(raw: DataFrame, column: str) -> bool:
    """The column-wide date reading, taken once so every output of a job shares it."""
    if column not in raw.columns:
        return False
    row = date_order_stats(raw, [column]).select("day_first").first()
    return bool(row and row["day_first"])


def _sales_metrics(kept: DataFrame, quarantined: DataFrame, by: list[str]) -> DataFrame:
    """Run metrics of the drop policy for each group of ``by``."""
    k = kept.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_final"),
                              F.count_if(F.col("backfilled")).alias("revenue_recalc"),
                              F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_total"))
    q = quarantined.groupBy(*by).agg(F.count(F.lit(1)).alias("nat_before"))
    joined = k.join(q, on=by, how="full")
    z = F.lit(0)
    rows_final = F.coalesce(F.col("rows_final"), z)
    nat = F.coalesce(F.col("nat_before"), z)
    return joined.select(
        *by,
        (rows_final + nat).cast("long").alias("rows_original"),
        nat.cast("long").alias("nat_before"),
        F.when(nat > 0, F.lit("DROP")).otherwise(F.lit("NONE")).alias("policy"),
        F.lit(None).cast("timestamp").alias("impute_value_used"),
        F.coalesce(F.col("revenue_recalc"), z).cast("long").alias("revenue_recalc"),
        rows_final.cast("long").alias("rows_final"),
        F.coalesce(F.col("revenue_total"), F.lit(0.0)).cast("double").alias("revenue_total"),
    )


SALES_ROLES = {"date": "order_date", "category": "category", "region": "region", "revenue": "revenue"}


def bind_sales_columns(raw: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename the columns that play the sales roles to the names that the sales job uses.

    ``names`` gives a column for any of the roles date, category, region and revenue; a role
    left out, or a name that the table lacks, is looked up among the usual names. A column
    that had the job's name without playing the role is kept as ``<name>_unused``.
    """
    if unknown := set(names) - set(SALES_ROLES):
        raise ValueError(f"unknown column roles: {sorted(unknown)}")
    for role, target in SALES_ROLES.items():
        found = resolve_column(raw, role, names.get(role))
        if found and found != target:
            raw = raw.withColumnsRenamed({target: f"{target}_unused"}).withColumnRenamed(found, target)
    return raw


def write_sales_reports(spark: SparkSession, raw: DataFrame, out_dirs: Mapping[str, str],
                        columns: Mapping[str, str] | None = None,
                        const: dt.datetime = SALES_CONST_FILL) -> dict[str, dict[str, DataFrame]]:
    """The written tables of :func:`sales_reports` by policy."""
    return {policy: tables for policy, (tables, _) in sales_reports(spark, raw, out_dirs, columns, const).items()}


def sales_reports(spark: SparkSession, raw: DataFrame, out_dirs: Mapping[str, str], columns: Mapping[str, str] | None = None,
                  const: dt.datetime = SALES_CONST_FILL) -> dict[str, tuple[dict[str, DataFrame], DataFrame]]:
    """Run the sales job once for each date policy in ``out_dirs`` and write its tables there.

    The lines are parsed once and added up once for all policies. Revenue is repaired, or derived where the table
    has no such column. Summaries by category, region or product are left out where the table
    lacks their columns. Every policy gets the same ``invalid_dates``, with their original text.
    Returns by policy the written tables, and all revenue measures in one table with the number
    of dates that were filled in each group.
    """
    lines = bind_sales_columns(raw, columns or {})
    if "order_date" not in lines.columns:
        raise ValueError("the table has no date column")
    day_first = decide_day_first(lines, "order_date")
    # Lines without a valid date keep their original text, so that they are parsed once.
    typed = type_order_lines(lines.withColumn("__stored", F.struct(*lines.columns)), day_first=day_first)
    has_revenue = "revenue" in lines.columns
    if not has_revenue and not {"unit_price", "quantity"} <= set(lines.columns):
        raise ValueError("the table has neither revenue nor unit_price and quantity")
    if has_revenue and {"unit_price", "quantity"} <= set(lines.columns):
        typed = backfill_revenue(typed)
    elif has_revenue:
        typed = typed.withColumns({"revenue_raw": F.col("revenue"), "backfilled": F.col("revenue").isNull()})
    else:
        typed = derive_revenue(typed).withColumns(
            {"revenue_raw": F.lit(None).cast("double"), "backfilled": F.lit(True)})
    both = materialize(typed.withColumn("__stored", F.when(F.col("order_date").isNull(), F.col("__stored"))))
    typed, invalid = both.drop("__stored"), both.where("order_date is null").select("__stored.*")
    fills = materialize(date_fill_stats(typed, "order_date")) if {"median", "mean"} & set(out_dirs) else None
    keys = [key for key in ("category", "region") if key in typed.columns]
    products = [key for key in ("product_id", "product_name") if {"product_id", "product_name"} <= set(typed.columns)]
    # A policy changes dates and which lines stay, never revenue, so the same subtotals serve all.
    undated = F.col("order_date").isNull().alias("undated")
    subtotals = revenue_subtotals(typed.withColumn("undated", undated), [*keys, *products, "undated"], [F.count_if("backfilled").alias("repaired")])

    results = {}
    for policy, out_dir in out_dirs.items():
        clean = apply_date_policy(typed, "order_date", policy, const, flag_col="date_filled", stats=fills)
        tables = [("clean_data", clean), ("invalid_dates", invalid)]
        used = F.lit(None).cast("timestamp")
        if policy in FILL_MODES:
            fill = fill_value_column(policy, const)
            used = fill if policy == "const" else fills.select(fill).scalar()
        kept = subtotals.where("not undated") if policy == "drop" else subtotals
        filled = F.coalesce(F.sum(F.when(F.col("undated") & used.isNotNull(), F.col("lines"))), F.lit(0)).alias("dates_filled")
        sums = {key: subtotals_by(kept, [key], [filled]) for key in keys} | {"overall": subtotals_by(kept, extra=[filled])}
        tables += [(f"by_{key}", sums[key].drop("dates_filled")) for key in keys]
        tables.append(("overall", sums["overall"].drop("dates_filled")))
        if products:
            quantity = [F.coalesce(F.sum("quantity_sum"), F.lit(0.0)).cast("double").alias("quantity_total")] if "quantity" in typed.columns else []
            tables.append(("top_products", top_products(subtotals_by(kept, products, quantity).drop("revenue_avg"), 50)))
        lines = lambda which: F.coalesce(F.sum(F.when(which, F.col("lines"))), F.lit(0))
        stays = ~F.col("undated") if policy == "drop" else F.lit(True)
        nat = lines(F.col("undated"))
        label = {"none": F.lit("NONE"), "drop": F.when(nat > 0, "DROP").otherwise("NONE")}
        tables.append(("metrics", subtotals.agg(
            lines(F.lit(True)).alias("rows_original"), nat.alias("nat_before"),
            label.get(policy, F.lit(f"IMPUTE({policy})")).alias("policy"),
            F.coalesce(F.sum(F.when(stays, F.col("repaired"))), F.lit(0)).alias("revenue_recalc"), lines(stays).alias("rows_final")).select(
            "rows_original", "nat_before", "policy", used.alias("impute_value_used"), "revenue_recalc", "rows_final")))
        written = write_tables(out_dir, tables)
        write_manifest(spark, out_dir, [*written.items()])
        summaries = [table.select(F.lit(name).alias("summary"), (F.col(name) if name in keys else F.lit(None)).cast("string").alias("group_key"),
                                  "orders", "revenue_total", "revenue_avg", "dates_filled") for name, table in sums.items()]
        results[policy] = written, reduce(DataFrame.unionByName, summaries)
    return results


def sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, policy: str = "drop",
                 columns: Mapping[str, str] | None = None) -> DataFrame:
    """Apply the date policy, repair revenue, write the clean table, the quarantine
    (even when empty) and every summary, and return the run metrics (one row)."""
    out_dir = out_dir or output_dir(spark, "sales_report", tables_dir)
    raw = read_table(spark, tables_dir, "order_lines")
    return write_sales_reports(spark, raw, {policy: out_dir}, columns)[policy]["metrics"]


def sales_report_by_policy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales job under every date policy, to compare what each does to the summaries.

    Returns the category, region and overall summaries of each policy with the number of
    dates that it filled in each group.
    """
    out_dir = out_dir or output_dir(spark, "sales_report_by_policy", tables_dir)
    raw = read_table(spark, tables_dir, "order_lines")
    reports = sales_reports(spark, raw, {p: f"{out_dir}/policy={p}" for p in POLICIES})
    return reduce(DataFrame.unionByName, [
        summaries.select(F.lit(policy).alias("policy"), "*") for policy, (_, summaries) in reports.items()])


def top_products_per(kept: DataFrame, by: list[str], k: int = 50) -> DataFrame:
    totals = product_totals(kept, keys=[*by, "product_id", "product_name"])
    order = [F.col("revenue_total").desc(), F.col("product_id").asc_nulls_last(),
             F.col("product_name").asc_nulls_last()]
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy(*by).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k)


PER_FILE_TABLES = ("clean_data", "invalid_dates", "by_category", "by_region", "overall",
                   "top_products", "metrics")


def sales_report_per_file(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The sales job run separately for each delivered file, as if the command ran
    once per file: the date reading is decided within the file.

    Every file's report tables go to one folder named after the file
    (``reports/source_file=<file>``), as a single dataset of ``(table, row)`` pairs
    with each row as JSON, so a file costs one output file however many tables
    it has. ``metrics`` (one row per file) is also written as an ordinary table
    and returned.
    """
    out_dir = out_dir or output_dir(spark, "sales_report_per_file", tables_dir)
    raw = read_table(spark, tables_dir, "order_lines")
    by = ["source_file"]
    # Lines without a valid date keep their original text, so that they are parsed once.
    typed = type_order_lines(raw.withColumn("__stored", F.struct(*raw.columns)), by=by)
    both = materialize(typed.withColumn("__stored", F.when(F.col("order_date").isNull(), F.col("__stored"))))
    clean = backfill_revenue(both.where("order_date is not null").drop("__stored"))
    invalid = both.where("order_date is null").select("__stored.*")
    first = write_tables(f"{out_dir}/_staging", [("clean_data", clean),
                                                 ("invalid_dates", invalid)])
    kept, quarantined = first["clean_data"], first["invalid_dates"]
    metrics = _sales_metrics(kept, quarantined, by)
    tables = {
        "clean_data": kept, "invalid_dates": quarantined,
        "by_category": revenue_by(kept, [*by, "category"]),
        "by_region": revenue_by(kept, [*by, "region"]),
        "overall": revenue_by(kept, by),
        "top_products": top_products_per(kept, by),
        "metrics": metrics,
    }
    parts = [t.select("source_file", F.lit(name).alias("table"),
                      F.to_json(F.struct(*[c for c in t.columns if c != "source_file"]))
                      .alias("row"))
             for name, t in tables.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (combined.repartition(n, "source_file").write.mode("overwrite")
     .partitionBy("source_file").parquet(f"{out_dir}/reports"))
    written = write_tables(out_dir, [("metrics", metrics)])
    write_manifest(spark, out_dir, [*first.items(), *written.items()])
    return written["metrics"].select("source_file", "rows_original", "nat_before", "rows_final",
                                     "revenue_recalc", "revenue_total")


def read_file_report(spark: SparkSession, out_dir: str, source_file: str, table: str,
                     schema) -> DataFrame:
    """One report table of one delivered file, parsed back with ``schema``."""
    rows = spark.read.parquet(f"{out_dir}/reports").filter(
        (F.col("source_file") == source_file) & (F.col("table") == table))
    return rows.select(F.from_json("row", schema).alias("r")).select("r.*")


def profile_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coerce, validate, clean, order, profile and group the subscriber export; write
    every report table and return the run metrics (one row)."""
    out_dir = out_dir or output_dir(spark, "profile_report", tables_dir)
    raw = read_table(spark, tables_dir, "subscribers")
    day_first = decide_day_first(raw, "Fecha_Registro")
    typed = type_subscribers(raw, day_first=day_first)
    staged = write_tables(out_dir, [("_typed", typed)])["_typed"]
    clean = validate.clean(staged)
    ordered = ordering.with_position(clean, ordering.priority_order(clean))
    first = write_tables(out_dir, [("clean_data", ordered)])
    clean_back = first["clean_data"].drop("pos")
    summary = validate.validation_summary(staged)
    flagged = [
        validate.duplicate_keys(staged, "ID").drop("ids_in_group")
        .withColumn("rule", F.lit("duplicate_ids")),
        validate.out_of_range(staged, "Edad", 0, 120).withColumn("rule", F.lit("age_out_of_range")),
        validate.non_positive(staged, "Ingreso_Mensual").withColumn("rule", F.lit("invalid_income")),
        validate.incomplete(staged).withColumn("rule", F.lit("incomplete_rows")),
    ]
    tagged = flagged[0]
    for f in flagged[1:]:
        tagged = tagged.unionByName(f)
    tables = [("profile", profile.profile_table(clean_back, AS_OF))]
    if "Categoria" in clean_back.columns:
        ranked = groups.category_ranking(groups.with_total_row(groups.category_stats(clean_back)))
        tables.append(("category_stats", ranked))
    else:
        note = spark.createDataFrame([("The table has no Categoria column.",)], "note string")
        tables.append(("category_stats", note))
    tables += [("validations", summary), ("validation_rows", tagged.select("rule", *staged.columns))]
    parameters = spark.createDataFrame(
        [("day_first", str(day_first).lower()), ("as_of", AS_OF.isoformat(sep=" "))], "name string, value string")
    tables.append(("parameters", parameters))
    rest = write_tables(out_dir, tables)
    counts = staged.agg(F.count(F.lit(1)).alias("rows_in"),
                        F.count_if(validate.all_null(staged.columns)).alias("empty_rows"))
    n_clean = clean_back.agg(F.count(F.lit(1)).alias("rows_clean"))
    n_groups = (rest["category_stats"].agg(F.count_if(~F.col("is_total")).alias("groups"))
                if "Categoria" in clean_back.columns
                else spark.range(1).select(F.lit(0).alias("groups")))
    failed = rest["validations"].agg(F.count_if(F.col("status") == "FAIL").alias("failed_rules"))
    metrics = counts.crossJoin(n_clean).crossJoin(n_groups).crossJoin(failed).select(
        F.col("rows_in").cast("long"), F.col("empty_rows").cast("long"),
        (F.col("rows_in") - F.col("empty_rows") - F.col("rows_clean")).cast("long")
        .alias("duplicate_rows"),
        F.col("rows_clean").cast("long"), F.lit(day_first).alias("day_first"),
        F.col("groups").cast("long"), F.col("failed_rules").cast("int"))
    last = write_tables(out_dir, [("metrics", metrics)])
    write_manifest(spark, out_dir, [*first.items(), *rest.items(), *last.items()])
    return last["metrics"]


CSV_FILE_LINES = 500_000


def clean_orders_csv_export(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the clean, repaired sales lines as UTF-8 comma-separated text with a header
    in every file, and return ``rows_written`` counted from the written text."""
    from tabreport.plans.sales import revenue_backfill

    out_dir = out_dir or output_dir(spark, "clean_orders_csv", tables_dir)
    rows = revenue_backfill(spark, tables_dir).drop("revenue_raw", "backfilled")
    path = f"{out_dir}/clean_orders"
    # A file with quoted line breaks is read by one task, so files have an upper size.
    (rows.write.mode("overwrite").option("maxRecordsPerFile", CSV_FILE_LINES)
     .option("header", True).option("encoding", "UTF-8").option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    back = read_clean_orders_csv(spark, path, rows.schema)
    return back.agg(F.count(F.lit(1)).cast("long").alias("rows_written"))


def read_clean_orders_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the exported text back with the same types (empty fields as null)."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
