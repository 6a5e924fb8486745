"""Streaming jobs over delivered sales lines.

Each line is parsed on its own (dates always month-first, since a streaming
batch cannot see the whole column). Progress lives in the checkpoint folder, so
a restarted query resumes after the last committed batch and counts every line
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabreport.operators.coerce import add_parsed_dates, type_order_lines
from tabreport.operators.repair import backfill_revenue
from tabreport.operators.summaries import revenue_measures
from tabreport.streaming.sources import read_parquet_stream


def parse_stream(lines: DataFrame) -> DataFrame:
    """Typed, dated, revenue-repaired lines; dates read month-first line by line."""
    typed = type_order_lines(lines, day_first=False)
    return backfill_revenue(typed.filter(F.col("order_date").isNotNull()))


def start_sales_summary(spark: SparkSession, source: str, schema, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir/summary`` equal to the per-category summary of all lines so far.

    The aggregation state is kept by Spark in the checkpoint; after each batch
    the complete summary replaces the published table.
    """
    lines = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    summary = parse_stream(lines).groupBy("category").agg(*revenue_measures())

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/summary")

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_invalid_dates(spark: SparkSession, source: str, schema, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append lines whose date is blank or unparsable, as stored, to ``out_dir/invalid``.

    The Parquet file sink records committed files in its log, so a restart
    neither loses nor repeats lines.
    """
    lines = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    flagged = add_parsed_dates(lines, {"order_date": "__parsed"}, day_first=False)
    invalid = flagged.filter(F.col("__parsed").isNull()).select(*lines.columns)
    writer = (invalid.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/invalid").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, object]:
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return path, spark.read.parquet(path).schema


def streaming_sales_summary(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Run the summary stream over the delivered lines until caught up; return the summary."""
    from tabreport.session import work_dir

    out_dir = out_dir or work_dir(spark, "streaming_sales_summary")
    source, schema = _paths(spark, tables_dir, "order_lines")
    start_sales_summary(spark, source, schema, out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_dir}/summary")


def streaming_invalid_dates(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Run the quarantine stream until caught up; return the quarantined lines."""
    from tabreport.session import work_dir

    out_dir = out_dir or work_dir(spark, "streaming_invalid_dates")
    source, schema = _paths(spark, tables_dir, "order_lines")
    start_invalid_dates(spark, source, schema, out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return spark.read.schema(schema).parquet(f"{out_dir}/invalid")
