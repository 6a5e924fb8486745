"""Merging delivered sales lines into a table of the latest version of each order.

The newest line of an order wins (latest ``loaded_at``; among lines loaded
together, the greatest content compared column by column as text, nulls
first). Merging is a max per key, so re-merging a file changes nothing.

Each micro-batch appends its contents to ``contents`` and writes a new snapshot
of the target (``target/batch_id=N``) from the previous snapshot, the earlier
contents and the batch; the number of distinct contents per order is its
``versions``. All of it is dealt by order once, and latest lines and versions
come from the same pass. A batch re-run after a stop overwrites its own snapshot,
and the file source's log makes the restart resume with the next unmerged file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabreport.operators.partitions import spread
from tabreport.operators.quantiles import materialize
from tabreport.session import output_dir
from tabreport.streaming.sources import read_parquet_stream

DATA_COLUMNS = ("order_id", "order_date", "customer_id", "region", "product_id", "product_name",
                "category", "unit_price", "quantity", "discount", "revenue", "status")
LINE_COLUMNS = (*DATA_COLUMNS, "source_file", "loaded_at")


def latest_with_versions(lines: DataFrame) -> DataFrame:
    """One row per order id: the line with the greatest (loaded_at, content), and ``versions``,
    the number of distinct contents.

    Lines without ``loaded_at`` and ``source_file`` count as contents of lines merged earlier.
    """
    last = F.max(F.struct("loaded_at", "source_file")).alias("last")
    contents = spread(lines.select(*LINE_COLUMNS), "order_id").groupBy(*DATA_COLUMNS).agg(last)
    line = F.struct("last.loaded_at", *DATA_COLUMNS, "last.source_file")
    best = contents.groupBy("order_id").agg(F.max(line).alias("r"), F.count(F.lit(1)).alias("versions"))
    return best.select(*[F.col("r")[c].alias(c) for c in LINE_COLUMNS], "versions")


def committed_batches(spark: SparkSession, target_dir: str) -> list[int]:
    """Numbers of the ``batch_id=N`` folders under ``target_dir`` that were written to the end."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if name.startswith("batch_id=") and fs.exists(done):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Record the contents of one micro-batch and upsert it into the target."""
    batch.select(*DATA_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/contents/batch_id={batch_id}")
    earlier = [i for i in committed_batches(spark, f"{out_dir}/target") if i < batch_id]
    lines = batch.select(*LINE_COLUMNS)
    if earlier:
        previous = spark.read.parquet(f"{out_dir}/target/batch_id={earlier[-1]}")
        contents = spark.read.parquet(f"{out_dir}/contents").where(F.col("batch_id") < batch_id)
        lines = lines.unionByName(previous.select(*LINE_COLUMNS)).unionByName(
            contents.select(*DATA_COLUMNS), allowMissingColumns=True)
    latest_with_versions(lines).write.mode("overwrite").parquet(f"{out_dir}/target/batch_id={batch_id}")


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest committed snapshot with each order's number of distinct versions."""
    snaps = committed_batches(spark, f"{out_dir}/target")
    if not snaps:
        raise ValueError(f"nothing has been merged into {out_dir}")
    return spark.read.parquet(f"{out_dir}/target/batch_id={snaps[-1]}")


def start_merge(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = 1,
                available_now: bool = True) -> StreamingQuery:
    """Merge delivered files into the target, one file per micro-batch by default."""
    lines = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(lambda b, i: merge_batch(spark, b, i, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def deliveries(lines: DataFrame) -> DataFrame:
    """Each ``source_file`` and ``loaded_at`` with the number of its lines and a checksum of them."""
    content = F.xxhash64(*LINE_COLUMNS, *[F.col(c).isNull() for c in LINE_COLUMNS])
    return lines.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(content.cast("decimal(20,0)")).alias("checksum"))


def merge_new_deliveries(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Merge the lines of all deliveries that are new or changed since they were last merged.

    What was merged is recorded by delivery in ``merged``, so it doesn't matter which Parquet
    files hold the lines. A delivery is recorded last; after a stop it is merged again.
    """
    found = deliveries(lines)
    recorded = committed_batches(spark, f"{out_dir}/merged")
    if recorded:
        merged = spark.read.parquet(*[f"{out_dir}/merged/batch_id={i}" for i in recorded])
        found = found.join(merged, [found[c].eqNullSafe(merged[c]) for c in found.columns],
                           "leftanti")
    new = materialize(found)
    snapshots = committed_batches(spark, f"{out_dir}/target")
    if snapshots and new.isEmpty():
        return
    batch_id = max(snapshots, default=-1) + 1
    keys = [lines[c].eqNullSafe(new[c]) for c in ("source_file", "loaded_at")]
    merge_batch(spark, lines.join(new, keys, "leftsemi"), batch_id, out_dir)
    new.write.mode("overwrite").parquet(f"{out_dir}/merged/batch_id={batch_id}")


def incremental_clean_orders(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Merge the delivered sales lines into the latest-version table; return it."""
    out_dir = out_dir or output_dir(spark, "incremental_clean_orders", tables_dir)
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/order_lines.parquet")
    merge_new_deliveries(spark, lines, out_dir)
    return read_merged(spark, out_dir)


__all__ = ["incremental_clean_orders", "latest_with_versions",
           "merge_batch", "merge_new_deliveries", "read_merged", "start_merge"]
