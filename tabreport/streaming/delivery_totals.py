"""Sales summaries kept current from stored totals of each delivery.

A delivery is all lines of one ``source_file``. Its lines are read once, when it arrives: they are
cleaned and summed up by category, region and product, and only these totals are kept. The
summaries add up the totals of all deliveries, so a new file costs its own lines, and a corrected
one takes the place of its first version.

Under the output folder, each batch of deliveries writes ``totals/batch_id=N`` and then
``merged/batch_id=N``, which records the deliveries and makes their totals count. After a stop the
batches without a record are done again. ``summaries/batch_id=N`` is written last; readers take the
newest one that is complete, so all summaries change at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.operators.coerce import type_order_lines
from tabreport.operators.quantiles import materialize
from tabreport.operators.repair import backfill_revenue
from tabreport.streaming.merge import LINE_COLUMNS, committed_batches

# Each summary's keys; all are summed up in a single aggregate.
SUMMARIES = {"category": ["category"], "region": ["region"], "product": ["product_id", "product_name"], "overall": []}
KEYS = ["source_file", "category", "region", "product_id", "product_name"]
GROUP = ["summary", "group_key", "product_name"]
DELIVERIES_AT_ONCE = 10_000


def delivery_totals(lines: DataFrame) -> DataFrame:
    """Lines, revenue and lines with revenue of every group of every delivery.

    Dates are read day-first or month-first by what the delivery itself holds; lines without a
    valid date are left out, and missing revenue is computed.
    """
    typed = type_order_lines(lines, by=["source_file"])
    clean = backfill_revenue(typed.where("order_date is not null"))
    sets = [[F.col(c) for c in ("source_file", *keys)] for keys in SUMMARIES.values()]
    totals = clean.groupingSets(sets, *KEYS).agg(
        F.grouping_id().alias("absent"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.count("revenue").alias("valued"))
    # A null key is a group of its own, so the summary is told by which keys take part.
    absent = {name: sum(1 << i for i, c in enumerate(reversed(KEYS)) if c not in ("source_file", *keys)) for name, keys in SUMMARIES.items()}
    summary = F.coalesce(*[F.when(F.col("absent") == bits, F.lit(name)) for name, bits in absent.items()])
    key = F.coalesce(*[F.when(F.col("absent") == absent[name], F.col(keys[0])) for name, keys in SUMMARIES.items() if keys])
    return totals.select("source_file", summary.alias("summary"), key.alias("group_key"), "product_name", "orders", "revenue", "valued")


def recorded(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest version of every delivery: its ``batch_id``, number of lines and checksum."""
    batches = committed_batches(spark, f"{out_dir}/merged")
    if not batches:
        return None
    merged = spark.read.option("basePath", f"{out_dir}/merged").parquet(*[f"{out_dir}/merged/batch_id={i}" for i in batches])
    newest = merged.groupBy("source_file").agg(F.max_by(F.struct("batch_id", "lines", "checksum"), "batch_id").alias("last"))
    return newest.select("source_file", "last.*")


def arrivals(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    """Each delivery with its number of lines, a checksum of them and when it was loaded."""
    content = F.xxhash64(*LINE_COLUMNS, *[F.col(c).isNull() for c in LINE_COLUMNS])
    found = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(content.cast("decimal(20,0)")).alias("checksum"), F.max("loaded_at").alias("loaded_at"))
    return found if files is None else files.select("source_file").distinct().join(found, "source_file", "left").fillna(0, ["lines"])


def merge_deliveries(spark: SparkSession, lines: DataFrame, out_dir: str, files: DataFrame | None = None) -> None:
    """Take in the deliveries among ``lines`` that are new or changed, oldest first.

    ``files`` names the deliveries that arrived, in its column ``source_file``, if some may have no
    lines left; by default they are those of ``lines``.
    """
    new, known = arrivals(lines, files), recorded(spark, out_dir)
    if known is not None:
        same = [new[c].eqNullSafe(known[c]) for c in ("source_file", "lines", "checksum")]
        new = new.join(known, same, "leftanti")
    new = materialize(new.withColumn("loaded_at", F.coalesce("loaded_at", F.timestamp_seconds(F.lit(0)))))
    parts = -(-new.count() // DELIVERIES_AT_ONCE)
    if not parts:
        return
    ends = new.agg(F.percentile_approx("loaded_at", [(i + 1) / parts for i in range(parts)])).first()[0]
    last = F.coalesce(*[F.when(F.col("loaded_at") <= F.lit(end), F.lit(i)) for i, end in enumerate(ends)], F.lit(parts - 1))
    for i in range(parts):
        batch = new.where(last == i)
        number = max(committed_batches(spark, f"{out_dir}/merged"), default=-1) + 1
        own = lines.join(batch.select("source_file"), "source_file", "leftsemi")
        delivery_totals(own.select(*LINE_COLUMNS)).write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={number}")
        batch.select("source_file", "lines", "checksum").write.mode("overwrite").parquet(f"{out_dir}/merged/batch_id={number}")


def publish_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Add up the totals of the newest version of every delivery, publish and return the summaries."""
    empty = spark.createDataFrame([("overall", None, None, 0, None, 0)],
                                  "summary string, group_key string, product_name string, orders long, revenue double, valued long")
    known = recorded(spark, out_dir)
    number = max(committed_batches(spark, f"{out_dir}/merged"), default=0)
    if known is not None:
        totals = spark.read.parquet(f"{out_dir}/totals").join(known.select("source_file", "batch_id"), ["source_file", "batch_id"], "leftsemi")
        empty = empty.unionByName(totals.drop("source_file", "batch_id"))
    total = F.sum("revenue")
    summaries = empty.groupBy(*GROUP).agg(
        F.sum("orders").alias("orders"), F.coalesce(total, F.lit(0.0)).alias("revenue_total"), F.try_divide(total, F.sum("valued")).alias("revenue_avg"))
    if number not in committed_batches(spark, f"{out_dir}/summaries"):
        summaries.write.mode("overwrite").parquet(f"{out_dir}/summaries/batch_id={number}")
    return read_summaries(spark, out_dir)


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summaries that were published last."""
    newest = committed_batches(spark, f"{out_dir}/summaries")[-1]
    return spark.read.parquet(f"{out_dir}/summaries/batch_id={newest}")
