"""Sort keys, global positions and bounded previews.

A global position is numbered without a single-partition window: the table is
range-sorted, checkpointed to the shared folder (so both passes see the same
partitions), and each partition's offset is the running count of the
partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def true_first(c: Column) -> Column:
    """Sort key: 0 for true, 1 for false and for null (the two tie)."""
    return F.when(c, F.lit(0)).otherwise(F.lit(1))


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Rows sorted by ``order`` with ``pos`` numbering them from 1.

    ``order`` must be a total order for the numbering to be deterministic.
    """
    spark = df.sparkSession
    from tabreport.session import checkpoint_dir

    checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumns({
        "__pid": F.spark_partition_id(),
        "__mid": F.monotonically_increasing_id(),
    })
    # Offsets: one row per partition, so this window is bounded by the partition count.
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__pid", "__offset")
    numbered = tagged.join(F.broadcast(offsets), "__pid")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    out = numbered.withColumn(pos_col, (F.col("__offset") + local + 1).cast("long"))
    return out.select(pos_col, *df.columns)


def first_n(df: DataFrame, n: int, order: Sequence[Column], pos_col: str = "pos",
            pos_type: str = "long") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (a top-k, then a window
    over at most ``n`` rows)."""
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast(pos_type))
    return ranked.select(pos_col, *df.columns)


def priority_order(df: DataFrame, category: str = "Categoria", active: str = "Suscripcion_Activa",
                   score: str = "Puntaje", income: str = "Ingreso_Mensual",
                   registered: str = "Fecha_Registro") -> list[Column]:
    """Plan as text ascending, active first, score and income descending, registration
    ascending; remaining columns break ties. Nulls last; absent columns are skipped."""
    cols = set(df.columns)
    keys: list[Column] = []
    if category in cols:
        keys.append(F.col(category).asc_nulls_last())
    if active in cols:
        keys.append(true_first(F.col(active)).asc())
    if score in cols:
        keys.append(F.col(score).desc_nulls_last())
    if income in cols:
        keys.append(F.col(income).desc_nulls_last())
    if registered in cols:
        keys.append(F.col(registered).asc_nulls_last())
    used = {category, score, income, registered}
    keys += [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    return keys


def all_columns_order(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in df.columns]
