"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt to tasks by ``keys``, to more tasks the more rows there are.

    Groupings and windows by these keys then follow without moving rows again, and what a task
    holds doesn't grow with the table.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(parts, *keys)
