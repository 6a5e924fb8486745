"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabreport.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back, with its lineage cut."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
