"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.storage import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows once and reads them from there, so that a lost executor costs no recomputation."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
