"""Small tables for the operator tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()],
                                 DOCUMENTS)
