"""Rollups over an exported key-value store.

An export has one row per stored item: ``(key, kind, field, value)`` with
``kind`` 'set' (``field`` is a member), 'hash' (``field`` -> ``value``) or
'string' (``value`` only).  The rollup counts distinct members per set key
and sums one hash field over the keys that contain each pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

GAME_KEYS = ("play:bs:", "play:js:", "play:hs:")


def counter_value(value) -> F.Column:
    """A stored counter as a number: plain digits, or the part after the last ':' (``<time>:<count>``)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substring_index(v, ":", -1).try_cast("bigint")


def counter_rollup(entries: DataFrame, patterns: list[str], field: str) -> DataFrame:
    """Member count per set key, and the sum of ``field`` over hash keys matching each pattern.

    Gives ``(measure, name, value)``: measure 'set_members' per set key, or
    'field_sum' per pattern; a hash without the field adds 0, and a pattern
    with no matching key sums to 0.  An entry exported twice counts once.
    """
    members = entries.where(F.col("kind") == "set").groupBy("key").agg(
        F.count_distinct("field").alias("value")).select(
        F.lit("set_members").alias("measure"), F.col("key").alias("name"), "value")
    hashes = entries.where(F.col("kind") == "hash").select("key", "field", "value").distinct()
    hash_keys = hashes.select("key").distinct()
    field_values = hashes.where(F.col("field") == field).select("key", counter_value("value").alias("v"))
    per_key = hash_keys.join(field_values, "key", "left").groupBy("key") \
        .agg(F.coalesce(F.sum("v"), F.lit(0)).alias("v"))
    matching = F.filter(F.array(*[F.lit(p) for p in patterns]), lambda p: F.col("key").contains(p))
    hits = per_key.select(F.explode(matching).alias("pattern"), "v")
    zeros = entries.sparkSession.createDataFrame([(p, 0) for p in patterns], "pattern string, v bigint")
    sums = hits.unionByName(zeros).groupBy("pattern").agg(F.sum("v").cast("bigint").alias("value")).select(
        F.lit("field_sum").alias("measure"), F.col("pattern").alias("name"), "value")
    return members.unionByName(sums)


def counter_rollup_job(spark: SparkSession, tables: str, patterns: tuple[str, ...] = GAME_KEYS, game: str = "15001") -> DataFrame:
    """Members of every set, and how often one game was played by kind of key."""
    return counter_rollup(read_table(spark, tables, "store_entries"), list(patterns), game)


COUNTER_ROLLUP_SQL = """
WITH h AS (SELECT DISTINCT "key", field, value FROM store_entries WHERE kind = 'hash')
SELECT 'set_members' AS measure, "key" AS name, count(DISTINCT field) AS value FROM store_entries WHERE kind = 'set' GROUP BY "key"
UNION ALL
SELECT 'field_sum', p, CAST(coalesce(sum(TRY_CAST(value AS BIGINT)) FILTER (field = '15001'), 0) AS BIGINT)
FROM (SELECT unnest(['play:bs:', 'play:js:', 'play:hs:']) AS p) LEFT JOIN h ON contains("key", p) GROUP BY p
"""
