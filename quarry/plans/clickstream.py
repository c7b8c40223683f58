"""Click paths: the sequence of event types each user walks through in a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quarry.functions.dates import utc_date
from quarry.sources.tables import read_table


def event_day(events: DataFrame, ts: str = "ts"):
    """Calendar day of an event: the stored date for zone-less times, else the UTC date."""
    if isinstance(events.schema[ts].dataType, TimestampNTZType):
        return F.to_date(F.col(ts))
    return utc_date(ts)


def running_path(events: DataFrame, sep: str = "->") -> DataFrame:
    """One row per hop (every event after a user's first of the day) with the path so far.

    The path is the first hop's source followed by every destination up to the
    hop, which is the day's event types so far in time order.
    """
    e = events.select("user_id", event_day(events).alias("day"), "ts", "event_id",
                      F.coalesce(F.col("event_type"), F.lit("")).alias("t"))
    order = Window.partitionBy("user_id", "day").orderBy("ts", "event_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return e.select("user_id", "day", "ts", "event_id", F.row_number().over(order).alias("_n"),
                    F.concat_ws(sep, F.collect_list("t").over(upto)).alias("path")) \
        .where(F.col("_n") > 1).drop("_n")


def running_path_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per user and day, the event path so far at each hop."""
    return running_path(read_table(spark, tables, "events"))


RUNNING_PATH_SQL = """
WITH e AS (SELECT user_id, CAST(ts AS DATE) AS day, ts, event_id, coalesce(event_type, '') AS t,
                  row_number() OVER (PARTITION BY user_id, CAST(ts AS DATE) ORDER BY ts, event_id) AS n FROM events)
SELECT user_id, day, ts, event_id,
       array_to_string(list(t) OVER (PARTITION BY user_id, day ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND CURRENT ROW), '->') AS path
FROM e QUALIFY n > 1
"""
