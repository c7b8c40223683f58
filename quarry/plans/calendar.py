"""The date dimension: one row per day with its parts and captions.

Ids count days from 2016-01-01 (id 1), the key the agent detail fact uses.
Weeks start on Sunday and week 1 is the week that holds 1 January, so a week
number is ``(day of year of that week's Saturday - 1) div 7 + 1``; captions
use the calendar year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

START = dt.date(2016, 1, 1)


def date_dimension(spark: SparkSession, start: dt.date = START, days: int = 3000) -> DataFrame:
    d = F.date_add(F.lit(start), (F.col("id") - 1).cast("int"))
    base = spark.range(1, days + 1).select(F.col("id").cast("int").alias("date_dim_id"), d.alias("d"))
    saturday = F.date_add(F.col("d"), (7 - F.dayofweek("d")).cast("int"))
    week = F.when(F.year(saturday) > F.year("d"), F.lit(1)).otherwise(
        ((F.dayofyear(saturday) - 1) / 7).cast("int") + 1)
    y = F.year("d")
    return base.select(
        "date_dim_id", y.alias("year"), F.quarter("d").alias("quarter"), F.month("d").alias("month"),
        week.alias("week"), F.dayofmonth("d").alias("day"), F.dayofweek("d").alias("day_of_week"),
        F.dayofyear("d").alias("day_of_year"), F.date_format("d", "yyyy-MM-dd").alias("day_caption"),
        F.date_format("d", "yyyyMMdd").alias("day_caption_short"), F.date_format("d", "yyyy-MM").alias("month_caption"),
        F.concat_ws("-", y.cast("string"), F.lpad(week.cast("string"), 2, "0")).alias("week_caption"),
        F.concat_ws("-", y.cast("string"), F.lpad(F.quarter("d").cast("string"), 2, "0")).alias("quarter_caption"))


def date_dimension_job(spark: SparkSession, tables: str) -> DataFrame:
    """The date dimension from 2016-01-01 through the latest snapshot day of ``agent_days``."""
    last = read_table(spark, tables, "agent_days").agg(F.max("target_day")).first()[0]
    end = dt.datetime.strptime(last, "%Y%m%d").date() if last else START
    return date_dimension(spark, START, (end - START).days + 1)
