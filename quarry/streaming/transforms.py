"""Stream transformations.

Each one takes and returns a DataFrame and works the same on a streaming or
a batch input, so a replay can be checked against a batch run of the same
function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_day

SERVER_TOPICS = ("server_logs", "cp_logs")
ASSET_TOPIC = "asset_changes"
CHAT_TOPIC = "chat_lines"

TYPE_PATTERN = r'"type"\s*:\s*"(\w+)"'
TIME_PATTERN = r'"time"\s*:\s*"(\d{13})"'
UID_PATTERN = r'"uid"\s*:\s*(\d+)'
CREATE_TIME_PATTERN = r'"createTime"\s*:\s*"([^"]*)"'


def _text(records: DataFrame, *topics: str) -> DataFrame:
    return records.where(F.col("topic").isin(*topics)).withColumn("text", F.col("value").cast("string"))


def _first(pattern: str) -> F.Column:
    v = F.regexp_extract(F.col("text"), pattern, 1)
    return F.when(v != "", v)


def server_message_days(records: DataFrame) -> DataFrame:
    """Server-log messages as (type, target_day); no type gives '', no quoted 13-digit time a null day."""
    t = _text(records, *SERVER_TOPICS)
    secs = F.substring(_first(TIME_PATTERN), 1, 10).cast("bigint")
    return t.select(F.coalesce(_first(TYPE_PATTERN), F.lit("")).alias("type"), epoch_day(secs).alias("target_day"))


def asset_message_days(records: DataFrame) -> DataFrame:
    """Asset messages as (type, target_day) from the date opening ``createTime``."""
    t = _text(records, ASSET_TOPIC)
    day = F.to_date(F.try_to_timestamp(F.substring(_first(CREATE_TIME_PATTERN), 1, 10), F.lit("yyyy-MM-dd")))
    return t.select(F.when(F.col("value").isNotNull(), "asset").alias("type"), day.alias("target_day"))


def daily_counts(typed: DataFrame) -> DataFrame:
    return typed.groupBy("type", "target_day").agg(F.count(F.lit(1)).alias("count"))


def server_log_rows(records: DataFrame) -> DataFrame:
    """One typed row per server-log record, malformed ones included."""
    t = _text(records, *SERVER_TOPICS)
    ms = _first(TIME_PATTERN).cast("bigint")
    return t.select("topic", "partition", "offset", _first(TYPE_PATTERN).alias("type"),
                    F.timestamp_millis(ms).alias("event_time"), epoch_day(F.floor(ms / 1000)).alias("target_day"),
                    _first(UID_PATTERN).try_cast("bigint").alias("uid"))


def chat_words(records: DataFrame, on_whitespace: bool = False) -> DataFrame:
    """Tokens of chat lines with their record time; split on single spaces or on any white space."""
    t = _text(records, CHAT_TOPIC)
    parts = F.split(F.col("text"), r"\s+") if on_whitespace else F.split(F.col("text"), " ")
    return t.select("timestamp", F.explode(F.array_remove(parts, "")).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_lengths(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.sum(F.length("word")).cast("bigint").alias("chars"))


def word_key_values(counts: DataFrame, prefix: str = "struct:") -> DataFrame:
    """Word totals as strings for a key-value store."""
    return counts.select(F.concat(F.lit(prefix), "word").alias("key"), F.col("count").cast("string").alias("value"))


def sliding_word_counts(words: DataFrame, size: str = "10 seconds", slide: str = "2 seconds",
                        lateness: str | None = None) -> DataFrame:
    """Token counts in sliding event-time windows; each token lands in size/slide windows."""
    w = words.withWatermark("timestamp", lateness) if lateness else words
    return w.groupBy(F.window("timestamp", size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("count")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def windowed_key_counts(records: DataFrame, ttl: str = "1 minute") -> DataFrame:
    """Counts per record key in tumbling event-time windows."""
    r = records.select(F.col("key").cast("string").alias("key"), F.window("timestamp", ttl).alias("w"))
    return r.groupBy("key", "w").agg(F.count(F.lit(1)).alias("count")) \
        .select("key", F.col("w.start").alias("window_start"), "count")


def ip_hits(bids: DataFrame, size: str = "20 seconds") -> DataFrame:
    """Hits per IP in tumbling windows of the request time."""
    b = bids.where(F.col("ip").isNotNull()).select("ip", F.timestamp_seconds("time_i").alias("ts"))
    return b.groupBy(F.window("ts", size).alias("w"), "ip").agg(F.count(F.lit(1)).alias("hits")) \
        .select(F.col("w.start").alias("window_start"), "ip", "hits")


def agent_card_totals(orders: DataFrame) -> DataFrame:
    """Running cards and order count per (agentid, servercode)."""
    return orders.groupBy("agentid", "servercode").agg(
        F.sum("cardnum").cast("bigint").alias("cards"), F.count(F.lit(1)).alias("orders"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset, exclusive end offset and record count."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"))
