"""Streaming jobs over replayed topics and tables.

Each job builds a streaming plan from ``transforms``, writes it through a
retry-safe sink, and (by default) runs it with ``availableNow`` so that it
processes everything stored and stops; pass ``trigger`` to keep it running.
The returned DataFrame is the state the sink holds afterwards.  Checkpoints
default to fresh folders under ``spark.checkpoint.dir``, and a job's result lies
beside its checkpoint, so passing the same ``checkpoint`` again is enough to
resume a job after a stop or failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.storage import new_work_dir
from quarry.streaming import transforms as T
from quarry.streaming.sinks import BatchLog, HashCountSink, KeyValueSink, TotalsLog, fan_out
from quarry.streaming.sources import replay_records, replay_table


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update",
          trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; without ``trigger`` it drains the input and stops."""
    w = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def drain(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _folders(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    """Checkpoint and result folder of a job; the result's default follows from the checkpoint."""
    checkpoint = (checkpoint or f"{new_work_dir(spark, name)}/checkpoint").rstrip("/")
    return checkpoint, output or f"{checkpoint}-result"


def _totals(spark: SparkSession, stream: DataFrame, keys: list[str], name: str, checkpoint: str | None,
            output: str | None, trigger: str | None, extra_sink=None, together: list[str] | None = None) -> DataFrame:
    checkpoint, output = _folders(spark, name, checkpoint, output)
    log = TotalsLog(output, keys)
    sink = fan_out(log, extra_sink) if extra_sink else log
    q = start(stream, sink, checkpoint, trigger=trigger, name=None)
    if trigger is None:
        drain(q)
    return log.state(spark, stream.schema, together)


def stream_daily_type_count(spark: SparkSession, tables: str, checkpoint: str | None = None,
                            output: str | None = None, trigger: str | None = None) -> DataFrame:
    """Running count of server-log messages per type and event day."""
    counts = T.daily_counts(T.server_message_days(replay_records(spark, tables)))
    return _totals(spark, counts, ["type", "target_day"], "daily-type-count", checkpoint, output, trigger)


def stream_daily_asset_count(spark: SparkSession, tables: str, checkpoint: str | None = None,
                             output: str | None = None, trigger: str | None = None) -> DataFrame:
    """Running count of asset-change messages per creation day."""
    counts = T.daily_counts(T.asset_message_days(replay_records(spark, tables)))
    return _totals(spark, counts, ["type", "target_day"], "daily-asset-count", checkpoint, output, trigger)


def daily_message_counts(spark: SparkSession, tables: str, client_factory: Callable[[], object] | None = None,
                         root: str | None = None, trigger: str | None = None) -> DataFrame:
    """The two daily count queries over one subscription, each with its own checkpoint.

    Each batch's running totals are upserted into the hash store as
    ``type_count_<day>`` / ``<type>`` / ``<now_ms>:<count>``; a store error fails
    the batch so that it is retried.  In production pass ``trigger="10 seconds"``.
    """
    base = (root or new_work_dir(spark, "daily-message-counts")).rstrip("/")
    records = replay_records(spark, tables)
    routes = {"server": T.daily_counts(T.server_message_days(records)),
              "asset": T.daily_counts(T.asset_message_days(records))}
    logs, queries = [], []
    for name, counts in routes.items():
        log = TotalsLog(f"{base}/{name}/totals", ["type", "target_day"])
        sink = fan_out(log, HashCountSink(client_factory)) if client_factory else log
        queries.append(start(counts, sink, f"{base}/{name}/checkpoint", trigger=trigger))
        logs.append((log, counts.schema))
    if trigger is None:
        drain(*queries)
    server, asset = (log.state(spark, schema) for log, schema in logs)
    return server.unionByName(asset)


def stream_word_count(spark: SparkSession, tables: str, checkpoint: str | None = None, output: str | None = None,
                      trigger: str | None = None) -> DataFrame:
    """Running count per word over the chat stream."""
    counts = T.word_counts(T.chat_words(replay_records(spark, tables)))
    return _totals(spark, counts, ["word"], "word-count", checkpoint, output, trigger)


def stream_word_length(spark: SparkSession, tables: str, checkpoint: str | None = None, output: str | None = None,
                       trigger: str | None = None) -> DataFrame:
    """Running total of characters per word over the chat stream."""
    sums = T.word_lengths(T.chat_words(replay_records(spark, tables)))
    return _totals(spark, sums, ["word"], "word-length", checkpoint, output, trigger)


def word_count_key_values(spark: SparkSession, tables: str, client_factory: Callable[[], object] | None = None,
                          checkpoint: str | None = None, output: str | None = None,
                          trigger: str | None = None) -> DataFrame:
    """Word totals as ``struct:<word>`` -> count strings, set in a key-value store per batch."""
    kv = T.word_key_values(T.word_counts(T.chat_words(replay_records(spark, tables))))
    extra = KeyValueSink(client_factory) if client_factory else None
    return _totals(spark, kv, ["key"], "word-kv", checkpoint, output, trigger, extra)


def stream_sliding_count(spark: SparkSession, tables: str, size: str = "10 seconds", slide: str = "2 seconds",
                         lateness: str | None = None, checkpoint: str | None = None, output: str | None = None,
                         trigger: str | None = None) -> DataFrame:
    """Token counts in sliding event-time windows of the chat stream."""
    counts = T.sliding_word_counts(T.chat_words(replay_records(spark, tables), on_whitespace=True), size, slide,
                                   lateness)
    return _totals(spark, counts, ["window_start", "window_end", "word"], "sliding-count", checkpoint, output,
                   trigger)


def _per_batch(spark: SparkSession, records: DataFrame, rows: Callable[[DataFrame], DataFrame], name: str,
               checkpoint: str | None, output: str | None, trigger: str | None) -> DataFrame:
    """``rows`` of every micro-batch so far; the stream itself holds no state."""
    checkpoint, output = _folders(spark, name, checkpoint, output)
    log = BatchLog(output, rows)
    q = start(records, log, checkpoint, mode="append", trigger=trigger)
    if trigger is None:
        drain(q)
    return log.read(spark, rows(records).schema)


def stream_union_counts(spark: SparkSession, tables: str, topics: tuple[str, str] = ("server_logs", "cp_logs"),
                        checkpoint: str | None = None, output: str | None = None, trigger: str | None = None) -> DataFrame:
    """Messages per topic over the union of two topics, each read as a stream of its own."""
    first, second = (replay_records(spark, tables).where(F.col("topic") == t).select("topic") for t in topics)
    counts = first.union(second).groupBy("topic").agg(F.count(F.lit(1)).alias("count"))
    return _totals(spark, counts, ["topic"], "union-counts", checkpoint, output, trigger)


def stream_expiring_count(spark: SparkSession, tables: str, ttl: str = "1 minute", checkpoint: str | None = None,
                          output: str | None = None, trigger: str | None = None) -> DataFrame:
    """Per-key counts in event-time windows.

    Each micro-batch stores its own counts and reading adds them up, so no
    window is held in memory and a record counts however late it comes.
    """
    counts = _per_batch(spark, replay_records(spark, tables), lambda r: T.windowed_key_counts(r, ttl), "expiring-count",
                        checkpoint, output, trigger)
    return counts.groupBy("key", "window_start").agg(F.sum("count").alias("count"))


def stream_tumbling_ip_rank(spark: SparkSession, tables: str, size: str = "20 seconds",
                            checkpoint: str | None = None, output: str | None = None,
                            trigger: str | None = None) -> DataFrame:
    """Hits per IP in each tumbling window of the bid stream, ranked within the window."""
    hits = T.ip_hits(replay_table(spark, tables, "bid_requests"), size)
    state = _totals(spark, hits, ["window_start", "ip"], "ip-rank", checkpoint, output, trigger,
                    together=["window_start"])
    w = Window.partitionBy("window_start").orderBy(F.col("hits").desc(), F.col("ip").asc())
    return state.withColumn("rank", F.row_number().over(w).cast("int"))


def stream_running_total(spark: SparkSession, tables: str, checkpoint: str | None = None,
                         output: str | None = None, trigger: str | None = None) -> DataFrame:
    """Per-agent running totals of ordered cards from the order stream (update mode)."""
    totals = T.agent_card_totals(replay_table(spark, tables, "card_orders"))
    return _totals(spark, totals, ["agentid", "servercode"], "running-total", checkpoint, output, trigger)


def stream_offset_audit(spark: SparkSession, tables: str, checkpoint: str | None = None, output: str | None = None,
                        max_files_per_trigger: int | None = None, trigger: str | None = None) -> DataFrame:
    """Offset ranges consumed per topic partition; one audit row per batch and partition is kept."""
    rows = _per_batch(spark, replay_records(spark, tables, max_files_per_trigger=max_files_per_trigger), T.offset_ranges,
                      "offset-audit", checkpoint, output, trigger)
    return rows.groupBy("topic", "partition").agg(F.min("first_offset").alias("first_offset"),
                                                  F.max("end_offset").alias("end_offset"),
                                                  F.sum("records").alias("records"))


def server_log_ingest(spark: SparkSession, tables: str, table: str | None = None, checkpoint: str | None = None,
                      trigger: str | None = None) -> DataFrame:
    """Server-log messages appended to a Parquet table partitioned by event day, exactly once.

    The file sink commits each batch in its metadata log together with the
    checkpoint, so a restarted job neither loses nor repeats records.
    """
    checkpoint, out = _folders(spark, "server-log-ingest", checkpoint, table)
    rows = T.server_log_rows(replay_records(spark, tables))
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("target_day")
         .option("path", out).option("checkpointLocation", checkpoint))
    q = w.trigger(availableNow=True).start() if trigger is None else w.trigger(processingTime=trigger).start()
    if trigger is None:
        drain(q)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB, batch form)

_SERVER_TEXT = "SELECT decode(value) AS text FROM stream_records WHERE topic IN ('server_logs', 'cp_logs')"

STREAM_DAILY_TYPE_COUNT_SQL = f"""
SELECT coalesce(nullif(regexp_extract(text, '"type"\\s*:\\s*"(\\w+)"', 1), ''), '') AS type,
       CAST(to_timestamp(CAST(substr(nullif(regexp_extract(text, '"time"\\s*:\\s*"(\\d{{13}})"', 1), ''), 1, 10)
                              AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS target_day,
       count(*) AS count
FROM ({_SERVER_TEXT}) GROUP BY ALL
"""

STREAM_DAILY_ASSET_COUNT_SQL = """
SELECT CASE WHEN value IS NOT NULL THEN 'asset' END AS type,
       CAST(try_strptime(substr(nullif(regexp_extract(decode(value), '"createTime"\\s*:\\s*"([^"]*)"', 1), ''), 1, 10),
                         '%Y-%m-%d') AS DATE) AS target_day,
       count(*) AS count
FROM stream_records WHERE topic = 'asset_changes' GROUP BY ALL
"""

DAILY_MESSAGE_COUNTS_SQL = f"{STREAM_DAILY_TYPE_COUNT_SQL} UNION ALL {STREAM_DAILY_ASSET_COUNT_SQL}"

_CHAT_WORDS = """
SELECT word FROM (SELECT unnest(string_split(decode(value), ' ')) AS word FROM stream_records
                  WHERE topic = 'chat_lines') WHERE word <> ''
"""

STREAM_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_CHAT_WORDS}) GROUP BY word"
STREAM_WORD_LENGTH_SQL = f"SELECT word, CAST(sum(length(word)) AS BIGINT) AS chars FROM ({_CHAT_WORDS}) GROUP BY word"
WORD_COUNT_KEY_VALUES_SQL = f"""
SELECT 'struct:' || word AS key, CAST(count(*) AS VARCHAR) AS value FROM ({_CHAT_WORDS}) GROUP BY word
"""

STREAM_SLIDING_COUNT_SQL = """
WITH w AS (SELECT epoch_us("timestamp") AS us, unnest(regexp_split_to_array(decode(value), '\\s+')) AS word
           FROM stream_records WHERE topic = 'chat_lines'),
k AS (SELECT word, (us // 2000000) * 2000000 - i * 2000000 AS s FROM w, range(5) r(i) WHERE word <> '')
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, word, count(*) AS count
FROM k GROUP BY ALL
"""

STREAM_EXPIRING_COUNT_SQL = """
SELECT decode("key") AS key, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS window_start,
       count(*) AS count
FROM stream_records GROUP BY ALL
"""

STREAM_TUMBLING_IP_RANK_SQL = """
WITH h AS (SELECT make_timestamp(time_i // 20 * 20 * 1000000) AS window_start, ip, count(*) AS hits
           FROM bid_requests WHERE ip IS NOT NULL GROUP BY ALL)
SELECT window_start, ip, hits,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, ip) AS INTEGER) AS rank FROM h
"""

STREAM_RUNNING_TOTAL_SQL = """
SELECT agentid, servercode, CAST(sum(cardnum) AS BIGINT) AS cards, count(*) AS orders FROM card_orders GROUP BY ALL
"""

STREAM_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset, count(*) AS records
FROM stream_records GROUP BY ALL
"""

SERVER_LOG_INGEST_SQL = """
WITH t AS (SELECT topic, "partition", "offset", decode(value) AS text FROM stream_records
           WHERE topic IN ('server_logs', 'cp_logs')),
p AS (SELECT *, TRY_CAST(nullif(regexp_extract(text, '"time"\\s*:\\s*"(\\d{13})"', 1), '') AS BIGINT) AS ms FROM t)
SELECT topic, "partition", "offset", nullif(regexp_extract(text, '"type"\\s*:\\s*"(\\w+)"', 1), '') AS type,
       make_timestamp(ms * 1000) AS event_time, CAST(make_timestamp(ms * 1000) AS DATE) AS target_day,
       TRY_CAST(nullif(regexp_extract(text, '"uid"\\s*:\\s*(\\d+)', 1), '') AS BIGINT) AS uid
FROM p
"""

STREAM_UNION_COUNTS_SQL = """
SELECT topic, count(*) AS count FROM stream_records WHERE topic IN ('server_logs', 'cp_logs') GROUP BY topic
"""
