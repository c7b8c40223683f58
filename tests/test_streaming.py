"""Streaming jobs: a replay run to completion equals a batch oracle, across restarts too."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from quarry.streaming import jobs
from quarry.streaming.sinks import NO_TYPE
from tests.conftest import assert_same, rows_of
from tests.stores import JsonLinesStore

CASES = [
    (jobs.stream_daily_type_count, jobs.STREAM_DAILY_TYPE_COUNT_SQL),
    (jobs.stream_daily_asset_count, jobs.STREAM_DAILY_ASSET_COUNT_SQL),
    (jobs.daily_message_counts, jobs.DAILY_MESSAGE_COUNTS_SQL),
    (jobs.stream_word_count, jobs.STREAM_WORD_COUNT_SQL),
    (jobs.stream_word_length, jobs.STREAM_WORD_LENGTH_SQL),
    (jobs.word_count_key_values, jobs.WORD_COUNT_KEY_VALUES_SQL),
    (jobs.stream_sliding_count, jobs.STREAM_SLIDING_COUNT_SQL),
    (jobs.stream_expiring_count, jobs.STREAM_EXPIRING_COUNT_SQL),
    (jobs.stream_tumbling_ip_rank, jobs.STREAM_TUMBLING_IP_RANK_SQL),
    (jobs.stream_running_total, jobs.STREAM_RUNNING_TOTAL_SQL),
    (jobs.stream_union_counts, jobs.STREAM_UNION_COUNTS_SQL),
    (jobs.stream_offset_audit, jobs.STREAM_OFFSET_AUDIT_SQL),
    (jobs.server_log_ingest, jobs.SERVER_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def _split_copy(spark, tables, out_dir, parts=3):
    """Copy the record table into a folder of several time-ordered files, for multi-batch replays."""
    recs = spark.read.parquet(f"{tables}/stream_records.parquet")
    folder = os.path.join(out_dir, "stream_records.parquet")
    bounds = recs.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1] + bounds + [float("inf")]
    for i in range(parts):
        recs.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1])).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(out_dir, f"part{i}"))
        os.makedirs(folder, exist_ok=True)
        for f in os.listdir(os.path.join(out_dir, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(out_dir, f"part{i}", f), os.path.join(folder, f"{i:03d}-{f}"))
    return folder


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] is not jobs.daily_message_counts and c[0] not in (
    jobs.stream_tumbling_ip_rank, jobs.stream_running_total)], ids=lambda c: getattr(c, "__name__", ""))
def test_checkpoint_alone_resumes_a_job_and_late_records_count(spark, tables, tmp_path, job, sql):
    folder = _split_copy(spark, tables, str(tmp_path / "src"), parts=2)
    live = tmp_path / "live" / "stream_records.parquet"
    os.makedirs(live)
    for name in [*sorted(os.listdir(folder), reverse=True), None]:  # newest records first, then a run without new ones
        if name:
            shutil.copy(os.path.join(folder, name), live / name)
        result = job(spark, str(tmp_path / "live"), checkpoint=str(tmp_path / "checkpoint"))
    assert_same(result, tables, sql)


def test_ranks_over_several_runs_take_one_shuffle(spark, tmp_path):
    live, first = str(tmp_path / "live"), 1_700_000_000  # a multiple of 20
    runs = [[("1.1.1.1", first), ("1.1.1.1", first), ("2.2.2.2", first + 19), (None, first), ("2.2.2.2", first + 20)],
            [("2.2.2.2", first + 5), ("2.2.2.2", first + 6), ("3.3.3.3", first + 7), ("", first + 21)]]
    for rows in runs:  # the second run updates a window of the first
        spark.createDataFrame(rows, "ip string, time_i long").write.mode("append").parquet(f"{live}/bid_requests.parquet")
        ranks = jobs.stream_tumbling_ip_rank(spark, live, checkpoint=str(tmp_path / "checkpoint"))
    found = sorted((r["start"] - first, r["rank"], r["ip"], r["hits"])
                   for r in ranks.withColumn("start", F.unix_timestamp("window_start")).collect())
    assert found == [(0, 1, "2.2.2.2", 3), (0, 2, "1.1.1.1", 2), (0, 3, "3.3.3.3", 1), (20, 1, "", 1), (20, 2, "2.2.2.2", 1)]
    assert ranks._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_restart_gives_no_loss_or_double_count(spark, tables, tmp_path):
    src = str(tmp_path / "src")
    folder = _split_copy(spark, tables, src)
    files = sorted(os.listdir(folder))
    live = str(tmp_path / "live")
    live_table = os.path.join(live, "stream_records.parquet")
    os.makedirs(live_table)
    ck, out, table = str(tmp_path / "ck"), str(tmp_path / "out"), str(tmp_path / "table")
    for f in files:  # each restart sees one more file, like a topic that keeps growing
        shutil.copy(os.path.join(folder, f), os.path.join(live_table, f))
        counts = jobs.stream_word_count(spark, live, checkpoint=ck, output=out)
        ingested = jobs.server_log_ingest(spark, live, table=table, checkpoint=ck + "-ingest")
    assert_same(counts, tables, jobs.STREAM_WORD_COUNT_SQL)
    assert_same(ingested, tables, jobs.SERVER_LOG_INGEST_SQL)
    audit = jobs.stream_offset_audit(spark, live, max_files_per_trigger=1)
    assert_same(audit, tables, jobs.STREAM_OFFSET_AUDIT_SQL)


def test_hash_sink_holds_totals(spark, tables, tmp_path):
    store = str(tmp_path / "store")
    counts = {(r["type"], r["target_day"]): r["count"]
              for r in jobs.daily_message_counts(spark, tables, client_factory=lambda: JsonLinesStore(store)).collect()}
    hashes, _ = JsonLinesStore.replay(store)
    for (typ, day), n in counts.items():
        name = "type_count_" + (day.strftime("%Y-%m-%d") if day else "unknown")
        assert hashes[name][NO_TYPE if typ is None else typ].split(":")[1] == str(n)


def test_key_value_sink(spark, tables, tmp_path):
    store = str(tmp_path / "kv")
    got = rows_of(jobs.word_count_key_values(spark, tables, client_factory=lambda: JsonLinesStore(store)))
    _, strings = JsonLinesStore.replay(store)
    assert sorted(strings.items()) == sorted(got)
