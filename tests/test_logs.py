"""Log, message and click-path jobs against DuckDB, plus round trips of their outputs."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import logs
from tests.conftest import data_dir, rows_of


def test_access_stats_null_group(spark):
    # Made-up access lines for the test: a quoted "-" user, a bare - user and a malformed line.
    lines = spark.createDataFrame([
        ("/a", '1.2.3.4 - "-" [01/Mar/2024:10:00:00 +0800] "GET / HTTP/1.1" 200 315 "r" "ua"'),
        ("/a", '1.2.3.4 - - [01/Mar/2024:10:00:00 +0800] "GET / HTTP/1.1" 200 306 "r" "ua"'),
        ("/a", 'garbage line'),
    ], "path string, line string")
    got = {(r["ip"], r["user"], r["request"]): (r["requests"], r["bytes"]) for r in logs.access_log_stats(lines).collect()}
    assert got == {(None, None, None): (2, 315), ("1.2.3.4", "-", "GET / HTTP/1.1"): (1, 306)}


def test_ingest_partitions_and_quarantine(spark, tables, tmp_path):
    out, bad = str(tmp_path / "calls"), str(tmp_path / "bad")
    good = logs.call_record_ingest(spark, tables, publish_to=out, quarantine_to=bad)
    total = spark.read.parquet(tables + "/log_lines.parquet").where(F.col("path").startswith("/logs/calls/")).count()
    assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() == total
    assert good.count() == spark.read.parquet(out).count()
    out2, bad2 = str(tmp_path / "access"), str(tmp_path / "bad2")
    logs.access_log_ingest(spark, tables, publish_to=out2, quarantine_to=bad2)
    total2 = spark.read.parquet(tables + "/log_lines.parquet").where(F.col("path").startswith(logs.ACCESS_PREFIX)).count()
    assert spark.read.parquet(out2).count() + spark.read.parquet(bad2).count() == total2


@pytest.mark.parametrize("job,prefix", [(logs.call_record_ingest, logs.CALLS_PREFIX), (logs.access_log_ingest, logs.ACCESS_PREFIX)])
def test_each_day_replaces_only_its_own_quarantine(spark, tmp_path, job, prefix):
    def ingest(run, *rows):
        folder = str(tmp_path / str(run))
        spark.createDataFrame([(f"{prefix}{day}/a.log", line) for day, line in rows], "path string, line string") \
            .write.parquet(f"{folder}/log_lines.parquet")
        job(spark, folder, quarantine_to=bad)
        return sorted((str(r.day), r.line) for r in spark.read.parquet(bad).collect())

    bad = str(tmp_path / "bad")
    good = '1.2.3.4 - - [01/Mar/2024:00:00:00 +0000] "GET /" 200 1 "-" "-"' if job is logs.access_log_ingest else \
        "|".join(["r", "20240301", "s", "1", "t", "a", "b", "", "", "", "2024-03-01 00:00:00", "2024-03-01 00:00:01", "1", *["x"] * 12])
    first = ingest(1, ("20240301", "bad 1"), ("20240302", good))
    both = ingest(2, ("20240302", "bad 2"))
    assert first == [("2024-03-01", "bad 1")] and both == [*first, ("2024-03-02", "bad 2")]
    assert ingest(3, ("20240301", "bad 1")) == both
    assert ingest(4, ("20240302", good)) == first


def test_slot_routing_writes_each_line_once(spark, tables, tmp_path):
    out = str(tmp_path / "slots")
    counts = {(r["day"], r["slot"]): r["lines"] for r in logs.call_slot_routing(spark, tables, publish_to=out).collect()}
    written = spark.read.text(out).groupBy("day", "slot").count().collect()
    assert sum(r["count"] for r in written) == sum(counts.values())


def test_compaction_keeps_lines(spark, tmp_path):
    out, tables = str(tmp_path / "compact"), data_dir("sf0.01")
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    for block_mb in (0.01, 128):  # the second run replaces the files of the first
        plan = logs.log_compaction(spark, tables, day=dt.date(2024, 3, 2), block_mb=block_mb, publish_to=out).collect()
        for row in plan:
            day = row["day"]
            folder = os.path.join(out, f"day={day}", f"log_type={row['log_type']}")
            assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == row["files"]
            own = lines.where(F.col("path").startswith(f"/logs/{row['log_type']}/") & F.col("path").contains(day.strftime("%Y%m%d")))
            assert rows_of(spark.read.text(folder)) == rows_of(own.select("line"))
        assert block_mb == 128 or max(r["files"] for r in plan) > 1
    assert os.listdir(out) == [f"day={day}"]


def test_access_lines_are_matched_once(spark, tables):
    plan = logs.access_log_stats_job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") == plan.count("regexp_replace(") == 1


def test_dedup_overwrites_only_present_days(spark, tables, tmp_path):
    out = str(tmp_path / "bids")
    spark.createDataFrame([(1, "19990101")], "request_id bigint, d string").write.partitionBy("d").parquet(out)
    logs.bid_request_dedup(spark, tables, publish_to=out)
    logs.bid_request_dedup(spark, tables, publish_to=out)
    df = spark.read.parquet(out)
    assert df.where("d = 19990101").count() == 1
    assert df.where("d <> 19990101").count() == df.where("d <> 19990101").select("request_id").distinct().count()
