"""Anomaly detection: profiles, scores, histogram and blocklists against DuckDB."""

from __future__ import annotations

import contextlib
import io
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import anomaly
from tests.conftest import assert_same, sql_rows


def test_device_profile_matches_sql(spark, tables):
    assert_same(anomaly.device_traffic_profile(spark, tables), tables, anomaly.DEVICE_TRAFFIC_PROFILE_SQL)


def test_ip_profile_matches_sql(spark, tables):
    assert_same(anomaly.ip_traffic_profile(spark, tables), tables, anomaly.IP_TRAFFIC_PROFILE_SQL)


def test_profiles_on_odd_rows(spark, odd_tables):
    assert_same(anomaly.device_traffic_profile(spark, odd_tables), odd_tables, anomaly.DEVICE_TRAFFIC_PROFILE_SQL)
    assert_same(anomaly.ip_traffic_profile(spark, odd_tables), odd_tables, anomaly.IP_TRAFFIC_PROFILE_SQL)


def test_scores_match_sql(spark, tables):
    assert_same(anomaly.device_anomaly_scores(spark, tables).select("device", "log_score", "probability"),
                tables, anomaly.DEVICE_ANOMALY_SCORES_SQL)
    assert_same(anomaly.ip_anomaly_scores(spark, tables), tables, anomaly.IP_ANOMALY_SCORES_SQL)


def test_least_typical_and_histogram(spark, tables):
    assert_same(anomaly.least_typical_devices(spark, tables), tables, anomaly.LEAST_TYPICAL_DEVICES_SQL)
    assert_same(anomaly.device_score_histogram(spark, tables), tables, anomaly.SCORE_HISTOGRAM_SQL)


def test_blocklists(spark, tables):
    assert_same(anomaly.scored_blocklist(spark, tables), tables, anomaly.SCORE_BLOCKLIST_SQL)
    assert_same(anomaly.ruled_blocklist(spark, tables), tables, anomaly.RULE_BLOCKLIST_SQL)


def test_hour_mask_and_histogram_edges(spark):
    req = spark.createDataFrame(
        [("d-1", "1.1.1.1", 0, h) for h in (0, 3, 3, 23)], "device string, ip string, day int, hour int")
    prof = anomaly.ip_profile(req.withColumn("day", F.date_from_unix_date("day")))
    assert prof.first()["hour_mask"] == 8388617
    scores = spark.createDataFrame([(str(i), p) for i, p in enumerate([0.0, 0.25, 0.26, 1.0])],
                                   "device string, probability double")
    hist = {r["upper_edge"]: r["count"] for r in anomaly.score_histogram(scores, 4).collect()}
    assert hist == {1.0: 1, 0.5: 1, 0.25: 2}


def test_constant_feature_is_ignored(spark):
    prof = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 4.0, 5.0)], "k string, x double, c double")
    rows = anomaly.gaussian_scores(prof, "k", ["x", "c"]).collect()
    assert all(r["log_score"] == r["log_score"] and abs(r["log_score"]) < 1e6 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_devices_within_bounds(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r["ip"], r["day"]): (r["requests"], r["devices"])
           for r in anomaly.approx_devices_per_ip(spark, tables).collect()}
    want = sql_rows(tables, anomaly.APPROX_DEVICES_PER_IP_EXACT_SQL)
    assert len(got) == len(want)
    close = 0
    for ip, day, requests, devices in want:
        g = got[(ip, day)]
        assert g[0] == requests
        assert abs(g[1] - devices) <= 0.1 * devices
        close += abs(g[1] - devices) <= 0.05 * devices
    assert close >= 0.95 * len(want)


def test_publish_replaces_partition(spark, tables, tmp_path):
    out = str(tmp_path / "device_status")
    anomaly.device_traffic_profile(spark, tables, day_to="20240301", publish_to=out)
    anomaly.device_traffic_profile(spark, tables, day_to="20240302", publish_to=out)
    first = spark.read.parquet(out).where("d = 20240301").count()
    anomaly.device_traffic_profile(spark, tables, day_to="20240301", publish_to=out)
    assert spark.read.parquet(out).where("d = 20240301").count() == first
    assert sorted(os.listdir(out)) == ["d=20240301", "d=20240302"]


def test_daily_job_end_to_end(spark, tables, tmp_path):
    out = str(tmp_path / "daily")
    keys = anomaly.traffic_blocklist_daily(spark, tables, publish_to=out).collect()
    for r in keys:
        assert r["reasons"] == sorted(set(r["reasons"]))
    for sub in ("device_status", "ip_status", "detection", "sections", "score_keys", "rule_keys", "rule_evidence"):
        assert os.path.isdir(os.path.join(out, sub))


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_approx_floor_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r["width"], r["height"]): r for r in anomaly.approx_floor_quantiles(spark, folder).collect()}
    bids = pd.read_parquet(f"{folder}/bid_requests.parquet", columns=["width", "height", "bid_floor"]).dropna()
    groups = {k: np.sort(g["bid_floor"].to_numpy()) for k, g in bids.groupby(["width", "height"])}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n = len(values)
        assert got[key]["requests"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = got[key][col]
            lo = np.searchsorted(values, x, side="left") + 1
            hi = np.searchsorted(values, x, side="right")
            assert lo <= hi, (key, col, x)
            want = math.ceil(q * n)
            assert lo - 0.01 * n <= want <= hi + 0.01 * n, (key, col, x, lo, hi, want)


def test_day_range_reaches_the_scan(spark, tables):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        anomaly.device_traffic_profile(spark, tables, day_from="20240302", day_to="20240305").explain("formatted")
    plan = out.getvalue()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(d,20240302)" in p and "LessThanOrEqual(d,20240305)" in p
                          for p in pushed)
    schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and not any(",ua:" in s or "<ua:" in s or "bid_floor" in s for s in schemas)
