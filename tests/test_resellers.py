"""Reseller reports against DuckDB on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import resellers as r
from tests.conftest import assert_same

CASES = [
    (r.agent_snapshot_job, r.AGENT_SNAPSHOT_SQL),
    (r.transfer_ledger_job, r.TRANSFER_LEDGER_SQL),
    (r.paid_orders_job, r.PAID_ORDERS_SQL),
    (r.agent_lifetime_kpis, r.AGENT_LIFETIME_KPIS_SQL),
    (r.agent_daily_kpis, r.AGENT_DAILY_KPIS_SQL),
    (r.agent_trailing_kpis, r.AGENT_TRAILING_KPIS_SQL),
    (r.agent_detail_fact, r.AGENT_DETAIL_FACT_SQL),
    (r.agent_activity_by_day, r.AGENT_ACTIVITY_BY_DAY_SQL),
    (r.agent_region_kpis, r.AGENT_REGION_KPIS_SQL),
    (r.agent_recency_segments, r.AGENT_RECENCY_SEGMENTS_SQL),
    (r.balance_by_recency_job, r.BALANCE_BY_RECENCY_SQL),
    (r.balance_distribution_job, r.BALANCE_DISTRIBUTION_SQL),
    (r.activity_by_channel_job, r.ACTIVITY_BY_CHANNEL_SQL),
    (r.group_churn_job, r.GROUP_CHURN_SQL),
    (r.agent_cells_export, r.AGENT_CELLS_EXPORT_SQL),
    (r.agent_cells_upsert, r.AGENT_CELLS_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_date_dim_id():
    assert r.date_dim_id("20180101") == 732
    assert r.date_dim_id("20240318") == 3000


def test_group_churn_rule(spark):
    groups = spark.createDataFrame(
        [(f"g{i}", "2024-01-01 00:00:00", "-", "2024-01-01 00:00:00", "a") for i in range(4)],
        "qun_id string, tijiao_time string, shenhe_time string, dabiao_time string, agent_id string")
    # (days, age) of (30,30), (30,31), (31,1), (31,2) relative to 2024-01-01
    base = dt.date(2024, 1, 1)
    last = {"g0": 30, "g1": 30, "g2": 31, "g3": 31}
    act = spark.createDataFrame([(g, (base + dt.timedelta(days=d)).strftime("%Y/%-m/%-d"), 1) for g, d in last.items()],
                                "qun_id string, day string, newbarnum int")
    kept_30 = {x["qun_id"] for x in r.group_churn(groups.where("qun_id IN ('g0','g1')"), act, base + dt.timedelta(30)).collect()}
    kept_31 = {x["qun_id"] for x in r.group_churn(groups.where("qun_id = 'g1'"), act, base + dt.timedelta(31)).collect()}
    kept_1 = {x["qun_id"] for x in r.group_churn(groups.where("qun_id IN ('g2','g3')"), act, base + dt.timedelta(1)).collect()}
    kept_2 = {x["qun_id"] for x in r.group_churn(groups.where("qun_id = 'g3'"), act, base + dt.timedelta(2)).collect()}
    assert kept_30 == set() and kept_31 == {"g1"} and kept_1 == set() and kept_2 == {"g3"}


def test_cell_upsert_is_idempotent(spark, tables, tmp_path):
    store = str(tmp_path / "cells")
    first = r.agent_cells_upsert(spark, tables, store=store)
    n_files = len(list((tmp_path / "cells").glob("*.parquet")))
    again = r.agent_cells_upsert(spark, tables, store=store)
    assert sorted(first.collect()) == sorted(again.collect())
    assert spark.read.parquet(store).count() == first.count()
    assert len(list((tmp_path / "cells").glob("*.parquet"))) >= n_files


def test_fact_audit_finds_agents_of_one_side(spark, tables, tmp_path):
    day = r._Inputs(spark, tables, None).day
    assert r.agent_fact_audit(spark, tables, fact_day=day).count() == 0
    rows = {(x.agent_id, x.server_code): (x.stored_count, x.recomputed_count)
            for x in r.agent_fact_audit(spark, tables, facts=str(tmp_path / "facts")).collect()}
    old = (dt.datetime.strptime(day, "%Y%m%d") - dt.timedelta(7)).strftime("%Y%m%d")
    then, now = ({(x.agent_id, x.server_code): x.charge_count for x in r.agent_detail_fact(spark, tables, d).collect() if x.charge_count}
                 for d in (old, day))
    assert rows == {k: (then.get(k), now.get(k)) for k in then.keys() ^ now.keys()}


def test_daily_report_holds_every_figure_and_reruns(spark, tables, tmp_path):
    root = str(tmp_path / "report")
    for _ in range(2):
        report = {(x.server_code, x.period, x.measure): x.value for x in r.reseller_daily_report(spark, tables, publish_to=root).collect()}
    expected = {}
    for period, job in (("all", r.agent_lifetime_kpis), ("day", r.agent_daily_kpis), ("week", r.agent_trailing_kpis)):
        for row in job(spark, tables).collect():
            expected |= {(row.server_code, period, k): v for k, v in row.asDict().items() if k != "server_code"}
    assert report == expected
    assert spark.read.parquet(f"{root}/report").count() == len(expected)
    assert spark.read.parquet(f"{root}/region_kpis").count() == r.agent_region_kpis(spark, tables).count()
