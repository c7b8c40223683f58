"""Reseller (card agent) reporting: snapshots, ledgers, KPIs, segments and churn.

An agent is keyed by ``(agent_id, server_code)``: the id as decimal text and
the game server it sells on.  Agents buy cards (``card_orders``), are charged
cards (``card_charges``) and pass cards to sub-agents (``card_transfers``).
``agent_days`` holds one snapshot row per agent and day.

Every report is a set of per-agent aggregates joined to one day's snapshot:
facts are reduced to one row per agent *before* the join, so the join and the
final per-server grouping only move per-agent rows, never raw facts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day, parse_utc, utc_date
from quarry.operators.relational import global_positions, latest_per_key
from quarry.sinks.files import overwrite_partitions, partition_path, replace_partition
from quarry.sources.tables import read_table, table_if_exists
from quarry.storage import new_work_dir

AGENT_KEY = ["agent_id", "server_code"]
DATE_DIM_START = dt.date(2016, 1, 1)


def _day(s: str) -> dt.date:
    return dt.datetime.strptime(s, "%Y%m%d").date()


def _epoch(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def latest_snapshot_day(agent_days: DataFrame) -> str:
    return agent_days.agg(F.max("target_day")).first()[0]


def first_snapshot_day(agent_days: DataFrame) -> str:
    return agent_days.agg(F.min("target_day")).first()[0]


# ---------------------------------------------------------------- operators

def agent_snapshot(agent_days: DataFrame, day: str) -> DataFrame:
    """Agents of one day created before that day ends, with their region as stored."""
    end = _epoch(_day(day) + dt.timedelta(days=1))
    created = parse_utc("createtime")
    return agent_days.where((F.col("target_day") == day) & (F.unix_seconds(created) < end)).select(
        F.col("agentid").cast("string").alias("agent_id"), F.col("servercode").alias("server_code"),
        F.col("createusertype").alias("create_user_type"), "province", "city", "district", "enable",
        F.col("createtime").alias("create_time"), "remain").distinct()


def transfer_ledger(charges: DataFrame, transfers: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Card movements up to ``day``: type 0 agent charges, 1 sub-agent transfers, 2 gift orders."""
    cols = ["charge_type", "agent_id", "server_code", "card_num", "target_day"]
    t0 = charges.where((F.col("target_day") <= day) & (F.col("chargetype") == 1) & (F.col("chargertype") == "A")) \
        .select(F.lit(0).alias("charge_type"), F.col("chargeuser").alias("agent_id"),
                F.col("servercode").alias("server_code"), F.abs("cardnum").cast("bigint").alias("card_num"),
                "target_day")
    t1 = transfers.where(F.col("target_day") <= day).select(
        F.lit(1).alias("charge_type"), "agent_id", "server_code", F.abs("card_num").cast("bigint").alias("card_num"),
        "target_day")
    t2 = orders.where((F.col("target_day") <= day) & (F.col("buyway") == "G")).select(
        F.lit(2).alias("charge_type"), F.col("agentid").cast("string").alias("agent_id"),
        F.col("servercode").alias("server_code"), F.abs("cardnum").cast("bigint").alias("card_num"), "target_day")
    return t0.select(*cols).unionByName(t1.select(*cols)).unionByName(t2.select(*cols))


def paid_order_rows(orders: DataFrame, day: str) -> DataFrame:
    """Online-paid orders by V players up to ``day``, keyed like agents."""
    return orders.where((F.col("target_day") <= day) & (F.col("playertype") == "V")
                        & F.col("buyway").isin("ONPAY", "ONPAY_DO")).select(
        "order_id", F.col("agentid").cast("string").alias("agent_id"), F.col("servercode").alias("server_code"),
        F.col("diamondcount").alias("money"), F.col("cardnum").alias("cards"), "target_day")


def paid_orders(orders: DataFrame, snapshot: DataFrame, day: str) -> DataFrame:
    """Paid orders of known agents with the agents' attributes."""
    attrs = snapshot.select(*AGENT_KEY, "create_user_type", "province", "city", "district", "enable", "create_time")
    rows = paid_order_rows(orders, day)
    return rows.join(attrs, AGENT_KEY).select(*rows.columns, *attrs.columns[2:])


def _order_facts(orders: DataFrame, day: str, since: str | None = None, only_day: bool = False) -> DataFrame:
    rows = paid_order_rows(orders, day)
    if only_day:
        rows = rows.where(F.col("target_day") == day)
    if since:
        rows = rows.where(F.col("target_day") >= since)
    return rows.groupBy(*AGENT_KEY).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cards").alias("cards"), F.sum("money").alias("money"),
        F.min("target_day").alias("order_first"))


def _ledger_facts(ledger: DataFrame, day: str | None = None, since: str | None = None) -> DataFrame:
    rows = ledger
    if day:
        rows = rows.where(F.col("target_day") == day)
    if since:
        rows = rows.where(F.col("target_day") >= since)
    return rows.groupBy(*AGENT_KEY).agg(
        F.count(F.lit(1)).alias("moves"), F.min("target_day").alias("charge_first"),
        *[F.sum(F.when(F.col("charge_type") == t, F.col("card_num"))).alias(f"cards_type{t}") for t in (0, 1, 2)])


def lifetime_kpis(snapshot: DataFrame, orders: DataFrame, ledger: DataFrame, day: str) -> DataFrame:
    """Counts of all, paying, repeat-paying, disabled, transferring and active agents per server."""
    facts = snapshot.select(*AGENT_KEY, "enable") \
        .join(_order_facts(orders, day), AGENT_KEY, "left").join(_ledger_facts(ledger), AGENT_KEY, "left")
    paying, moving = F.col("orders") > 0, F.col("moves") > 0
    return facts.groupBy("server_code").agg(
        F.count(F.lit(1)).alias("all_agents"), _count_if(paying).alias("paying_agents"),
        _count_if(F.col("orders") > 1).alias("repeat_paying_agents"),
        _count_if(F.col("enable") == "N").alias("disabled_agents"),
        _count_if(moving).alias("transferring_agents"),
        _count_if(F.coalesce(paying, F.lit(False)) | F.coalesce(moving, F.lit(False))).alias("active_agents"))


def daily_kpis(snapshot: DataFrame, orders: DataFrame, ledger: DataFrame, day: str) -> DataFrame:
    """One day's orders, cards, money, card movements and new agents per server."""
    is_new = utc_date(parse_utc("create_time")) == F.lit(_day(day))
    facts = snapshot.select(*AGENT_KEY, is_new.alias("is_new")) \
        .join(_order_facts(orders, day, only_day=True), AGENT_KEY, "left") \
        .join(_ledger_facts(ledger, day=day), AGENT_KEY, "left")
    z = F.lit(0).cast("bigint")
    return facts.groupBy("server_code").agg(
        F.coalesce(F.sum("orders"), z).alias("orders"), F.coalesce(F.sum("cards"), z).cast("bigint").alias("cards"),
        F.coalesce(F.sum("money"), z).cast("bigint").alias("money"),
        _count_if(F.col("orders") > 0).alias("paying_agents"),
        *[F.coalesce(F.sum(f"cards_type{t}"), z).cast("bigint").alias(f"cards_type{t}") for t in (0, 1, 2)],
        _count_if(F.col("moves") > 0).alias("transferring_agents"),
        _count_if(F.col("is_new")).alias("new_agents"),
        _count_if(F.col("is_new") & (F.col("orders") > 0)).alias("new_paying_agents"))


def trailing_kpis(snapshot: DataFrame, orders: DataFrame, ledger: DataFrame, day: str, n: int = 7) -> DataFrame:
    """Distinct ordering, transferring and active agents in the ``n`` days ending on ``day``."""
    since = (_day(day) - dt.timedelta(days=n - 1)).strftime("%Y%m%d")
    facts = snapshot.select(*AGENT_KEY) \
        .join(_order_facts(orders, day, since=since), AGENT_KEY, "left") \
        .join(_ledger_facts(ledger, since=since), AGENT_KEY, "left")
    ordering, moving = F.col("orders") > 0, F.col("moves") > 0
    return facts.groupBy("server_code").agg(
        _count_if(ordering).alias("ordering_agents"), _count_if(moving).alias("transferring_agents"),
        _count_if(F.coalesce(ordering, F.lit(False)) | F.coalesce(moving, F.lit(False))).alias("active_agents"))


def date_dim_id(day: str) -> int:
    """Days from 2016-01-01 to ``day`` plus one: the date dimension's key."""
    return (_day(day) - DATE_DIM_START).days + 1


def detail_fact(snapshot: DataFrame, orders: DataFrame, ledger: DataFrame, day: str) -> DataFrame:
    """Per agent: attributes, first order and first movement days, and lifetime counts."""
    facts = snapshot.join(_order_facts(orders, day), AGENT_KEY, "left").join(_ledger_facts(ledger), AGENT_KEY, "left")
    z = F.lit(0).cast("bigint")
    return facts.select(
        F.lit(date_dim_id(day)).cast("int").alias("date_dim_id"), *AGENT_KEY, "create_user_type", "province", "city",
        "district", "enable", "create_time", parse_day("order_first").alias("order_first_day"),
        parse_day("charge_first").alias("charge_first_day"),
        F.coalesce(F.col("orders"), z).alias("order_count"), F.coalesce(F.col("moves"), z).alias("charge_count"))


def activity_by_day(snapshot: DataFrame, orders: DataFrame, ledger: DataFrame, day: str) -> DataFrame:
    """Paid orders and card movements of every agent on every day that has any."""
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    paid = paid_order_rows(orders, day).select(*AGENT_KEY, "target_day", one.alias("order_count"), "money", "cards",
                                               z.alias("charge_count"), z.alias("moved_cards"))
    moved = ledger.select(*AGENT_KEY, "target_day", z.alias("order_count"), z.alias("money"), z.alias("cards"),
                          one.alias("charge_count"), F.col("card_num").alias("moved_cards"))
    rows = paid.unionByName(moved).join(snapshot.select(*AGENT_KEY).distinct(), AGENT_KEY, "left_semi")
    dim = (F.datediff(parse_day("target_day"), F.lit(DATE_DIM_START)) + 1).cast("int").alias("date_dim_id")
    sums = [F.coalesce(F.sum(c), z).cast("bigint").alias(c) for c in ("order_count", "money", "cards", "charge_count", "moved_cards")]
    return rows.groupBy(dim, "target_day", *AGENT_KEY).agg(*sums)


def fact_mismatches(fact: DataFrame, snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transferring agents that only the stored detail fact or only its recomputation has."""
    now = _ledger_facts(ledger).join(snapshot.select(*AGENT_KEY).distinct(), AGENT_KEY, "left_semi")
    return fact.where(F.col("charge_count") > 0).select(*AGENT_KEY, F.col("charge_count").alias("stored_count")).join(
        now.select(*AGENT_KEY, F.col("moves").alias("recomputed_count")), AGENT_KEY, "full").where(
        F.col("stored_count").isNull() | F.col("recomputed_count").isNull())


def kpi_report(**periods: DataFrame) -> DataFrame:
    """KPI tables with a row per server as rows (server_code, period, measure, value)."""
    parts = [kpis.select("server_code", F.lit(period).alias("period"), *[F.col(c).cast("bigint") for c in kpis.columns[1:]])
             .unpivot(["server_code", "period"], kpis.columns[1:], "measure", "value") for period, kpis in periods.items()]
    return reduce(DataFrame.unionByName, parts)


def region_kpis(detail: DataFrame, day: str) -> DataFrame:
    """New and cumulative agent counts per server, creator type and region."""
    d = F.lit(_day(day))
    created_today = utc_date(parse_utc("create_time")) == d
    first_pay = F.col("order_first_day") == d
    first_move = F.col("charge_first_day") == d
    return detail.groupBy("server_code", "create_user_type", "province", "city", "district").agg(
        _count_if(created_today).alias("new_agents"),
        _count_if(created_today & first_pay).alias("new_valid"),
        _count_if(F.coalesce(first_pay, F.lit(False)) | F.coalesce(first_move, F.lit(False))).alias("new_active"),
        _count_if(first_pay).alias("first_pay"),
        F.count(F.lit(1)).alias("all_agents"),
        _count_if(F.col("order_count") > 0).alias("all_valid"),
        _count_if(F.col("enable").isNotNull() & (F.col("enable") != "Y")).alias("all_not_able"),
        _count_if(F.col("order_count") > 1).alias("all_second_pay"),
        _count_if(F.col("charge_count") > 0).alias("all_charge"),
        _count_if((F.col("order_count") > 0) | (F.col("charge_count") > 0)).alias("all_active"))


def activity_rows(charges: DataFrame, orders: DataFrame, from_day: str, day: str) -> DataFrame:
    """Charge and order rows as ``(agent_id, server_code, target_day)`` within a day range."""
    c = charges.select(F.col("chargeuser").alias("agent_id"), F.col("servercode").alias("server_code"), "target_day")
    o = orders.select(F.col("agentid").cast("string").alias("agent_id"), F.col("servercode").alias("server_code"),
                      "target_day")
    return c.unionByName(o).where(F.col("target_day").between(from_day, day))


def recency_segments(snapshot: DataFrame, activity: DataFrame, day: str) -> DataFrame:
    """Agents per server, recency segment (0 active on ``day``, 1 earlier, 2 never) and balance."""
    last = activity.groupBy(*AGENT_KEY).agg(F.max("target_day").alias("last_day"))
    seg = F.when(F.col("last_day") == day, 0).when(F.col("last_day").isNotNull(), 1).otherwise(2)
    return snapshot.select(*AGENT_KEY, "remain").join(last, AGENT_KEY, "left") \
        .groupBy("server_code", seg.alias("segment"), "remain") \
        .agg(F.count_distinct("agent_id").alias("agents"))


def balance_by_recency(segments: DataFrame) -> DataFrame:
    """Cards held per server and segment: ``sum(remain * agents)``."""
    return segments.groupBy("server_code", "segment").agg(
        F.coalesce(F.sum(F.col("remain").cast("bigint") * F.col("agents")), F.lit(0).cast("bigint")).alias("cards"),
        F.sum("agents").alias("agents"))


def balance_distribution(snapshot: DataFrame, activity: DataFrame) -> DataFrame:
    """Balances per server among active agents, counted by activity rows and by agents."""
    per_agent = activity.groupBy(*AGENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return snapshot.select(*AGENT_KEY, "remain").join(per_agent, AGENT_KEY) \
        .groupBy("server_code", "remain").agg(F.sum("n").alias("activity_rows"),
                                              F.count_distinct("agent_id").alias("agents"))


def activity_by_channel(charges: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """One day's charges per charge type and paid-or-V orders per channel and player type."""
    c = charges.where(F.col("target_day") == day).groupBy(F.col("chargetype").alias("charge_type")) \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("charge").alias("kind"), "charge_type", F.lit(None).cast("string").alias("buyway"),
                F.lit(None).cast("string").alias("playertype"), "rows")
    o = orders.where((F.col("target_day") == day) & ((F.col("diamondcount") > 0) | (F.col("playertype") == "V"))) \
        .groupBy("buyway", "playertype").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("order").alias("kind"), F.lit(None).cast("int").alias("charge_type"), "buyway", "playertype",
                "rows")
    return c.unionByName(o)


def group_churn(groups: DataFrame, activity: DataFrame, as_of: dt.date | None = None, horizon: int = 30) -> DataFrame:
    """Chat groups whose last activity, measured from qualification, marks them at risk."""
    def t(c):
        return parse_utc(F.when(F.col(c) != "-", F.col(c)))
    submit = F.coalesce(t("tijiao_time"), t("shenhe_time"))
    qualify = F.coalesce(t("dabiao_time"), submit + F.expr("make_dt_interval(5)"))
    g = groups.distinct().select("qun_id", "agent_id", qualify.alias("qualify_time"))
    act = activity.select("qun_id", parse_day("day", "yyyy/M/d").alias("act_day"), "newbarnum") \
        .where(F.col("act_day").isNotNull()).join(g.select("qun_id"), "qun_id", "left_semi")
    if as_of is None:
        as_of = act.agg(F.max("act_day")).first()[0]
    last = act.groupBy("qun_id").agg(F.max_by(F.struct("act_day", "newbarnum"),
                                              F.struct("act_day", F.coalesce("newbarnum", F.lit(-(2 ** 31))))).alias("b"))
    q = utc_date("qualify_time")
    j = g.join(last, "qun_id").select(
        "qun_id", "agent_id", "qualify_time", F.col("b.act_day").alias("last_day"), F.col("b.newbarnum").alias("newbarnum"),
        F.datediff(F.col("b.act_day"), q).alias("days"), F.datediff(F.lit(as_of), q).alias("age"))
    keep = ((F.col("days") <= horizon) & (F.col("age") > horizon)) | ((F.col("days") > horizon) & (F.col("age") > 1))
    return j.where(keep)


SNAPSHOT_CELL_COLUMNS = ["create_user_type", "province", "city", "district", "enable", "create_time", "remain"]
PUT_CELL_COLUMNS = ["createusertype", "enable", "createtime", "remain", "province", "city", "district"]


def _cells(df: DataFrame, row_key: Column, columns: list[str], family: str, extra: list[str] = ()) -> DataFrame:
    stacked = df.select(row_key.alias("row_key"), *extra, F.explode(F.array(*[
        F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell"))
    return stacked.where(F.col("cell.value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("cell.qualifier").alias("qualifier"),
        F.col("cell.value").alias("value"), *extra)


def export_sorted_cells(snapshot: DataFrame, family: str = "info") -> DataFrame:
    """Snapshot rows unpivoted to cells, numbered in (row_key, family, qualifier) byte order."""
    cells = _cells(snapshot, F.concat_ws(":", "server_code", "agent_id"), SNAPSHOT_CELL_COLUMNS, family)
    return global_positions(cells, ["row_key", "family", "qualifier"])


def snapshot_puts(agent_days: DataFrame, family: str = "info") -> DataFrame:
    """Each snapshot row as puts at version ``target_day``; null columns put nothing."""
    keyed = agent_days.withColumn("version", F.col("target_day"))
    return _cells(keyed, F.concat(F.col("servercode"), F.lit(":"), F.col("agentid").cast("string")),
                  PUT_CELL_COLUMNS, family, extra=["version"])


def merge_cells(*cell_sets: DataFrame) -> DataFrame:
    """Latest put per cell; repeated puts and reordering give the same result."""
    union = cell_sets[0]
    for c in cell_sets[1:]:
        union = union.unionByName(c)
    return latest_per_key(union, ["row_key", "family", "qualifier"], ["version", "value"])


def upsert_cells(store_path: str, puts: DataFrame) -> DataFrame:
    """Append to a cell store only the puts that change a cell; rerunning appends nothing.

    The store is a log of cell versions: existing files are never rewritten,
    and reading it through ``merge_cells`` gives the current cells.
    """
    incoming = merge_cells(puts)
    stored = table_if_exists(puts.sparkSession, store_path)
    if stored is not None:
        current = merge_cells(stored).select(
            "row_key", "family", "qualifier", F.col("version").alias("_v"), F.col("value").alias("_val"))
        incoming = incoming.join(current, ["row_key", "family", "qualifier"], "left").where(
            F.col("_v").isNull() | (F.col("version") > F.col("_v"))
            | ((F.col("version") == F.col("_v")) & (F.col("value") > F.col("_val")))).drop("_v", "_val")
    incoming.write.mode("append").parquet(store_path)
    return merge_cells(puts.sparkSession.read.parquet(store_path))


# ---------------------------------------------------------------- jobs over the tables

class _Inputs:
    def __init__(self, spark: SparkSession, tables: str, day: str | None):
        self.agent_days = read_table(spark, tables, "agent_days")
        self.orders = read_table(spark, tables, "card_orders")
        self.charges = read_table(spark, tables, "card_charges")
        self.transfers = read_table(spark, tables, "card_transfers")
        self.day = day or latest_snapshot_day(self.agent_days)
        self.snapshot = agent_snapshot(self.agent_days, self.day)

    @property
    def ledger(self) -> DataFrame:
        return transfer_ledger(self.charges, self.transfers, self.orders, self.day)


def transfer_ledger_job(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Card movements up to a day from charges, transfers and gift orders."""
    i = _Inputs(spark, tables, day)
    return i.ledger


def agent_snapshot_job(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """One day's agents created before the day ends, with their region."""
    return _Inputs(spark, tables, day).snapshot


def paid_orders_job(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Online-paid V-player orders up to a day with agent attributes."""
    i = _Inputs(spark, tables, day)
    return paid_orders(i.orders, i.snapshot, i.day)


def agent_lifetime_kpis(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """Lifetime agent counts per server up to a day."""
    i = _Inputs(spark, tables, day)
    return lifetime_kpis(i.snapshot, i.orders, i.ledger, i.day)


def agent_daily_kpis(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """One day's reseller activity per server."""
    i = _Inputs(spark, tables, day)
    return daily_kpis(i.snapshot, i.orders, i.ledger, i.day)


def agent_trailing_kpis(spark: SparkSession, tables: str, day: str | None = None, n: int = 7) -> DataFrame:
    """Distinct ordering, transferring and active agents in the trailing ``n`` days."""
    i = _Inputs(spark, tables, day)
    return trailing_kpis(i.snapshot, i.orders, i.ledger, i.day, n)


def agent_detail_fact(spark: SparkSession, tables: str, day: str | None = None,
                      publish_to: str | None = None) -> DataFrame:
    """Per-agent detail fact for a day; ``publish_to`` replaces its ``date_dim_id`` partition."""
    i = _Inputs(spark, tables, day)
    fact = detail_fact(i.snapshot, i.orders, i.ledger, i.day)
    if publish_to:
        replace_partition(fact, publish_to, {"date_dim_id": date_dim_id(i.day)})
    return fact


def agent_region_kpis(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """New and cumulative agent counts per server, creator type and region."""
    i = _Inputs(spark, tables, day)
    return region_kpis(detail_fact(i.snapshot, i.orders, i.ledger, i.day), i.day)


def _activity(i: _Inputs, from_day: str | None) -> DataFrame:
    return activity_rows(i.charges, i.orders, from_day or first_snapshot_day(i.agent_days), i.day)


def agent_recency_segments(spark: SparkSession, tables: str, day: str | None = None,
                           from_day: str | None = None) -> DataFrame:
    """Agents per server, recency segment and balance."""
    i = _Inputs(spark, tables, day)
    return recency_segments(i.snapshot, _activity(i, from_day), i.day)


def balance_by_recency_job(spark: SparkSession, tables: str, day: str | None = None,
                           from_day: str | None = None) -> DataFrame:
    """Cards held per server and recency segment."""
    return balance_by_recency(agent_recency_segments(spark, tables, day, from_day))


def balance_distribution_job(spark: SparkSession, tables: str, day: str | None = None,
                             from_day: str | None = None) -> DataFrame:
    """Balance distribution among agents with activity."""
    i = _Inputs(spark, tables, day)
    return balance_distribution(i.snapshot, _activity(i, from_day))


def activity_by_channel_job(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """One day's charges by type and orders by channel."""
    i = _Inputs(spark, tables, day)
    return activity_by_channel(i.charges, i.orders, i.day)


def group_churn_job(spark: SparkSession, tables: str, as_of: dt.date | None = None, horizon: int = 30) -> DataFrame:
    """Chat groups at risk of churn."""
    return group_churn(read_table(spark, tables, "agent_groups"), read_table(spark, tables, "group_activity"),
                       as_of, horizon)


def agent_activity_by_day(spark: SparkSession, tables: str, day: str | None = None,
                          publish_to: str | None = None) -> DataFrame:
    """Daily activity fact per agent; ``publish_to`` gets it by ``date_dim_id``, replacing the days it holds."""
    i = _Inputs(spark, tables, day)
    fact = activity_by_day(i.snapshot, i.orders, i.ledger, i.day)
    if publish_to:
        overwrite_partitions(fact, publish_to, ["date_dim_id"])
    return fact


def agent_fact_audit(spark: SparkSession, tables: str, day: str | None = None, fact_day: str | None = None,
                     facts: str | None = None) -> DataFrame:
    """Transferring agents on one side only: the stored fact of ``fact_day`` (default a week before) or ``day`` itself."""
    i = _Inputs(spark, tables, day)
    fact_day = fact_day or (_day(i.day) - dt.timedelta(days=7)).strftime("%Y%m%d")
    facts = facts or new_work_dir(spark, "agent-facts")
    agent_detail_fact(spark, tables, fact_day, facts)
    stored = spark.read.parquet(partition_path(facts, {"date_dim_id": date_dim_id(fact_day)}))
    return fact_mismatches(stored, i.snapshot, i.ledger)


def reseller_daily_report(spark: SparkSession, tables: str, day: str | None = None,
                          publish_to: str | None = None) -> DataFrame:
    """Lifetime, daily and seven-day figures per server in one table.

    ``publish_to`` gets the day's partition of the detail fact, the region KPIs and this report.
    """
    i = _Inputs(spark, tables, day)
    report = kpi_report(all=lifetime_kpis(i.snapshot, i.orders, i.ledger, i.day), day=daily_kpis(i.snapshot, i.orders, i.ledger, i.day),
                        week=trailing_kpis(i.snapshot, i.orders, i.ledger, i.day))
    if publish_to:
        root, part = publish_to.rstrip("/"), {"date_dim_id": date_dim_id(i.day)}
        replace_partition(detail_fact(i.snapshot, i.orders, i.ledger, i.day), f"{root}/agent_detail", part)
        detail = spark.read.parquet(partition_path(f"{root}/agent_detail", part))
        replace_partition(region_kpis(detail, i.day), f"{root}/region_kpis", part)
        replace_partition(report, f"{root}/report", part)
    return report


def agent_cells_export(spark: SparkSession, tables: str, day: str | None = None,
                       publish_to: str | None = None) -> DataFrame:
    """One day's snapshot as globally ordered cells; ``publish_to`` gets files in that order."""
    cells = export_sorted_cells(_Inputs(spark, tables, day).snapshot)
    if publish_to:
        cells.orderBy("position").write.mode("overwrite").parquet(publish_to)
    return cells


def agent_cells_upsert(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """All snapshots merged into a cell store where the latest put of each cell wins."""
    puts = snapshot_puts(read_table(spark, tables, "agent_days"))
    if store:
        return upsert_cells(store, puts)
    return merge_cells(puts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAY_SQL = "(SELECT max(target_day) FROM agent_days)"

AGENT_SNAPSHOT_SQL = f"""
SELECT DISTINCT CAST(agentid AS VARCHAR) AS agent_id, servercode AS server_code, createusertype AS create_user_type,
       province, city, district, enable, createtime AS create_time, remain
FROM agent_days
WHERE target_day = {DAY_SQL}
  AND try_strptime(createtime, '%Y-%m-%d %H:%M:%S') < strptime({DAY_SQL}, '%Y%m%d') + INTERVAL 1 DAY
"""

TRANSFER_LEDGER_SQL = f"""
SELECT 0 AS charge_type, chargeuser AS agent_id, servercode AS server_code, CAST(abs(cardnum) AS BIGINT) AS card_num,
       target_day FROM card_charges
WHERE target_day <= {DAY_SQL} AND chargetype = 1 AND chargertype = 'A'
UNION ALL
SELECT 1, agent_id, server_code, CAST(abs(card_num) AS BIGINT), target_day FROM card_transfers
WHERE target_day <= {DAY_SQL}
UNION ALL
SELECT 2, CAST(agentid AS VARCHAR), servercode, CAST(abs(cardnum) AS BIGINT), target_day FROM card_orders
WHERE target_day <= {DAY_SQL} AND buyway = 'G'
"""

PAID_ROWS_SQL = f"""
SELECT order_id, CAST(agentid AS VARCHAR) AS agent_id, servercode AS server_code, diamondcount AS money,
       cardnum AS cards, target_day FROM card_orders
WHERE target_day <= {DAY_SQL} AND playertype = 'V' AND buyway IN ('ONPAY', 'ONPAY_DO')
"""

PAID_ORDERS_SQL = f"""
SELECT p.order_id, p.agent_id, p.server_code, p.money, p.cards, p.target_day, s.create_user_type, s.province,
       s.city, s.district, s.enable, s.create_time
FROM ({PAID_ROWS_SQL}) p JOIN ({AGENT_SNAPSHOT_SQL}) s USING (agent_id, server_code)
"""

_FACTS_SQL = f"""
WITH s AS ({AGENT_SNAPSHOT_SQL}),
o AS (SELECT agent_id, server_code, count(*) AS orders FROM ({PAID_ROWS_SQL}) GROUP BY ALL),
l AS (SELECT agent_id, server_code, count(*) AS moves FROM ({TRANSFER_LEDGER_SQL}) GROUP BY ALL),
f AS (SELECT s.*, o.orders, l.moves FROM s LEFT JOIN o USING (agent_id, server_code)
      LEFT JOIN l USING (agent_id, server_code))
"""

AGENT_LIFETIME_KPIS_SQL = _FACTS_SQL + """
SELECT server_code, count(*) AS all_agents, count(*) FILTER (orders > 0) AS paying_agents,
       count(*) FILTER (orders > 1) AS repeat_paying_agents, count(*) FILTER (enable = 'N') AS disabled_agents,
       count(*) FILTER (moves > 0) AS transferring_agents,
       count(*) FILTER (coalesce(orders, 0) > 0 OR coalesce(moves, 0) > 0) AS active_agents
FROM f GROUP BY server_code
"""

AGENT_DAILY_KPIS_SQL = f"""
WITH s AS ({AGENT_SNAPSHOT_SQL}),
o AS (SELECT agent_id, server_code, count(*) AS orders, sum(cards) AS cards, sum(money) AS money
      FROM ({PAID_ROWS_SQL}) WHERE target_day = {DAY_SQL} GROUP BY ALL),
l AS (SELECT agent_id, server_code, count(*) AS moves,
             sum(card_num) FILTER (charge_type = 0) AS t0, sum(card_num) FILTER (charge_type = 1) AS t1,
             sum(card_num) FILTER (charge_type = 2) AS t2
      FROM ({TRANSFER_LEDGER_SQL}) WHERE target_day = {DAY_SQL} GROUP BY ALL),
f AS (SELECT s.server_code, CAST(strptime(s.create_time, '%Y-%m-%d %H:%M:%S') AS DATE)
             = CAST(strptime({DAY_SQL}, '%Y%m%d') AS DATE) AS is_new, o.*, l.*
      FROM s LEFT JOIN o USING (agent_id, server_code) LEFT JOIN l USING (agent_id, server_code))
SELECT server_code, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(cards), 0) AS BIGINT) AS cards,
       CAST(coalesce(sum(money), 0) AS BIGINT) AS money, count(*) FILTER (orders > 0) AS paying_agents,
       CAST(coalesce(sum(t0), 0) AS BIGINT) AS cards_type0, CAST(coalesce(sum(t1), 0) AS BIGINT) AS cards_type1,
       CAST(coalesce(sum(t2), 0) AS BIGINT) AS cards_type2, count(*) FILTER (moves > 0) AS transferring_agents,
       count(*) FILTER (is_new) AS new_agents, count(*) FILTER (is_new AND orders > 0) AS new_paying_agents
FROM f GROUP BY server_code
"""

AGENT_TRAILING_KPIS_SQL = f"""
WITH s AS ({AGENT_SNAPSHOT_SQL}),
since AS (SELECT strftime(strptime({DAY_SQL}, '%Y%m%d') - INTERVAL 6 DAY, '%Y%m%d') AS d),
o AS (SELECT agent_id, server_code, count(*) AS orders FROM ({PAID_ROWS_SQL})
      WHERE target_day >= (SELECT d FROM since) GROUP BY ALL),
l AS (SELECT agent_id, server_code, count(*) AS moves FROM ({TRANSFER_LEDGER_SQL})
      WHERE target_day >= (SELECT d FROM since) GROUP BY ALL),
f AS (SELECT s.server_code, o.orders, l.moves FROM s LEFT JOIN o USING (agent_id, server_code)
      LEFT JOIN l USING (agent_id, server_code))
SELECT server_code, count(*) FILTER (orders > 0) AS ordering_agents, count(*) FILTER (moves > 0) AS transferring_agents,
       count(*) FILTER (coalesce(orders, 0) > 0 OR coalesce(moves, 0) > 0) AS active_agents
FROM f GROUP BY server_code
"""

AGENT_DETAIL_FACT_SQL = f"""
WITH s AS ({AGENT_SNAPSHOT_SQL}),
o AS (SELECT agent_id, server_code, count(*) AS orders, min(target_day) AS first FROM ({PAID_ROWS_SQL}) GROUP BY ALL),
l AS (SELECT agent_id, server_code, count(*) AS moves, min(target_day) AS first FROM ({TRANSFER_LEDGER_SQL}) GROUP BY ALL)
SELECT CAST(date_diff('day', DATE '2016-01-01', CAST(strptime({DAY_SQL}, '%Y%m%d') AS DATE)) + 1 AS INTEGER)
         AS date_dim_id,
       s.agent_id, s.server_code, s.create_user_type, s.province, s.city, s.district, s.enable, s.create_time,
       CAST(strptime(o.first, '%Y%m%d') AS DATE) AS order_first_day,
       CAST(strptime(l.first, '%Y%m%d') AS DATE) AS charge_first_day,
       coalesce(o.orders, 0) AS order_count, coalesce(l.moves, 0) AS charge_count
FROM s LEFT JOIN o USING (agent_id, server_code) LEFT JOIN l USING (agent_id, server_code)
"""

AGENT_ACTIVITY_BY_DAY_SQL = f"""
WITH r AS (SELECT agent_id, server_code, target_day, 1 AS o, money, cards, 0 AS c, 0 AS moved FROM ({PAID_ROWS_SQL})
           UNION ALL SELECT agent_id, server_code, target_day, 0, 0, 0, 1, card_num FROM ({TRANSFER_LEDGER_SQL}))
SELECT CAST(date_diff('day', DATE '2016-01-01', CAST(strptime(target_day, '%Y%m%d') AS DATE)) + 1 AS INTEGER) AS date_dim_id,
       target_day, agent_id, server_code, CAST(sum(o) AS BIGINT) AS order_count, CAST(coalesce(sum(money), 0) AS BIGINT) AS money,
       CAST(coalesce(sum(cards), 0) AS BIGINT) AS cards, CAST(sum(c) AS BIGINT) AS charge_count,
       CAST(coalesce(sum(moved), 0) AS BIGINT) AS moved_cards
FROM r WHERE (agent_id, server_code) IN (SELECT (agent_id, server_code) FROM ({AGENT_SNAPSHOT_SQL})) GROUP BY ALL
"""

AGENT_REGION_KPIS_SQL = f"""
WITH f AS ({AGENT_DETAIL_FACT_SQL}), d AS (SELECT CAST(strptime({DAY_SQL}, '%Y%m%d') AS DATE) AS day),
g AS (SELECT f.*, CAST(strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) = d.day AS created_today,
             order_first_day = d.day AS first_pay, charge_first_day = d.day AS first_move FROM f, d)
SELECT server_code, create_user_type, province, city, district,
       count(*) FILTER (created_today) AS new_agents, count(*) FILTER (created_today AND first_pay) AS new_valid,
       count(*) FILTER (coalesce(first_pay, false) OR coalesce(first_move, false)) AS new_active,
       count(*) FILTER (first_pay) AS first_pay, count(*) AS all_agents, count(*) FILTER (order_count > 0) AS all_valid,
       count(*) FILTER (enable IS NOT NULL AND enable <> 'Y') AS all_not_able,
       count(*) FILTER (order_count > 1) AS all_second_pay, count(*) FILTER (charge_count > 0) AS all_charge,
       count(*) FILTER (order_count > 0 OR charge_count > 0) AS all_active
FROM g GROUP BY ALL
"""

ACTIVITY_SQL = f"""
SELECT agent_id, server_code, target_day FROM (
  SELECT chargeuser AS agent_id, servercode AS server_code, target_day FROM card_charges
  UNION ALL SELECT CAST(agentid AS VARCHAR), servercode, target_day FROM card_orders)
WHERE target_day BETWEEN (SELECT min(target_day) FROM agent_days) AND {DAY_SQL}
"""

AGENT_RECENCY_SEGMENTS_SQL = f"""
WITH s AS ({AGENT_SNAPSHOT_SQL}),
a AS (SELECT agent_id, server_code, max(target_day) AS last_day FROM ({ACTIVITY_SQL}) GROUP BY ALL)
SELECT s.server_code, CASE WHEN a.last_day = {DAY_SQL} THEN 0 WHEN a.last_day IS NOT NULL THEN 1 ELSE 2 END AS segment,
       s.remain, count(DISTINCT s.agent_id) AS agents
FROM s LEFT JOIN a USING (agent_id, server_code) GROUP BY ALL
"""

BALANCE_BY_RECENCY_SQL = f"""
SELECT server_code, CAST(segment AS INTEGER) AS segment, CAST(coalesce(sum(remain * agents), 0) AS BIGINT) AS cards,
       CAST(sum(agents) AS BIGINT) AS agents
FROM ({AGENT_RECENCY_SEGMENTS_SQL}) GROUP BY ALL
"""

BALANCE_DISTRIBUTION_SQL = f"""
SELECT s.server_code, s.remain, count(*) AS activity_rows, count(DISTINCT s.agent_id) AS agents
FROM ({ACTIVITY_SQL}) a JOIN ({AGENT_SNAPSHOT_SQL}) s USING (agent_id, server_code) GROUP BY ALL
"""

ACTIVITY_BY_CHANNEL_SQL = f"""
SELECT 'charge' AS kind, chargetype AS charge_type, CAST(NULL AS VARCHAR) AS buyway, CAST(NULL AS VARCHAR) AS playertype,
       count(*) AS rows FROM card_charges WHERE target_day = {DAY_SQL} GROUP BY chargetype
UNION ALL
SELECT 'order', CAST(NULL AS INTEGER), buyway, playertype, count(*) FROM card_orders
WHERE target_day = {DAY_SQL} AND (diamondcount > 0 OR playertype = 'V') GROUP BY buyway, playertype
"""

GROUP_CHURN_SQL = """
WITH g AS (
  SELECT qun_id, agent_id,
         coalesce(try_strptime(nullif(dabiao_time, '-'), '%Y-%m-%d %H:%M:%S'),
                  coalesce(try_strptime(nullif(tijiao_time, '-'), '%Y-%m-%d %H:%M:%S'),
                           try_strptime(nullif(shenhe_time, '-'), '%Y-%m-%d %H:%M:%S')) + INTERVAL 5 DAY) AS qualify_time
  FROM (SELECT DISTINCT * FROM agent_groups)),
a AS (SELECT qun_id, CAST(try_strptime(day, '%Y/%-m/%-d') AS DATE) AS act_day, newbarnum FROM group_activity
      WHERE try_strptime(day, '%Y/%-m/%-d') IS NOT NULL AND qun_id IN (SELECT qun_id FROM g)),
as_of_day AS (SELECT max(act_day) AS d FROM a),
l AS (SELECT qun_id, act_day AS last_day, newbarnum,
             row_number() OVER (PARTITION BY qun_id ORDER BY act_day DESC, newbarnum DESC NULLS LAST) AS rn FROM a),
j AS (SELECT g.qun_id, g.agent_id, g.qualify_time, l.last_day, l.newbarnum,
             CAST(date_diff('day', CAST(g.qualify_time AS DATE), l.last_day) AS INTEGER) AS days,
             CAST(date_diff('day', CAST(g.qualify_time AS DATE), (SELECT d FROM as_of_day)) AS INTEGER) AS age
      FROM g JOIN l ON g.qun_id = l.qun_id AND l.rn = 1)
SELECT * FROM j WHERE (days <= 30 AND age > 30) OR (days > 30 AND age > 1)
"""

AGENT_CELLS_EXPORT_SQL = f"""
WITH s AS ({AGENT_SNAPSHOT_SQL}),
c AS (SELECT server_code || ':' || agent_id AS row_key, 'info' AS family, qualifier, value FROM (
  SELECT server_code, agent_id, 'create_user_type' AS qualifier, create_user_type AS value FROM s
  UNION ALL SELECT server_code, agent_id, 'province', province FROM s
  UNION ALL SELECT server_code, agent_id, 'city', city FROM s
  UNION ALL SELECT server_code, agent_id, 'district', district FROM s
  UNION ALL SELECT server_code, agent_id, 'enable', enable FROM s
  UNION ALL SELECT server_code, agent_id, 'create_time', create_time FROM s
  UNION ALL SELECT server_code, agent_id, 'remain', CAST(remain AS VARCHAR) FROM s) WHERE value IS NOT NULL)
SELECT row_number() OVER (ORDER BY row_key COLLATE C, family, qualifier COLLATE C) AS position, * FROM c
"""

AGENT_CELLS_UPSERT_SQL = """
WITH p AS (
  SELECT servercode || ':' || CAST(agentid AS VARCHAR) AS row_key, 'info' AS family, qualifier, value, target_day AS version
  FROM (
    SELECT servercode, agentid, target_day, 'createusertype' AS qualifier, createusertype AS value FROM agent_days
    UNION ALL SELECT servercode, agentid, target_day, 'enable', enable FROM agent_days
    UNION ALL SELECT servercode, agentid, target_day, 'createtime', createtime FROM agent_days
    UNION ALL SELECT servercode, agentid, target_day, 'remain', CAST(remain AS VARCHAR) FROM agent_days
    UNION ALL SELECT servercode, agentid, target_day, 'province', province FROM agent_days
    UNION ALL SELECT servercode, agentid, target_day, 'city', city FROM agent_days
    UNION ALL SELECT servercode, agentid, target_day, 'district', district FROM agent_days)
  WHERE value IS NOT NULL)
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM p GROUP BY ALL
"""
