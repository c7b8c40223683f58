"""Ad-traffic anomaly detection over bid requests.

The daily job runs in four steps:

1. ``select_requests`` keeps the 640x480 requests with a real device id and
   derives the UTC day and hour of each.
2. ``device_profile`` / ``ip_profile`` turn them into per-device and per-IP
   traffic features (the device and IP status tables).
3. ``gaussian_scores`` fits an independent Gaussian per feature and scores each
   entity by the product of its densities (kept as a log-sum);
   ``score_histogram`` bins the device probabilities (the sections table).
4. ``score_blocklist`` and ``rule_blocklist`` list suspicious keys, and
   ``combined_blocklist`` merges both lists.

All aggregates are pre-aggregated per (entity, day, partner) first, so a hot
key such as a carrier gateway IP is reduced map-side before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_day, epoch_hour
from quarry.sinks.files import replace_partition, write_gzip, write_lines
from quarry.sources.tables import read_table
from quarry.storage import cut_lineage

DEVICE_FEATURES = ["ipcount", "vcount", "ipmax", "vcountmax", "vdays", "vdaymean", "vipmean",
                   "hour_count", "ipdaymean"]
IP_FEATURES = ["idfacount", "vcount", "vcountmax", "vdays", "vdaymean", "hour_mask"]


def ratio2(num: str, den: str) -> F.Column:
    """num / den rounded half up to two decimals, in exact integer arithmetic."""
    return F.expr(f"CAST((200 * {num} + {den}) div (2 * {den}) AS DOUBLE) / 100")


def select_requests(bids: DataFrame, day_from: str | None = None, day_to: str | None = None,
                    width: int = 640, height: int = 480) -> DataFrame:
    """Requests of one ad size in an inclusive ``d`` range with a dashed device id.

    Gives ``device, ip, day, hour``; every row counts, repeated deliveries included.
    """
    cond = (F.col("width") == width) & (F.col("height") == height) \
        & F.col("user_id").isNotNull() & F.col("user_id").contains("-")
    if day_from is not None:
        cond = cond & (F.col("d") >= day_from)
    if day_to is not None:
        cond = cond & (F.col("d") <= day_to)
    return bids.where(cond).select(
        F.col("user_id").alias("device"), "ip",
        epoch_day("time_i").alias("day"), epoch_hour("time_i").alias("hour"))


def _hour_bit() -> F.Column:
    return F.expr("shiftleft(CAST(1 AS BIGINT), hour)")


def device_profile(requests: DataFrame) -> DataFrame:
    """Nine traffic features per device.

    ``ipcount`` distinct IPs, ``vcount`` requests, ``ipmax`` / ``vcountmax`` the
    busiest day's distinct IPs and requests, ``vdays`` active days, ``hour_count``
    distinct hours of day, and three two-decimal ratios.
    """
    # One row per (device, day, ip): the only level that has to see raw rows.
    cell = requests.groupBy("device", "day", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(_hour_bit()).alias("mask"))
    # Totals per device and day, and per device and IP, from one pass over the cells.
    both = cell.groupingSets([["device", "day"], ["device", "ip"]], "device", "day", "ip").agg(
        F.grouping("ip").alias("is_day"), F.sum("n").alias("n"), F.count("ip").alias("ips"), F.bit_or("mask").alias("mask"))
    day = lambda c: F.when(F.col("is_day") == 1, F.col(c))
    prof = both.groupBy("device").agg(
        F.sum(day("n")).alias("vcount"), F.max(day("ips")).alias("ipmax"), F.max(day("n")).alias("vcountmax"),
        F.sum("is_day").cast("bigint").alias("vdays"), F.bit_count(F.bit_or("mask")).cast("bigint").alias("hour_count"),
        F.count_if((F.col("is_day") == 0) & (F.col("ips") > 0)).alias("ipcount"))
    return prof.select(
        "device", "ipcount", "vcount", "ipmax", "vcountmax", "vdays",
        ratio2("vcount", "vdays").alias("vdaymean"),
        F.when(F.col("ipcount") > 0, ratio2("vcount", "ipcount")).alias("vipmean"),
        "hour_count",
        ratio2("ipcount", "vdays").alias("ipdaymean"))


def ip_profile(requests: DataFrame) -> DataFrame:
    """Six traffic features per IP; ``hour_mask`` is the 24-bit mask of active hours."""
    req = requests.where(F.col("ip").isNotNull())
    cell = req.groupBy("ip", "day", "device").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(_hour_bit()).alias("mask"))
    both = cell.groupingSets([["ip", "day"], ["ip", "device"]], "ip", "day", "device").agg(
        F.grouping("device").alias("is_day"), F.sum("n").alias("n"), F.bit_or("mask").alias("mask"))
    day_n = F.when(F.col("is_day") == 1, F.col("n"))
    return both.groupBy("ip").agg(
        F.sum(day_n).alias("vcount"), F.max(day_n).alias("vcountmax"), F.sum("is_day").cast("bigint").alias("vdays"),
        F.bit_or("mask").alias("hour_mask"), F.count_if(F.col("is_day") == 0).alias("idfacount")).select(
        "ip", "idfacount", "vcount", "vcountmax", "vdays", ratio2("vcount", "vdays").alias("vdaymean"), "hour_mask")


def fit_moments(profile: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population variance per feature over its non-null values.

    A single global aggregate: 2 numbers per feature reach the driver.
    """
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.var_pop(x).alias(f"{f}__var")]
    row = profile.agg(*aggs).first()
    return {f: (row[f"{f}__mean"], row[f"{f}__var"]) for f in features}


def gaussian_scores(profile: DataFrame, key: str, features: list[str]) -> DataFrame:
    """``log_score`` = sum of log Gaussian densities, ``probability`` = its exp.

    Features with zero (or undefined) variance are left out, as are null values.
    The profile is read twice, for the fit and for the scores, so pass one that is stored.
    """
    moments = fit_moments(profile, features)
    terms = []
    for f, (mean, var) in moments.items():
        if var is None or not var > 0:
            continue
        x = F.col(f).cast("double")
        log_density = -((x - F.lit(mean)) ** 2) / F.lit(2.0 * var) - F.lit(0.5 * math.log(2 * math.pi * var))
        terms.append(F.coalesce(log_density, F.lit(0.0)))
    log_score = sum(terms[1:], terms[0]) if terms else F.lit(0.0)
    return profile.select(F.col(key), log_score.alias("log_score")) \
        .withColumn("probability", F.exp("log_score"))


def score_histogram(scores: DataFrame, parts: int = 10, col: str = "probability") -> DataFrame:
    """Equal bins over [0, max], closed on the right, zero in the first bin."""
    mx = scores.agg(F.max(col)).first()[0]
    if mx is None:
        return scores.sparkSession.createDataFrame([], "bin int, upper_edge double, count bigint")
    if mx > 0:
        b = F.least(F.lit(parts), F.greatest(F.lit(1), F.ceil(F.col(col) / F.lit(mx) * parts).cast("int")))
    else:
        b = F.lit(1)
    return scores.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count")) \
        .select("bin", (F.lit(float(mx)) * F.col("bin") / parts).alias("upper_edge"), "count")


def score_blocklist(device_scores: DataFrame, ip_scores: DataFrame,
                    device_eps: float = 1e-20, ip_eps: float = 1e-12) -> DataFrame:
    """Entities whose probability is strictly below their threshold; IPs get ``blk:``."""
    dev = device_scores.where(F.col("probability") < device_eps).select(
        F.col("device").alias("name"), F.lit("idfa").alias("target"), "probability")
    ips = ip_scores.where(F.col("probability") < ip_eps).select(
        F.concat(F.lit("blk:"), "ip").alias("name"), F.lit("ip").alias("target"), "probability")
    return dev.unionByName(ips)


def rule_blocklist(ip_prof: DataFrame, device_prof: DataFrame, ip_request_limit: int = 5000,
                   ip_device_limit: int = 50, device_request_limit: int = 2000) -> DataFrame:
    """IPs over a request or device-count limit and devices over a request limit."""
    ips = ip_prof.where((F.col("vcount") > ip_request_limit) | (F.col("idfacount") > ip_device_limit)) \
        .select(F.concat(F.lit("blk:"), "ip").alias("key"), F.lit("ip").alias("kind"),
                "vcount", "idfacount")
    devs = device_prof.where(F.col("vcount") > device_request_limit).select(
        F.col("device").alias("key"), F.lit("device").alias("kind"), "vcount",
        F.lit(None).cast("bigint").alias("idfacount"))
    return ips.unionByName(devs)


def combined_blocklist(score_list: DataFrame, rule_list: DataFrame) -> DataFrame:
    """One row per listed key with the sorted reasons that listed it."""
    keys = score_list.select(F.col("name").alias("key"), F.lit("score").alias("reason")) \
        .unionByName(rule_list.select("key", F.lit("rule").alias("reason")))
    return keys.groupBy("key").agg(F.sort_array(F.collect_set("reason")).alias("reasons")) \
        .select("key", F.when(F.col("key").startswith("blk:"), "ip").otherwise("device").alias("kind"),
                "reasons")


def lowest_scores(scores: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` lowest log scores, ties by key; ``rank`` 1..n."""
    top = scores.orderBy(F.col("log_score").asc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("log_score").asc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "log_score")


# ---------------------------------------------------------------- jobs over the tables

def _requests(spark: SparkSession, tables: str, day_from, day_to) -> DataFrame:
    return select_requests(read_table(spark, tables, "bid_requests"), day_from, day_to)


def device_traffic_profile(spark: SparkSession, tables: str, day_from: str | None = None,
                           day_to: str | None = None, publish_to: str | None = None) -> DataFrame:
    """Device status table; with ``publish_to`` it replaces partition ``d=day_to`` there."""
    prof = device_profile(_requests(spark, tables, day_from, day_to))
    if publish_to:
        replace_partition(prof, publish_to, {"d": day_to or _last_day(spark, tables)})
    return prof


def ip_traffic_profile(spark: SparkSession, tables: str, day_from: str | None = None,
                       day_to: str | None = None, publish_to: str | None = None) -> DataFrame:
    """IP status table; with ``publish_to`` it replaces partition ``d=day_to`` there."""
    prof = ip_profile(_requests(spark, tables, day_from, day_to))
    if publish_to:
        replace_partition(prof, publish_to, {"d": day_to or _last_day(spark, tables)})
    return prof


def _last_day(spark: SparkSession, tables: str) -> str:
    return read_table(spark, tables, "bid_requests").agg(F.max("d")).first()[0]


def device_anomaly_scores(spark: SparkSession, tables: str, day_from: str | None = None,
                          day_to: str | None = None, publish_to: str | None = None) -> DataFrame:
    """Gaussian score per device; ``publish_to`` gets partition ``d=day_to/target=idfa``."""
    scores = gaussian_scores(cut_lineage(device_traffic_profile(spark, tables, day_from, day_to)), "device",
                             DEVICE_FEATURES)
    if publish_to:
        replace_partition(scores.select(F.col("device").alias("name"), "probability"), publish_to,
                          {"d": day_to or _last_day(spark, tables), "target": "idfa"})
    return scores


def ip_anomaly_scores(spark: SparkSession, tables: str, day_from: str | None = None,
                      day_to: str | None = None, publish_to: str | None = None) -> DataFrame:
    """Gaussian score per IP; ``publish_to`` gets partition ``d=day_to/target=ip``."""
    scores = gaussian_scores(cut_lineage(ip_traffic_profile(spark, tables, day_from, day_to)), "ip", IP_FEATURES)
    if publish_to:
        replace_partition(scores.select(F.col("ip").alias("name"), "probability"), publish_to,
                          {"d": day_to or _last_day(spark, tables), "target": "ip"})
    return scores


def device_score_histogram(spark: SparkSession, tables: str, parts: int = 10, day_from: str | None = None,
                           day_to: str | None = None, publish_to: str | None = None) -> DataFrame:
    """Sections table: histogram of device probabilities."""
    hist = score_histogram(device_anomaly_scores(spark, tables, day_from, day_to), parts)
    if publish_to:
        replace_partition(hist.coalesce(1).sortWithinPartitions(F.col("upper_edge").desc()), publish_to,
                          {"d": day_to or _last_day(spark, tables), "target": "idfa"})
    return hist


def scored_blocklist(spark: SparkSession, tables: str, device_eps: float = 1e-20, ip_eps: float = 1e-12,
                     day_from: str | None = None, day_to: str | None = None,
                     publish_to: str | None = None) -> DataFrame:
    """Keys whose density probability is below the threshold; text key lists per target."""
    out = score_blocklist(device_anomaly_scores(spark, tables, day_from, day_to),
                          ip_anomaly_scores(spark, tables, day_from, day_to), device_eps, ip_eps)
    if publish_to:
        day = day_to or _last_day(spark, tables)
        for target in ("idfa", "ip"):
            write_lines(out.where(F.col("target") == target), "name", f"{publish_to}/{day}/{target}")
    return out


def ruled_blocklist(spark: SparkSession, tables: str, ip_request_limit: int = 5000, ip_device_limit: int = 50,
                    device_request_limit: int = 2000, day_from: str | None = None, day_to: str | None = None,
                    publish_to: str | None = None) -> DataFrame:
    """Keys over fixed limits; key lists as text and evidence as gzip TSV per kind."""
    req = _requests(spark, tables, day_from, day_to)
    out = rule_blocklist(ip_profile(req), device_profile(req), ip_request_limit, ip_device_limit,
                         device_request_limit)
    if publish_to:
        day = day_to or _last_day(spark, tables)
        for kind in ("ip", "device"):
            rows = out.where(F.col("kind") == kind)
            write_lines(rows, "key", f"{publish_to}/{day}/{kind}/keys")
            write_gzip(rows, f"{publish_to}/{day}/{kind}/evidence")
    return out


def least_typical_devices(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` devices with the lowest Gaussian log score over the whole table."""
    return lowest_scores(device_anomaly_scores(spark, tables), "device", n)


def traffic_blocklist_daily(spark: SparkSession, tables: str, day_from: str | None = None,
                            day_to: str | None = None, publish_to: str | None = None) -> DataFrame:
    """The daily job end to end: profiles, scores, sections and one combined blocklist.

    The two profiles are computed once, materialised, and reused by every
    later step.  With ``publish_to`` each step's output replaces its own
    partition or day folder under that root.
    """
    req = _requests(spark, tables, day_from, day_to)
    dev_prof, ip_prof = cut_lineage(device_profile(req)), cut_lineage(ip_profile(req))
    dev_scores = gaussian_scores(dev_prof, "device", DEVICE_FEATURES)
    ip_scores = gaussian_scores(ip_prof, "ip", IP_FEATURES)
    scored = score_blocklist(dev_scores, ip_scores)
    ruled = rule_blocklist(ip_prof, dev_prof)
    if publish_to:
        day = day_to or _last_day(spark, tables)
        root = publish_to.rstrip("/")
        replace_partition(dev_prof, f"{root}/device_status", {"d": day})
        replace_partition(ip_prof, f"{root}/ip_status", {"d": day})
        replace_partition(dev_scores.select(F.col("device").alias("name"), "probability"),
                          f"{root}/detection", {"d": day, "target": "idfa"})
        replace_partition(ip_scores.select(F.col("ip").alias("name"), "probability"),
                          f"{root}/detection", {"d": day, "target": "ip"})
        replace_partition(score_histogram(dev_scores).coalesce(1).sortWithinPartitions(F.col("upper_edge").desc()),
                          f"{root}/sections", {"d": day, "target": "idfa"})
        for target in ("idfa", "ip"):
            write_lines(scored.where(F.col("target") == target), "name", f"{root}/score_keys/{day}/{target}")
        for kind in ("ip", "device"):
            rows = ruled.where(F.col("kind") == kind)
            write_lines(rows, "key", f"{root}/rule_keys/{day}/{kind}")
            write_gzip(rows, f"{root}/rule_evidence/{day}/{kind}")
    return combined_blocklist(scored, ruled)


def approx_devices_per_ip(spark: SparkSession, tables: str, lg_config_k: int = 12) -> DataFrame:
    """Exact requests and sketched distinct devices per (ip, UTC day).

    The HLL sketch keeps exact hash lists while a group is small and switches
    to 2^lg_config_k registers (about 1.6% relative error at 12) as it grows,
    so small groups are not miscounted by register collisions.  Sketches are
    built per task and merged, so a gateway IP with a third of all rows is
    never gathered into one task.  Ids get a constant prefix before
    sketching because the sketch ignores empty strings, which are devices here.
    """
    bids = read_table(spark, tables, "bid_requests") \
        .where(F.col("ip").isNotNull() & F.col("user_id").isNotNull())
    return bids.groupBy("ip", epoch_day("time_i").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u:"), "user_id"), lg_config_k)).alias("devices"))


def approx_floor_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Exact request counts and approximate bid-floor quantiles per ad size."""
    bids = read_table(spark, tables, "bid_requests") \
        .where(F.col("width").isNotNull() & F.col("height").isNotNull() & F.col("bid_floor").isNotNull())
    q = F.percentile_approx("bid_floor", [0.5, 0.9, 0.99], accuracy)
    return bids.groupBy("width", "height").agg(F.count(F.lit(1)).alias("requests"), q.alias("q")) \
        .select("width", "height", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REQUESTS_SQL = """
SELECT user_id AS device, ip, time_i // 86400 AS day, (time_i // 3600) % 24 AS hr
FROM bid_requests
WHERE width = 640 AND height = 480 AND user_id IS NOT NULL AND contains(user_id, '-')
"""

DEVICE_TRAFFIC_PROFILE_SQL = f"""
WITH req AS ({REQUESTS_SQL}),
per_day AS (SELECT device, day, count(*) AS n, count(DISTINCT ip) AS ips FROM req GROUP BY device, day),
tot AS (SELECT device, count(DISTINCT ip) AS ipcount, count(*) AS vcount, count(DISTINCT day) AS vdays,
               count(DISTINCT hr) AS hour_count FROM req GROUP BY device),
mx AS (SELECT device, max(n) AS vcountmax, max(ips) AS ipmax FROM per_day GROUP BY device)
SELECT t.device, t.ipcount, t.vcount, m.ipmax, m.vcountmax, t.vdays,
  CAST((200 * t.vcount + t.vdays) // (2 * t.vdays) AS DOUBLE) / 100 AS vdaymean,
  CASE WHEN t.ipcount > 0 THEN CAST((200 * t.vcount + t.ipcount) // (2 * t.ipcount) AS DOUBLE) / 100 END AS vipmean,
  t.hour_count,
  CAST((200 * t.ipcount + t.vdays) // (2 * t.vdays) AS DOUBLE) / 100 AS ipdaymean
FROM tot t JOIN mx m USING (device)
"""

IP_TRAFFIC_PROFILE_SQL = f"""
WITH req AS (SELECT * FROM ({REQUESTS_SQL}) WHERE ip IS NOT NULL),
per_day AS (SELECT ip, day, count(*) AS n FROM req GROUP BY ip, day),
hrs AS (SELECT DISTINCT ip, hr FROM req),
mask AS (SELECT ip, CAST(sum(CAST(1 AS BIGINT) << hr) AS BIGINT) AS hour_mask FROM hrs GROUP BY ip),
tot AS (SELECT ip, count(DISTINCT device) AS idfacount, count(*) AS vcount, count(DISTINCT day) AS vdays
        FROM req GROUP BY ip)
SELECT t.ip, t.idfacount, t.vcount, (SELECT max(n) FROM per_day p WHERE p.ip = t.ip) AS vcountmax, t.vdays,
  CAST((200 * t.vcount + t.vdays) // (2 * t.vdays) AS DOUBLE) / 100 AS vdaymean, m.hour_mask
FROM tot t JOIN mask m USING (ip)
"""


def _gaussian_sql(profile_sql: str, key: str, features: list[str]) -> str:
    stats = ", ".join(f"avg(CAST({f} AS DOUBLE)) AS m_{f}, var_pop(CAST({f} AS DOUBLE)) AS v_{f}" for f in features)
    terms = " + ".join(
        f"CASE WHEN s.v_{f} > 0 AND p.{f} IS NOT NULL THEN "
        f"-pow(p.{f} - s.m_{f}, 2) / (2 * s.v_{f}) - 0.5 * ln(2 * pi() * s.v_{f}) ELSE 0 END"
        for f in features)
    return f"""
WITH p AS ({profile_sql}), s AS (SELECT {stats} FROM p)
SELECT {key}, log_score, exp(log_score) AS probability
FROM (SELECT p.{key}, {terms} AS log_score FROM p, s)
"""


DEVICE_ANOMALY_SCORES_SQL = _gaussian_sql(DEVICE_TRAFFIC_PROFILE_SQL, "device", DEVICE_FEATURES)
IP_ANOMALY_SCORES_SQL = _gaussian_sql(IP_TRAFFIC_PROFILE_SQL, "ip", IP_FEATURES)

LEAST_TYPICAL_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY log_score, device) AS INTEGER) AS rank, device, log_score
FROM ({DEVICE_ANOMALY_SCORES_SQL}) ORDER BY log_score, device LIMIT 10
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({DEVICE_ANOMALY_SCORES_SQL}), m AS (SELECT max(probability) AS mx FROM s),
b AS (SELECT CASE WHEN m.mx > 0 THEN least(10, greatest(1, CAST(ceil(s.probability / m.mx * 10) AS INTEGER)))
                  ELSE 1 END AS bin, m.mx FROM s, m)
SELECT CAST(bin AS INTEGER) AS bin, any_value(mx) * bin / 10 AS upper_edge, count(*) AS count FROM b GROUP BY bin
"""

SCORE_BLOCKLIST_SQL = f"""
SELECT device AS name, 'idfa' AS target, probability FROM ({DEVICE_ANOMALY_SCORES_SQL}) WHERE probability < 1e-20
UNION ALL
SELECT 'blk:' || ip AS name, 'ip' AS target, probability FROM ({IP_ANOMALY_SCORES_SQL}) WHERE probability < 1e-12
"""

RULE_BLOCKLIST_SQL = f"""
SELECT 'blk:' || ip AS key, 'ip' AS kind, vcount, idfacount FROM ({IP_TRAFFIC_PROFILE_SQL})
WHERE vcount > 5000 OR idfacount > 50
UNION ALL
SELECT device AS key, 'device' AS kind, vcount, CAST(NULL AS BIGINT) AS idfacount
FROM ({DEVICE_TRAFFIC_PROFILE_SQL}) WHERE vcount > 2000
"""

APPROX_DEVICES_PER_IP_EXACT_SQL = """
SELECT ip, CAST(to_timestamp(time_i // 86400 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS requests, count(DISTINCT user_id) AS devices
FROM bid_requests WHERE ip IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
"""
