"""Raw log processing: web access logs, call detail records and game match logs.

``log_lines`` holds one row per line with the file it came from; the log kind
and day are read from the path.  Parsing is done with native regular
expressions and string functions, so it stays inside whole-stage code
generation.  Ingest jobs split lines into a typed table and a quarantine of
the lines that do not parse; the two together always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day, parse_utc, utc_date
from quarry.functions.text import field, fingerprint, first_eight_digits, list_items, split_fields, utf8_bytes
from quarry.operators.relational import global_positions
from quarry.sinks.files import (deal_to_writers, overwrite_partitions, partition_path, replace_partition, spread_by_size,
                                write_delimited)
from quarry.sources.tables import read_table

ACCESS_PREFIX = "/logs/access/collector-a/"
FEED_B_PREFIX = "/logs/access/collector-b/"
CALLS_PREFIX = "/logs/calls/"
GAME_PREFIX = "/logs/game/"

# Combined log format: ip, ident, user, [time], "request", status, bytes, "referer", "agent", then anything.
ACCESS_PATTERN = r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
ACCESS_FIELDS = ["ip", "ident", "user", "time", "request", "status", "bytes", "referer", "agent"]

# Mobile number rules: three-digit carrier prefixes and area codes that mark a landline.
CARRIER_PREFIXES = ([str(p) for p in range(130, 140)] + ["145", "147", "149"]
                    + [str(p) for p in (150, 151, 152, 153, 155, 156, 157, 158, 159)]
                    + [str(p) for p in (170, 171, 172, 173, 175, 176, 177, 178)]
                    + [str(p) for p in range(180, 190)])
AREA_CODES = ["024", "0411", "0412", "0415", "0416", "0417", "0418", "0419", "0421", "0427", "0429",
              "0244", "0245", "0247"]

GAME_FIELDS = ["tag", "end_time", "game_id", "play_id", "options", "play_times", "fact_times", "dismiss",
               "user_ids", "m_ip", "m_port", "m_id", "start_time", "table_id", "game_type", "round_base",
               "cards", "fact_cards", "version"]


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("path").startswith(prefix))


# ---------------------------------------------------------------- access logs

def parse_access(lines: DataFrame) -> DataFrame:
    """Adds ``matched`` and the nine captured fields of the combined log format, from one match per line.

    The match is replaced by its fields with line breaks around them, which a
    line cannot hold itself.  Generating the result as a row keeps later
    filters from repeating the match.
    """
    fields = F.regexp_replace("line", ACCESS_PATTERN, "\n" + "".join(f"${i + 1}\n" for i in range(len(ACCESS_FIELDS))))
    parts = lines.select("*", F.inline(F.array(F.struct(F.split(fields, "\n").alias("_parts")))))
    matched = F.size("_parts") == len(ACCESS_FIELDS) + 2
    return parts.select(*lines.columns, matched.alias("matched"), *[
        F.when(matched, F.get("_parts", F.lit(i + 1))).otherwise("").alias(name) for i, name in enumerate(ACCESS_FIELDS)])


def access_log_stats(lines: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); unmatched lines and user ``"-"`` share a null group."""
    p = parse_access(lines)
    named = p["matched"] & (F.col("user") != '"-"')
    nbytes = F.when(p["matched"], F.coalesce(F.col("bytes").try_cast("bigint"), F.lit(0))).otherwise(F.lit(0))
    return p.groupBy(*[F.when(named, F.col(c)).alias(c) for c in ("ip", "user", "request")]).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(nbytes.cast("bigint")).alias("bytes"))


def access_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines) of an access log; together they equal the input."""
    p = parse_access(lines).withColumn(
        "ts", F.try_to_timestamp(F.col("time"), F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
    ok = p["matched"] & F.col("ts").isNotNull()
    parsed = p.where(ok).select(
        "ip", "ident", "user", F.col("ts").alias("time"), "request", F.col("status").cast("int").alias("status"),
        F.col("bytes").try_cast("bigint").alias("bytes"), "referer", "agent",
        parse_day(first_eight_digits("path")).alias("day"))
    bad = p.where(~ok).select("path", "line")
    return parsed, bad


def reconcile_feeds(lines: DataFrame, a_prefix: str = ACCESS_PREFIX, b_prefix: str = FEED_B_PREFIX) -> DataFrame:
    """Lines whose copy counts differ between two deliveries of one log, over the days both cover."""
    def day_of(prefix):
        return F.regexp_extract(F.col("path"), "^" + prefix.replace(".", r"\.") + r"([0-9]{8})/", 1)
    a = lines_under(lines, a_prefix).select("line", day_of(a_prefix).alias("day"), F.lit(1).alias("a"))
    b = lines_under(lines, b_prefix).select("line", day_of(b_prefix).alias("day"), F.lit(0).alias("a"))
    b_days = b.select("day").distinct()
    a = a.join(b_days, "day", "left_semi")
    counts = a.unionByName(b).groupBy("line").agg(
        F.sum("a").cast("bigint").alias("count_a"), F.sum(1 - F.col("a")).cast("bigint").alias("count_b"))
    return counts.where(F.col("count_a") != F.col("count_b")).select(
        fingerprint("line").alias("fingerprint"), "line", "count_a", "count_b",
        ((F.col("count_a") + F.col("count_b") < 2) | (2 * F.col("count_a") + F.col("count_b") < 3)).alias("old_rule"))


# ---------------------------------------------------------------- call records

def is_mobile(number: Column) -> Column:
    """11 digits from ``1``; shorter is not; longer must end in a carrier number and not start with an area code."""
    last11 = F.substring(number, -11, 11)
    carrier = F.substring(last11, 1, 3).isin(CARRIER_PREFIXES)
    area = F.lit(False)
    for code in AREA_CODES:
        area = area | number.startswith(code)
    return F.when((F.length(number) == 11) & number.startswith("1"), True) \
        .when(F.length(number) < 11, False).otherwise(carrier & ~area)


def caller_ranking(lines: DataFrame) -> DataFrame:
    """Completed calls from mobile callers per domain and caller, numbered in rank order."""
    f = lines_under(lines, CALLS_PREFIX).select(split_fields("line").alias("f"))
    calls = f.where((field("f", 24) == "0") & is_mobile(field("f", 5))) \
        .groupBy(field("f", 3).alias("domain"), field("f", 5).alias("caller")).agg(F.count(F.lit(1)).alias("calls"))
    ranked = calls.withColumn("_d", F.col("domain").try_cast("bigint"))
    out = global_positions(ranked, [F.col("_d").desc_nulls_last(), F.col("calls").desc(), F.col("domain").asc(),
                                    F.col("caller").asc()])
    return out.select("position", "domain", "caller", "calls")


def call_slots(lines: DataFrame, minutes: int = 5) -> DataFrame:
    """Each call line with the day and slot of the day of its end time (field 11)."""
    f = lines_under(lines, CALLS_PREFIX).select("path", "line", split_fields("line").alias("f"))
    end = parse_utc(F.substring(field("f", 11), 1, 16), "yyyy-MM-dd HH:mm")
    secs = F.unix_seconds(end)
    return f.select("path", "line", utc_date(end).alias("day"),
                    (F.pmod(secs, F.lit(86400)) / 60 / minutes).cast("int").alias("slot"))


def call_slot_counts(slots: DataFrame) -> DataFrame:
    return slots.groupBy("day", "slot").agg(F.count(F.lit(1)).alias("lines"))


def call_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed call records, quarantined lines); valid lines have 25+ fields and real dates."""
    f = lines_under(lines, CALLS_PREFIX).select("path", "line", split_fields("line").alias("f"))
    stat = parse_day(field("f", 1))
    start, end = parse_utc(field("f", 10)), parse_utc(field("f", 11))
    t = f.select("*", stat.alias("_stat"), start.alias("_start"), end.alias("_end"))
    ok = (F.size("f") >= 25) & F.col("_stat").isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull()
    good = t.where(ok).select(
        field("f", 0).alias("record_id"), F.col("_stat").alias("stat_date"), field("f", 2).alias("switch_id"),
        field("f", 3).try_cast("int").alias("domain"), field("f", 4).alias("call_type"),
        field("f", 5).alias("calling"), field("f", 6).alias("called"), F.col("_start").alias("start_time"),
        F.col("_end").alias("end_time"), field("f", 12).try_cast("int").alias("duration"),
        field("f", 24).alias("flag"))
    bad = t.where(~F.coalesce(ok, F.lit(False))).select("path", "line")
    return good, bad


# ---------------------------------------------------------------- game logs

def game_log_table(lines: DataFrame) -> DataFrame:
    """19-field match records with option and player lists; other line shapes are dropped."""
    f = lines_under(lines, GAME_PREFIX).select(split_fields(F.translate("line", "[]", "")).alias("f"))
    cols = []
    for i, name in enumerate(GAME_FIELDS):
        c = field("f", i)
        cols.append((list_items(c) if name in ("options", "user_ids") else c).alias(name))
    return f.where(F.size("f") == 19).select(*cols)


def game_option_usage(games: DataFrame) -> DataFrame:
    """Per game and option: matches and integer sums of cards, fact cards, plays and fact plays."""
    e = games.select("game_id", F.explode("options").alias("option"), "cards", "fact_cards", "play_times",
                     "fact_times")
    return e.groupBy("game_id", "option").agg(
        F.count(F.lit(1)).alias("matches"),
        *[F.sum(F.col(c).try_cast("bigint")).alias(c) for c in ("cards", "fact_cards", "play_times", "fact_times")])


# ---------------------------------------------------------------- inventory and compaction

def log_inventory(lines: DataFrame) -> DataFrame:
    """Per file: log type and day from its path, line count and bytes including newlines."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(utf8_bytes("line") + 1).cast("bigint").alias("bytes")).select(
        "path", F.regexp_extract("path", "^/logs/([^/]+)/", 1).alias("log_type"),
        parse_day(first_eight_digits("path")).alias("day"), "lines", "bytes")


def compaction_plan(inventory: DataFrame, day, block_mb: int = 128) -> DataFrame:
    """Per log type of ``day``: size in MiB and the file count ``max(1, floor(MiB / block_mb))``."""
    return inventory.where(F.col("day") == F.lit(day)).groupBy("log_type", "day").agg(
        (F.sum("bytes") / 1048576.0).alias("mib")).select(
        "log_type", "day", "mib", F.greatest(F.lit(1), F.floor(F.col("mib") / block_mb)).cast("int").alias("files"))


def compact_logs(lines: DataFrame, plan: DataFrame, out_root: str) -> None:
    """Rewrites each log type's lines of the planned day into exactly its planned number of files, in one scan.

    The files lie under ``day=/log_type=``.  What the day had before is replaced, other days stay.
    """
    tagged = lines.select("line", parse_day(first_eight_digits("path")).alias("day"),
                          F.regexp_extract("path", "^/logs/([^/]+)/", 1).alias("log_type"))
    for day in [r["day"] for r in plan.select("day").distinct().collect()]:  # a plan covers one day
        own = deal_to_writers(tagged.where(F.col("day") == F.lit(day)).drop("day"), ["log_type"],
                              plan.where(F.col("day") == F.lit(day)).select("log_type", F.col("files").alias("writers")))
        own.write.mode("overwrite").partitionBy("log_type").text(partition_path(out_root, {"day": day}))


# ---------------------------------------------------------------- jobs over the tables

def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "log_lines")


def access_log_stats_job(spark: SparkSession, tables: str, prefix: str = ACCESS_PREFIX) -> DataFrame:
    """Request count and bytes per (ip, user, request) of one collector's access logs."""
    return access_log_stats(lines_under(_lines(spark, tables), prefix))


def reconcile_feeds_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lines two collectors' deliveries disagree on."""
    return reconcile_feeds(_lines(spark, tables))


def caller_ranking_job(spark: SparkSession, tables: str, publish_to: str | None = None) -> DataFrame:
    """Mobile callers ranked per domain; ``publish_to`` gets the ranking as CSV in rank order."""
    ranking = caller_ranking(_lines(spark, tables))
    if publish_to:
        write_delimited(ranking.orderBy("position"), publish_to, sep=",")
    return ranking


def call_slot_routing(spark: SparkSession, tables: str, minutes: int = 5, publish_to: str | None = None) -> DataFrame:
    """Line counts per (day, slot); ``publish_to`` gets every line under its day and slot folder."""
    slots = call_slots(_lines(spark, tables), minutes)
    if publish_to:
        out = slots.select(F.col("line").alias("value"), "day", "slot")
        spread_by_size(out, ["day", "slot"]).write.mode("overwrite").partitionBy("day", "slot").text(publish_to)
    return call_slot_counts(slots)


def game_log_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed game match records."""
    return game_log_table(_lines(spark, tables))


def game_option_usage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per game and option usage sums."""
    return game_option_usage(game_log_table(_lines(spark, tables)))


def log_inventory_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw log files with type, day, lines and bytes."""
    return log_inventory(_lines(spark, tables))


def log_compaction(spark: SparkSession, tables: str, day=None, block_mb: int = 128,
                   publish_to: str | None = None) -> DataFrame:
    """File counts per log type of a day; ``publish_to`` gets the rewritten files."""
    lines = _lines(spark, tables)
    inv = log_inventory(lines)
    if day is None:
        day = inv.agg(F.max("day")).first()[0]
    plan = compaction_plan(inv, day, block_mb)
    if publish_to:
        compact_logs(lines, plan, publish_to)
    return plan


def _replace_days(rows: DataFrame, lines: DataFrame, path: str) -> None:
    """Rewrites, in a table partitioned by the day in the path, every day that ``lines`` cover, days without rows too."""
    day = parse_day(first_eight_digits("path")).alias("day")
    overwrite_partitions(rows.withColumn("day", day), path, ["day"])
    without = lines.select(day).where("day IS NOT NULL").distinct().join(
        rows.select(day).distinct(), "day", "left_anti").collect()  # days, not rows
    for r in without:
        replace_partition(rows.where("false"), path, {"day": r["day"]})


def access_log_ingest(spark: SparkSession, tables: str, prefix: str = ACCESS_PREFIX,
                      publish_to: str | None = None, quarantine_to: str | None = None) -> DataFrame:
    """Typed access rows; ``publish_to`` gets them by day, ``quarantine_to`` the unparsed lines by the day in their path."""
    lines = lines_under(_lines(spark, tables), prefix)
    good, bad = access_rows(lines)
    if publish_to:
        overwrite_partitions(good, publish_to, ["day"])
    if quarantine_to:
        _replace_days(bad, lines, quarantine_to)
    return good


def call_record_ingest(spark: SparkSession, tables: str, publish_to: str | None = None,
                       quarantine_to: str | None = None) -> DataFrame:
    """Typed call records; ``publish_to`` gets them by stat_date, ``quarantine_to`` the malformed lines by the day in their path."""
    lines = _lines(spark, tables)
    good, bad = call_rows(lines)
    if publish_to:
        overwrite_partitions(good, publish_to, ["stat_date"])
    if quarantine_to:
        _replace_days(bad, lines_under(lines, CALLS_PREFIX), quarantine_to)
    return good


def bid_request_dedup(spark: SparkSession, tables: str, publish_to: str | None = None) -> DataFrame:
    """One row per request id; ``publish_to`` has only the input's ``d`` partitions replaced."""
    bids = read_table(spark, tables, "bid_requests")
    dedup = bids.dropDuplicates(["request_id"])
    if publish_to:
        overwrite_partitions(dedup, publish_to, ["d"])
    return dedup


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DUCK_SPLIT = "string_split(regexp_replace(line, '\\|+$', ''), '|')"

ACCESS_LOG_STATS_SQL = f"""
WITH l AS (SELECT line, regexp_matches(line, '{ACCESS_PATTERN}') AS m FROM log_lines
           WHERE starts_with(path, '{ACCESS_PREFIX}')),
p AS (SELECT m, regexp_extract(line, '{ACCESS_PATTERN}', ['ip','ident','user','time','request','status','bytes',
                                                          'referer','agent']) AS r FROM l)
SELECT CASE WHEN m AND r.user <> '"-"' THEN r.ip END AS ip, CASE WHEN m AND r.user <> '"-"' THEN r.user END AS "user",
       CASE WHEN m AND r.user <> '"-"' THEN r.request END AS request, count(*) AS requests,
       CAST(sum(CASE WHEN m THEN coalesce(TRY_CAST(r.bytes AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS bytes
FROM p GROUP BY 1, 2, 3
"""

RECONCILE_FEEDS_SQL = f"""
WITH a AS (SELECT line, regexp_extract(path, '^/logs/access/collector-a/([0-9]{{8}})/', 1) AS day FROM log_lines
           WHERE starts_with(path, '{ACCESS_PREFIX}')),
b AS (SELECT line, regexp_extract(path, '^/logs/access/collector-b/([0-9]{{8}})/', 1) AS day FROM log_lines
      WHERE starts_with(path, '{FEED_B_PREFIX}')),
u AS (SELECT line, 1 AS fa FROM a WHERE day IN (SELECT day FROM b) UNION ALL SELECT line, 0 FROM b),
c AS (SELECT line, CAST(sum(fa) AS BIGINT) AS count_a, CAST(sum(1 - fa) AS BIGINT) AS count_b FROM u GROUP BY line)
SELECT to_base64(unhex(md5(line))) AS fingerprint, line, count_a, count_b,
       (count_a + count_b < 2) OR (2 * count_a + count_b < 3) AS old_rule
FROM c WHERE count_a <> count_b
"""

_MOBILE_SQL = """
CASE WHEN length(c) = 11 AND starts_with(c, '1') THEN true WHEN length(c) < 11 THEN false
ELSE list_contains({carriers}, substr(right(c, 11), 1, 3))
     AND NOT list_bool_or([starts_with(c, a) FOR a IN {areas}]) END
""".format(carriers=str(CARRIER_PREFIXES), areas=str(AREA_CODES))

CALLER_RANKING_SQL = f"""
WITH f AS (SELECT {_DUCK_SPLIT} AS f FROM log_lines WHERE starts_with(path, '{CALLS_PREFIX}')),
g AS (SELECT f[4] AS domain, f[6] AS c FROM f WHERE f[25] = '0'),
k AS (SELECT domain, c AS caller, count(*) AS calls FROM g WHERE {_MOBILE_SQL} GROUP BY ALL)
SELECT row_number() OVER (ORDER BY TRY_CAST(domain AS BIGINT) DESC NULLS LAST, calls DESC, domain COLLATE C,
                          caller COLLATE C) AS position, domain, caller, calls FROM k
"""

CALL_SLOT_ROUTING_SQL = f"""
WITH f AS (SELECT {_DUCK_SPLIT} AS f FROM log_lines WHERE starts_with(path, '{CALLS_PREFIX}')),
t AS (SELECT try_strptime(substr(f[12], 1, 16), '%Y-%m-%d %H:%M') AS e FROM f)
SELECT CAST(e AS DATE) AS day, CAST((hour(e) * 60 + minute(e)) // 5 AS INTEGER) AS slot, count(*) AS lines
FROM t GROUP BY ALL
"""

GAME_LOG_TABLE_SQL = f"""
WITH f AS (SELECT string_split(regexp_replace(replace(replace(line, '[', ''), ']', ''), '\\|+$', ''), '|') AS f
           FROM log_lines WHERE starts_with(path, '{GAME_PREFIX}'))
SELECT f[1] AS tag, f[2] AS end_time, f[3] AS game_id, f[4] AS play_id,
       list_filter(string_split(f[5], ';'), lambda x: x <> '') AS options, f[6] AS play_times, f[7] AS fact_times,
       f[8] AS dismiss, list_filter(string_split(f[9], ';'), lambda x: x <> '') AS user_ids, f[10] AS m_ip,
       f[11] AS m_port, f[12] AS m_id, f[13] AS start_time, f[14] AS table_id, f[15] AS game_type,
       f[16] AS round_base, f[17] AS cards, f[18] AS fact_cards, f[19] AS version
FROM f WHERE len(f) = 19
"""

GAME_OPTION_USAGE_SQL = f"""
WITH g AS ({GAME_LOG_TABLE_SQL}), e AS (SELECT game_id, unnest(options) AS option, cards, fact_cards, play_times,
                                        fact_times FROM g)
SELECT game_id, option, count(*) AS matches, CAST(sum(TRY_CAST(cards AS BIGINT)) AS BIGINT) AS cards,
       CAST(sum(TRY_CAST(fact_cards AS BIGINT)) AS BIGINT) AS fact_cards,
       CAST(sum(TRY_CAST(play_times AS BIGINT)) AS BIGINT) AS play_times,
       CAST(sum(TRY_CAST(fact_times AS BIGINT)) AS BIGINT) AS fact_times
FROM e GROUP BY ALL
"""

LOG_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '^/logs/([^/]+)/', 1) AS log_type,
       CAST(try_strptime(nullif(regexp_extract(path, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d') AS DATE) AS day,
       count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM log_lines GROUP BY path
"""

LOG_COMPACTION_SQL = f"""
WITH i AS ({LOG_INVENTORY_SQL})
SELECT log_type, day, sum(bytes) / 1048576.0 AS mib, CAST(greatest(1, floor(sum(bytes) / 1048576.0 / 128)) AS INTEGER)
       AS files
FROM i WHERE day = (SELECT max(day) FROM i) GROUP BY ALL
"""

CALL_RECORD_INGEST_SQL = f"""
WITH f AS (SELECT {_DUCK_SPLIT} AS f FROM log_lines WHERE starts_with(path, '{CALLS_PREFIX}')),
t AS (SELECT f, CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS stat_date,
             try_strptime(f[11], '%Y-%m-%d %H:%M:%S') AS start_time, try_strptime(f[12], '%Y-%m-%d %H:%M:%S') AS end_time
      FROM f)
SELECT f[1] AS record_id, stat_date, f[3] AS switch_id, TRY_CAST(f[4] AS INTEGER) AS domain, f[5] AS call_type,
       f[6] AS calling, f[7] AS called, start_time, end_time, TRY_CAST(f[13] AS INTEGER) AS duration, f[25] AS flag
FROM t WHERE len(f) >= 25 AND stat_date IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
"""

BID_REQUEST_DEDUP_SQL = "SELECT DISTINCT * FROM bid_requests"
