"""The reseller card-transfer graph and the reports built on it.

Vertices are agents (``agentid`` of the daily snapshots) with ``created``, the
earliest creation time seen; edges are card transfers whose sender and
receiver ids are integers, weighted by the absolute card count.  Parallel
and repeated transfers stay as separate edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day, parse_utc, utc_date
from quarry.operators import graph as G
from quarry.sources.tables import read_table


def transfer_graph_of(agent_days: DataFrame, transfers: DataFrame) -> G.Graph:
    vertices = agent_days.groupBy(F.col("agentid").alias("id")).agg(F.min(parse_utc("createtime")).alias("created")) \
        .where(F.col("id").isNotNull())
    src, dst = F.col("agent_id").try_cast("bigint"), F.col("to_agent_id").try_cast("bigint")
    edges = transfers.where(src.isNotNull() & dst.isNotNull()).select(
        src.alias("src"), dst.alias("dst"), F.abs("card_num").cast("bigint").alias("weight"))
    return G.build(vertices, edges)


def load(spark: SparkSession, tables: str) -> G.Graph:
    return transfer_graph_of(read_table(spark, tables, "agent_days"), read_table(spark, tables, "card_transfers"))


def save(g: G.Graph, root: str) -> None:
    """Write the vertex and edge tables the graph reports read."""
    g.vertices.write.mode("overwrite").parquet(f"{root.rstrip('/')}/vertices")
    g.edges.write.mode("overwrite").parquet(f"{root.rstrip('/')}/edges")


def transfer_graph(spark: SparkSession, tables: str, publish_to: str | None = None) -> DataFrame:
    """Agents with creation time, default flag and edge counts; ``publish_to`` gets the graph tables."""
    g = load(spark, tables)
    if publish_to:
        save(g, publish_to)
    z = F.lit(0).cast("bigint")
    return g.vertices.join(G.degrees(g), "id", "left").select(
        "id", "created", "is_default", F.coalesce("out_degree", z).alias("out_edges"),
        F.coalesce("in_degree", z).alias("in_edges"))


def graph_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """In-, out- and total degree of every agent with a transfer."""
    return G.degrees(load(spark, tables)).select("id", "in_degree", "out_degree", "degree")


def graph_max_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Top agent by in-, out- and total degree."""
    return G.max_degrees(load(spark, tables))


def graph_balanced_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Agents whose in-degree equals their out-degree."""
    return G.balanced_vertices(load(spark, tables))


def graph_top_follower(spark: SparkSession, tables: str) -> DataFrame:
    """Each agent's oldest in-neighbour."""
    return G.top_in_neighbour(load(spark, tables), "created")


def graph_shortest_paths(spark: SparkSession, tables: str, source: int | None = None,
                         max_iter: int = 1000) -> DataFrame:
    """Weighted distance from one agent (default the smallest id) to every agent."""
    g = load(spark, tables)
    if source is None:
        source = g.vertices.agg(F.min("id")).first()[0]
    return G.shortest_paths(g, source, "weight", max_iter)


def graph_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Longest incoming transfer chain per agent; fails on a directed cycle."""
    return G.depth(load(spark, tables))


def graph_second_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Agents two hops away and not directly linked, with the number of middle agents."""
    return G.second_degree(load(spark, tables))


def graph_subgraph(spark: SparkSession, tables: str, cutoff: dt.datetime | None = None,
                   publish_to: str | None = None) -> DataFrame:
    """Transfers among agents created before the cut-off; ``publish_to`` gets the kept vertices."""
    cutoff = cutoff or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    g = load(spark, tables)
    sub = G.subgraph(g, F.col("created").isNotNull() & (F.unix_seconds("created") < int(cutoff.timestamp())))
    if publish_to:
        sub.vertices.write.mode("overwrite").parquet(publish_to)
    return sub.edges.select("src", "dst", "weight")


def graph_triplets(spark: SparkSession, tables: str) -> DataFrame:
    """Transfer edges with both endpoints' creation times."""
    return G.triplets(load(spark, tables), ["created"]).select("src", "dst", "weight", "src_created", "dst_created")


def graph_net_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Cards received minus cards sent per agent, from messages along the edges."""
    m = G.aggregate_messages(load(spark, tables), to_src=-F.col("weight"), to_dst=F.col("weight"))
    return m.select("id", F.col("value").cast("bigint").alias("net"), "messages")


def graph_flow_shares(spark: SparkSession, tables: str, as_of: str | None = None, sizes_to: str | None = None) -> DataFrame:
    """Each link's share of the cards its sender moves, and both agents' ages in days.

    ``sizes_to`` gets the numbers of vertices and edges of the graph.
    """
    g = load(spark, tables)
    as_of = as_of or read_table(spark, tables, "agent_days").agg(F.max("target_day")).first()[0]
    age = F.datediff(parse_day(F.lit(as_of)), utc_date("created")).alias("age_days")
    if sizes_to:
        g.vertices.agg(F.count(F.lit(1)).alias("vertices")).crossJoin(g.edges.agg(F.count(F.lit(1)).alias("edges"))) \
            .write.mode("overwrite").parquet(sizes_to)
    links = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("weight"))
    sent = links.groupBy("src").agg(F.sum("weight").alias("sent"))
    aged = G.Graph(g.vertices.select("id", age), links.join(sent, "src"))
    return G.triplets(aged, ["age_days"]).select(
        "src", "dst", "edges", "weight", F.when(F.col("sent") != 0, F.col("weight") / F.col("sent")).alias("share"),
        "src_age_days", "dst_age_days")


# ---------------------------------------------------------------- reference SQL (DuckDB)

VERTICES_SQL = """
SELECT agentid AS id, min(try_strptime(createtime, '%Y-%m-%d %H:%M:%S')) AS created FROM agent_days
WHERE agentid IS NOT NULL GROUP BY agentid
"""
EDGES_SQL = """
SELECT TRY_CAST(agent_id AS BIGINT) AS src, TRY_CAST(to_agent_id AS BIGINT) AS dst, CAST(abs(card_num) AS BIGINT) AS weight
FROM card_transfers WHERE TRY_CAST(agent_id AS BIGINT) IS NOT NULL AND TRY_CAST(to_agent_id AS BIGINT) IS NOT NULL
"""
_GRAPH = f"""
WITH v0 AS ({VERTICES_SQL}), e AS ({EDGES_SQL}),
ends AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
v AS (SELECT id, created, false AS is_default FROM v0
      UNION ALL SELECT id, CAST(NULL AS TIMESTAMP), true FROM ends WHERE id NOT IN (SELECT id FROM v0)),
outs AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
ins AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst)
"""

TRANSFER_GRAPH_SQL = _GRAPH + """
SELECT v.id, v.created, v.is_default, coalesce(o.n, 0) AS out_edges, coalesce(i.n, 0) AS in_edges
FROM v LEFT JOIN outs o USING (id) LEFT JOIN ins i USING (id)
"""

GRAPH_DEGREES_SQL = _GRAPH + """
SELECT id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
FROM (SELECT id FROM outs UNION SELECT id FROM ins) LEFT JOIN ins i USING (id) LEFT JOIN outs o USING (id)
"""

GRAPH_MAX_DEGREE_SQL = f"""
WITH d AS ({GRAPH_DEGREES_SQL})
SELECT 'in' AS kind, arg_max(id, (in_degree, -id)) AS id, max(in_degree) AS degree FROM d HAVING count(*) > 0
UNION ALL SELECT 'out', arg_max(id, (out_degree, -id)), max(out_degree) FROM d HAVING count(*) > 0
UNION ALL SELECT 'total', arg_max(id, (degree, -id)), max(degree) FROM d HAVING count(*) > 0
"""

GRAPH_BALANCED_VERTICES_SQL = _GRAPH + """
SELECT v.id, coalesce(i.n, 0) AS degree FROM v LEFT JOIN outs o USING (id) LEFT JOIN ins i USING (id)
WHERE coalesce(i.n, 0) = coalesce(o.n, 0)
"""

GRAPH_TOP_FOLLOWER_SQL = _GRAPH + """
, f AS (SELECT e.dst AS id, arg_min(e.src, (s.created IS NULL, s.created, e.src)) AS follower
        FROM e JOIN v s ON s.id = e.src GROUP BY e.dst)
SELECT v.id, f.follower FROM v LEFT JOIN f USING (id)
"""

GRAPH_SUBGRAPH_SQL = _GRAPH + """
SELECT e.src, e.dst, e.weight FROM e
WHERE e.src IN (SELECT id FROM v WHERE created < TIMESTAMP '2024-01-01 00:00:00')
  AND e.dst IN (SELECT id FROM v WHERE created < TIMESTAMP '2024-01-01 00:00:00')
"""

GRAPH_TRIPLETS_SQL = _GRAPH + """
SELECT e.src, e.dst, e.weight, s.created AS src_created, d.created AS dst_created
FROM e LEFT JOIN v s ON s.id = e.src LEFT JOIN v d ON d.id = e.dst
"""

GRAPH_NET_CARDS_SQL = _GRAPH + """
SELECT id, CAST(sum(w) AS BIGINT) AS net, count(*) AS messages FROM (
  SELECT dst AS id, weight AS w FROM e UNION ALL SELECT src, -weight FROM e) GROUP BY id
"""

GRAPH_SECOND_DEGREE_SQL = _GRAPH + """
, u AS (SELECT DISTINCT src, dst FROM e)
SELECT a.src, b.dst, count(DISTINCT a.dst) AS via FROM u a JOIN u b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM u c WHERE c.src = a.src AND c.dst = b.dst)
GROUP BY a.src, b.dst
"""

GRAPH_FLOW_SHARES_SQL = """
WITH e AS (SELECT TRY_CAST(agent_id AS BIGINT) AS src, TRY_CAST(to_agent_id AS BIGINT) AS dst, abs(card_num) AS w FROM card_transfers),
l AS (SELECT src, dst, count(*) AS edges, CAST(sum(w) AS BIGINT) AS weight FROM e
      WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
a AS (SELECT agentid AS id, (SELECT strptime(max(target_day), '%Y%m%d')::DATE FROM agent_days)
             - min(try_strptime(createtime, '%Y-%m-%d %H:%M:%S'))::DATE AS age FROM agent_days GROUP BY agentid)
SELECT src, dst, edges, weight, weight / nullif(sum(weight) OVER (PARTITION BY src), 0) AS share,
       CAST(s.age AS INTEGER) AS src_age_days, CAST(d.age AS INTEGER) AS dst_age_days
FROM l LEFT JOIN a s ON s.id = src LEFT JOIN a d ON d.id = dst
"""
