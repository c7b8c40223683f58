"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Every operator is a join or an aggregate.  The two iterative ones
(shortest paths and depth) run a driver loop around distributed steps: each
round touches only the vertices that changed in the previous round, and the
state is checkpointed to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.storage import cut_lineage


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


class GraphIterationLimit(RuntimeError):
    """An iterative graph job did not settle within its iteration limit."""


class CycleError(RuntimeError):
    """The graph has a directed cycle where the computation needs a DAG."""


def build(vertices: DataFrame, edges: DataFrame, default: dict | None = None) -> Graph:
    """Graph whose endpoints missing from ``vertices`` are added with default attributes.

    Added vertices get ``is_default = true``; ``default`` maps attribute names
    to literal values (other attributes are null).
    """
    default = default or {}
    known = vertices.withColumn("is_default", F.lit(False))
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    attrs = [c for c in vertices.columns if c != "id"]
    filled = missing.select("id", *[F.lit(default.get(c)).cast(vertices.schema[c].dataType).alias(c) for c in attrs],
                            F.lit(True).alias("is_default"))
    return Graph(known.unionByName(filled), edges)


def degrees(g: Graph) -> DataFrame:
    """In, out and total degree of every vertex with an edge; parallel edges count each."""
    ends = g.edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        g.edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree")) \
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def all_degrees(g: Graph) -> DataFrame:
    """Degrees of every vertex, zero for isolated ones."""
    z = F.lit(0).cast("bigint")
    return g.vertices.select("id").join(degrees(g), "id", "left").select(
        "id", F.coalesce("in_degree", z).alias("in_degree"), F.coalesce("out_degree", z).alias("out_degree"),
        F.coalesce("degree", z).alias("degree"))


def max_degrees(g: Graph) -> DataFrame:
    """The top vertex for in, out and total degree, lowest id on ties."""
    kinds = {"in": "in_degree", "out": "out_degree", "total": "degree"}
    best = degrees(g).agg(*[F.max_by(F.struct(F.lit(kind).alias("kind"), "id", F.col(c).alias("degree")), F.struct(c, -F.col("id"))).alias(kind)
                            for kind, c in kinds.items()])
    return best.select(F.explode(F.array_compact(F.array(*kinds))).alias("b")).select("b.*")


def balanced_vertices(g: Graph) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    d = all_degrees(g)
    return d.where(F.col("in_degree") == F.col("out_degree")).select("id", F.col("in_degree").alias("degree"))


def triplets(g: Graph, attrs: list[str]) -> DataFrame:
    """Edges with the chosen attributes of both endpoints as ``src_<a>`` and ``dst_<a>``."""
    def side(prefix):
        return g.vertices.select(F.col("id").alias(prefix), *[F.col(a).alias(f"{prefix}_{a}") for a in attrs])
    return g.edges.join(side("src"), "src", "left").join(side("dst"), "dst", "left")


def subgraph(g: Graph, vertex_predicate: Column) -> Graph:
    """Vertices that satisfy the predicate and the edges between them."""
    v = g.vertices.where(vertex_predicate)
    keep = v.select("id")
    e = g.edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi") \
        .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return Graph(v, e.select(*g.edges.columns))


def reverse(g: Graph) -> Graph:
    """The same graph with every edge pointing the other way."""
    others = [c for c in g.edges.columns if c not in ("src", "dst")]
    return Graph(g.vertices, g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others))


def join_vertices(g: Graph, table: DataFrame, fill: dict) -> Graph:
    """Attach ``table``'s columns (keyed by ``id``) to every vertex, ``fill`` giving the value for vertices it lacks."""
    cols = [c for c in table.columns if c != "id"]
    joined = g.vertices.join(table, "id", "left")
    return Graph(joined.select(*g.vertices.columns,
                               *[F.coalesce(F.col(c), F.lit(fill.get(c))).alias(c) for c in cols]), g.edges)


def map_triplets(g: Graph, attrs: list[str], exprs: dict[str, Column]) -> Graph:
    """Recompute edge attributes from the edge and its endpoints' ``src_<a>`` / ``dst_<a>`` attributes."""
    t = triplets(g, attrs).withColumns(exprs)
    return Graph(g.vertices, t.select(*[c for c in g.edges.columns if c not in exprs], *exprs))


def aggregate_messages(g: Graph, to_src: Column | None, to_dst: Column | None, agg=F.sum) -> DataFrame:
    """Send a value along each edge to either endpoint and merge per receiving vertex."""
    msgs = []
    if to_dst is not None:
        msgs.append(g.edges.select(F.col("dst").alias("id"), to_dst.alias("msg")))
    if to_src is not None:
        msgs.append(g.edges.select(F.col("src").alias("id"), to_src.alias("msg")))
    u = msgs[0]
    for m in msgs[1:]:
        u = u.unionByName(m)
    return u.groupBy("id").agg(agg("msg").alias("value"), F.count(F.lit(1)).alias("messages"))


def top_in_neighbour(g: Graph, by: str) -> DataFrame:
    """Per vertex, the in-neighbour with the smallest ``by`` (nulls last, then lowest id), or null."""
    src_attr = g.vertices.select(F.col("id").alias("src"), F.col(by).alias("_by"))
    e = g.edges.select("src", "dst").join(src_attr, "src", "left")
    rank = F.struct(F.col("_by").isNull(), F.col("_by"), F.col("src"))
    best = e.groupBy(F.col("dst").alias("id")).agg(F.min_by("src", rank).alias("follower"))
    return g.vertices.select("id").join(best, "id", "left")


def second_degree(g: Graph) -> DataFrame:
    """Pairs two hops apart and not adjacent, with the number of distinct middle vertices.

    Parallel edges are removed first, so each (src, middle, dst) path is
    produced once; a hub with many neighbours is split across tasks by
    adaptive skew-join handling.
    """
    e = g.edges.select("src", "dst").distinct()
    first = e.select(F.col("src"), F.col("dst").alias("mid"))
    second = e.select(F.col("src").alias("mid"), F.col("dst"))
    two = first.join(second, "mid").where(F.col("src") != F.col("dst"))
    pairs = two.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("via"))
    return pairs.join(e, ["src", "dst"], "left_anti")


def shortest_paths(g: Graph, source, weight: str = "weight", max_iter: int = 1000,
                   checkpoint_every: int = 1) -> DataFrame:
    """Weighted directed distance from ``source``; unreachable vertices get infinity.

    Bellman-Ford over a frontier: each round relaxes only the edges leaving
    vertices whose distance fell in the previous round.  Raises
    ``GraphIterationLimit`` instead of returning partial distances.
    """
    spark = g.edges.sparkSession
    e = cut_lineage(g.edges.groupBy("src", "dst").agg(F.min(F.col(weight).cast("double")).alias("w")))
    dist = spark.createDataFrame([(source, 0.0)], "id bigint, dist double")
    frontier = dist
    for i in range(max_iter):
        cand = frontier.join(e, frontier["id"] == e["src"]).groupBy(F.col("dst").alias("id")) \
            .agg(F.min(F.col("dist") + F.col("w")).alias("cand"))
        joined = cand.join(dist, "id", "left")
        improved = joined.where(F.col("dist").isNull() | (F.col("cand") < F.col("dist"))) \
            .select("id", F.col("cand").alias("dist"))
        improved = cut_lineage(improved)
        if improved.isEmpty():
            break
        dist = dist.join(improved.select("id"), "id", "left_anti").unionByName(improved)
        if (i + 1) % checkpoint_every == 0:
            dist = cut_lineage(dist)
        frontier = improved
    else:
        raise GraphIterationLimit(f"shortest paths did not settle in {max_iter} rounds")
    return g.vertices.select("id").join(dist, "id", "left").select(
        "id", F.coalesce("dist", F.lit(float("inf"))).alias("distance"))


def _chains(edges: DataFrame) -> DataFrame:
    """(id, root, far): vertices with one in-edge, with the first vertex up their chain that has not one, and its distance.

    Each round joins the chains to themselves and so doubles the steps they take.
    """
    one = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.max("src").alias("root"))
    chains = cut_lineage(one.where("n = 1").select("id", "root", F.lit(1).alias("far"), F.lit(True).alias("open")))
    left = chains.count()
    for _ in range(left.bit_length() + 1):
        if not left:
            break
        further = chains.select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("far").alias("_far"), F.col("open").alias("_open"))
        chains = cut_lineage(chains.join(further, "root", "left").select(
            "id", F.coalesce("_root", "root").alias("root"), (F.col("far") + F.coalesce("_far", F.lit(0))).alias("far"),
            F.coalesce("_open", F.lit(False)).alias("open")))
        left = chains.where("open").count()
    if left:
        raise CycleError(f"{left} vertices lie on or behind a directed cycle")
    return chains.select("id", "root", "far")


def depth(g: Graph, max_iter: int | None = None) -> DataFrame:
    """Length of the longest directed path ending at each vertex (0 without in-edges).

    Vertices with a single in-edge hang from another one, so whole chains are
    taken out first, in rounds that grow with the logarithm of their length.
    The rest is peeled layer by layer: a vertex gets its depth once all its
    in-neighbours have theirs.  Vertices left over when no layer can be peeled
    lie on or behind a cycle, and ``CycleError`` is raised.
    """
    e = cut_lineage(g.edges.select("src", "dst").distinct())
    chains = _chains(e)
    hung = chains.select("id")
    ends = chains.select(F.col("id").alias("src"), "root", "far")
    e = cut_lineage(e.join(hung.withColumnRenamed("id", "dst"), "dst", "left_anti").join(ends, "src", "left").select(
        F.coalesce("root", "src").alias("src"), "dst", (F.coalesce("far", F.lit(0)) + 1).alias("w")).groupBy("src", "dst").agg(F.max("w").alias("w")))
    indeg = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("left"))
    remaining = cut_lineage(g.vertices.select("id").join(hung, "id", "left_anti").join(indeg, "id", "left").select(
        "id", F.coalesce("left", F.lit(0)).alias("left"), F.lit(0).alias("depth")))
    total = remaining.count()
    frontier = remaining.where(F.col("left") == 0).select("id", "depth")
    done, assigned, level = frontier, frontier.count(), 0
    remaining = remaining.where(F.col("left") > 0)
    while assigned < total:
        if max_iter is not None and level >= max_iter:
            raise GraphIterationLimit(f"depth did not settle in {max_iter} rounds")
        hits = frontier.join(e, frontier["id"] == e["src"]).groupBy(F.col("dst").alias("id")) \
            .agg(F.count(F.lit(1)).alias("hit"), F.max(F.col("depth") + F.col("w")).alias("best"))
        state = cut_lineage(remaining.join(hits, "id", "left").select(
            "id", (F.col("left") - F.coalesce("hit", F.lit(0))).alias("left"), F.greatest("depth", "best").alias("depth")))
        frontier, remaining = state.where(F.col("left") == 0).select("id", "depth"), state.where(F.col("left") > 0)
        n = frontier.count()
        if n == 0:
            raise CycleError(f"{total - assigned} vertices lie on or behind a directed cycle")
        level, assigned = level + 1, assigned + n
        done = done.unionByName(frontier)
        if level % 16 == 0:
            done = cut_lineage(done)
    below = chains.join(done.select(F.col("id").alias("root"), "depth"), "root").select("id", (F.col("depth") + F.col("far")).alias("depth"))
    return done.unionByName(below).select("id", F.col("depth").cast("int"))
