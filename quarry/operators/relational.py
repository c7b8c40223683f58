"""Relational building blocks that are more than one Spark call.

Single-call operations (select, where, join, groupBy, orderBy, union) are
used directly; what lives here are the compositions jobs share: presence
audits, per-key latest rows, running paths and global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.storage import cut_lineage


def full_mismatch(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Keys present on exactly one side, with ``side`` = 'left' or 'right'."""
    lk = left.select(*on).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*on).distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, on, "full_outer")
    return j.where(F.col("_l").isNull() | F.col("_r").isNull()) \
        .select(*on, F.when(F.col("_l").isNull(), "right").otherwise("left").alias("side"))


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The whole row with the greatest ``order_by`` per key (``max_by`` on a struct); nulls rank lowest.

    An aggregate, not a window: Spark merges partial maxima map-side, so a key
    with a third of all rows still shuffles one row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order_by))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def global_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Sort globally and number the rows 1..n in that order without a single-task window.

    A range-partitioned sort keeps the work spread out; each row gets its
    index within its partition, and the per-partition row counts (one number
    per partition) give each partition's starting offset.
    """
    ordered = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pid", F.shiftright("_id", 33)) \
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    starts = df.sparkSession.createDataFrame(offsets, "_pid bigint, _start bigint")
    ordered = ordered.join(F.broadcast(starts), "_pid")
    return ordered.select((F.col("_start") + F.col("_local") + 1).cast("bigint").alias(name), *df.columns)


def running_totals(df: DataFrame, order: Column, columns: list[str]) -> DataFrame:
    """Replaces each of ``columns`` by its sum up to the row, in the given order of distinct values.

    Rows are sorted into ranges; one row of sums per range gives each range
    its start, so no task sees more than its range.
    """
    parts = cut_lineage(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))
    sums = sorted(map(tuple, parts.groupBy("_part").agg(*[F.sum(c) for c in columns]).collect()))
    starts, total = [], [0] * len(columns)
    for part, *own in sums:
        starts.append((part, *total))
        total = [a + b for a, b in zip(total, own)]
    names = [f"_start_{c}" for c in columns]
    starts = df.sparkSession.createDataFrame(starts, ", ".join(["_part int", *(f"{n} bigint" for n in names)]))
    so_far = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.join(F.broadcast(starts), "_part").select(
        *[(F.sum(c).over(so_far) + F.col(f"_start_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])
