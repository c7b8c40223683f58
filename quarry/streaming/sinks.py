"""Streaming sinks that survive retries and restarts.

Micro-batches are at-least-once: a batch that fails is run again with the
same id.  Every sink here writes *totals* keyed by batch id or by store key,
so running a batch twice leaves the same result as running it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.relational import latest_per_key


class TotalsLog:
    """Update-mode output kept per batch id; the current state is the latest row per key."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def state(self, spark: SparkSession, schema: StructType, together: list[str] | None = None) -> DataFrame:
        """The latest row per key.

        Rows that agree in ``together``, some of the keys, share a partition, so
        a window over these columns needs no shuffle of its own.  In return a
        key's rows of several batches are shuffled one by one: use it for keys
        that few batches update, such as short time windows.
        """
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException:  # nothing written yet: no batch had rows
            return spark.createDataFrame([], schema)
        cols = [f.name for f in schema.fields]
        rows = log.select(*cols, "batch_id")
        return latest_per_key(rows.repartition(*together) if together else rows, self.keys, ["batch_id"]).select(*cols)


class BatchLog:
    """Keeps the rows that ``rows`` makes of each micro-batch, replacing a batch's rows on a retry."""

    def __init__(self, path: str, rows: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.rows = rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.rows(batch).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        try:
            return spark.read.parquet(self.path).select(*schema.names)
        except AnalysisException:  # nothing written yet
            return spark.createDataFrame([], schema)


def _write_partitions(rows: DataFrame, client_factory: Callable[[], object], kind: str, batch_size: int) -> None:
    def push(it):
        client = client_factory()
        n = 0
        for r in it:
            if kind == "hash":
                client.hset(r["name"], r["field"], r["value"])
            else:
                client.set(r["name"], r["value"])
            n += 1
            if n % batch_size == 0:
                client.execute()
        client.execute()  # errors propagate, so the batch fails and is retried
    rows.foreachPartition(push)


NO_TYPE = "(none)"


class HashCountSink:
    """Upserts hash ``<prefix><yyyy-MM-dd>``, field ``<type>``, value ``<now_ms>:<count>`` per row.

    A missing type has the field ``NO_TYPE``, apart from that of an empty one.

    Counts are running totals, so a replayed batch sets the same values again.
    """

    def __init__(self, client_factory: Callable[[], object], prefix: str = "type_count_", batch_size: int = 500):
        self.client_factory = client_factory
        self.prefix = prefix
        self.batch_size = batch_size

    def rows(self, batch: DataFrame) -> DataFrame:
        day = F.coalesce(F.date_format("target_day", "yyyy-MM-dd"), F.lit("unknown"))
        return batch.select(F.concat(F.lit(self.prefix), day).alias("name"),
                            F.coalesce("type", F.lit(NO_TYPE)).alias("field"),
                            F.concat(F.unix_millis(F.current_timestamp()).cast("string"), F.lit(":"),
                                     F.col("count").cast("string")).alias("value"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_partitions(self.rows(batch), self.client_factory, "hash", self.batch_size)


class KeyValueSink:
    """Sets string keys to values (``key``, ``value`` columns) per micro-batch."""

    def __init__(self, client_factory: Callable[[], object], batch_size: int = 500):
        self.client_factory = client_factory
        self.batch_size = batch_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_partitions(batch.select(F.col("key").alias("name"), "value"), self.client_factory, "string",
                          self.batch_size)


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One micro-batch handed to several sinks in turn (the batch is cached once)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for s in sinks:
                s(batch, batch_id)
        finally:
            batch.unpersist()
    return run
