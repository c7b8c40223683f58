"""Streaming sources: broker topics, sockets and replays of stored records.

Replays read a Parquet table as a file stream, so a stored copy of a topic
drives exactly the same streaming plan a live Kafka subscription would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

# The record layout of a Kafka topic as Spark's Kafka source exposes it.
RECORD_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that matches the table whether it is one Parquet file or a folder of them."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def replay_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of a stored table; new files added to it arrive as new micro-batches."""
    if schema is None:
        schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(tables_dir, name))


def replay_records(spark: SparkSession, tables_dir: str, name: str = "stream_records",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored broker records with the declared record schema."""
    return replay_table(spark, tables_dir, name, RECORD_SCHEMA, max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to live topics (needs the Kafka connector on the classpath).

    Progress is kept in the query's checkpoint, so a restart resumes where the
    last committed batch ended; ``starting`` applies only to a fresh checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def kafka_range(spark: SparkSession, servers: str, ranges: list[tuple[str, int, int, int]]) -> DataFrame:
    """Batch read of ``[from, until)`` offsets per topic partition from a live broker."""
    import json
    starting: dict = {}
    ending: dict = {}
    for topic, part, lo, hi in ranges:
        starting.setdefault(topic, {})[str(part)] = lo
        ending.setdefault(topic, {})[str(part)] = hi
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("assign", json.dumps({t: [int(p) for p in ps] for t, ps in starting.items()}))
            .option("startingOffsets", json.dumps(starting)).option("endingOffsets", json.dumps(ending)).load())


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket (for demos; not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
