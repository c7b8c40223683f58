"""Writers for tables, partitions and text outputs.

Every writer replaces what it owns and nothing else, so a job can be rerun
after a failure and leave the same files behind.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_path(root: str, spec: Mapping[str, object]) -> str:
    """Folder of one Hive-style partition, such as ``root/d=20240301/target=ip``."""
    parts = "/".join(f"{k}={v}" for k, v in spec.items())
    return f"{root.rstrip('/')}/{parts}"


def replace_partition(df: DataFrame, root: str, spec: Mapping[str, object], files: int | None = None) -> str:
    """Overwrite exactly one partition of a Parquet table and leave the others alone.

    The partition folder is rewritten as a whole, so an empty ``df`` clears it
    (static ``INSERT OVERWRITE ... PARTITION`` semantics).  Partition columns
    in ``df`` are dropped: their values live in the folder names.
    """
    path = partition_path(root, spec)
    out = df.drop(*[k for k in spec if k in df.columns])
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").parquet(path)
    return path


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Parquet with an optional fixed file count (a shuffle into ``files`` tasks)."""
    (df.repartition(files) if files else df).write.mode("overwrite").parquet(path)


#: Rows that one file of a partitioned table gets at most on average.
FILE_ROWS = 1_000_000


def deal_to_writers(df: DataFrame, by: list[str], writers: DataFrame) -> DataFrame:
    """The rows, partitioned so that each folder's rows lie in exactly as many partitions as planned.

    ``writers`` has a row (``by``, writers) for each folder.  No partition holds rows
    of two folders, so a write partitioned by ``by`` makes one file for each.
    A row's place among its folder's writers is a hash of the row, so a retried
    task deals it out the same way.  Rows of unplanned folders are left out.
    """
    plan, total = [], 0
    for row in writers.select(*by, "writers").orderBy(*by).collect():  # one row per folder, which a commit lists as well
        plan.append((*row, total))
        total += row["writers"]
    if not plan:
        return df.where("false")
    names = [f"_by_{c}" for c in by]
    schema = ", ".join(f"{n} {writers.schema[c].dataType.simpleString()}" for n, c in zip(names, by)) + ", _writers int, _first int"
    plan = df.sparkSession.createDataFrame(plan, schema)
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(by, names)]
    target = (F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_writers"))).cast("int")
    return df.join(F.broadcast(plan), same).withColumn("_to", target).repartitionById(total, "_to").select(*df.columns)


def spread_by_size(df: DataFrame, by: list[str], file_rows: int = FILE_ROWS) -> DataFrame:
    """The rows, with a writer for every ``file_rows`` rows of a folder, so small folders get one file and none waits for a hot one."""
    counts = df.groupBy(*by).agg(F.ceil(F.count("*") / file_rows).cast("int").alias("writers"))
    return deal_to_writers(df, by, counts)


def append_partitioned(df: DataFrame, path: str, by: list[str], file_rows: int = FILE_ROWS) -> None:
    """Append rows to a Parquet table partitioned by ``by``, in files of about ``file_rows`` rows."""
    spread_by_size(df, by, file_rows).write.mode("append").partitionBy(*by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str | None = None) -> None:
    """Rows as delimited text.  Nulls are written as empty fields, never skipped."""
    w = df.write.mode("overwrite").option("sep", sep).option("quote", "\u0000").option("emptyValue", "")
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_gzip(df: DataFrame, path: str, files: int | None = None, sep: str = "\t") -> None:
    """Replace ``path`` with gzip-compressed delimited text in ``files`` files."""
    write_delimited(df.repartition(files) if files else df, path, sep=sep, compression="gzip")


def write_lines(df: DataFrame, col: str, path: str, files: int | None = None) -> None:
    """One text line per row from a string column."""
    out = df.select(F.col(col).cast("string").alias("value"))
    (out.repartition(files) if files else out).write.mode("overwrite").text(path)


def write_by_time_slot(df: DataFrame, ts: str, path: str, minutes: int = 5, file_rows: int = FILE_ROWS) -> None:
    """Route each row to a ``day=/slot=`` folder by its time's slot of the (UTC) day, in files of about ``file_rows`` rows."""
    secs = F.unix_seconds(F.col(ts))
    routed = df.withColumn("day", F.date_from_unix_date(F.floor(secs / 86400).cast("int"))) \
        .withColumn("slot", (F.pmod(secs, F.lit(86400)) / 60 / minutes).cast("int"))
    spread_by_size(routed, ["day", "slot"], file_rows).write.mode("overwrite").partitionBy("day", "slot").parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, writers: int = 10) -> None:
    """Overwrite a database table from ``writers`` parallel connections."""
    df.repartition(writers).write.jdbc(url, table, mode="overwrite", properties=properties or {})


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` (and optional ``key``) column to a topic (needs the Kafka connector)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
