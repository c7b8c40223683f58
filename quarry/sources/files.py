"""Readers for text, delimited, JSON, vector, database and cell-store inputs.

All of them return lazy DataFrames.  File readers keep provenance from the
``_metadata`` column instead of per-file loops, so one scan covers any
number of files.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_fields


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the files or folders, as ``line``."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_edge_list(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Edges ``(src, dst)`` from lines of two whitespace-separated integer ids; ``#`` lines are comments.

    Lines that do not hold exactly two integers are dropped.
    """
    text = spark.read.text(paths).select(F.trim("value").alias("line")).where(~F.col("line").startswith("#"))
    parts = text.select(F.split("line", r"\s+").alias("p")).where(F.size("p") == 2)
    e = parts.select(F.get("p", 0).try_cast("bigint").alias("src"), F.get("p", 1).try_cast("bigint").alias("dst"))
    return e.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def read_with_filename(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines tagged with the base name of the file they came from."""
    return spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))


def read_day_dirs(spark: SparkSession, paths: str | list[str], sep: str = "\t",
                  layout: dict[str, tuple[int, str]] | None = None) -> DataFrame:
    """Lines from several globs, with ``data_day`` taken from the name of the file's folder."""
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("data_day"))
    return with_layout(lines, sep, layout) if layout else lines


def with_layout(lines: DataFrame, sep: str, layout: dict[str, tuple[int, str]]) -> DataFrame:
    """Typed fields picked by zero-based position; bad values become null, missing fields too."""
    f = split_fields("line", sep)
    cols = [F.get(f, pos).try_cast(typ).alias(name) for name, (pos, typ) in layout.items()]
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*cols, *keep)


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str,
                   layout: dict[str, tuple[int, str]]) -> DataFrame:
    """Comma, tab or pipe lines without quoting, typed by a ``{name: (position, type)}`` layout."""
    return with_layout(read_lines(spark, paths), sep, layout)


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema: str | None = None,
             infer: bool = False, names: list[str] | None = None) -> DataFrame:
    """CSV with an optional header; a declared schema avoids the extra inference scan."""
    r = spark.read.option("sep", sep).option("header", header)
    if schema:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    df = r.csv(path)
    return df.toDF(*names) if names else df


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines, bound to a schema when one is given."""
    return spark.read.schema(schema).json(path) if schema else spark.read.json(path)


def read_days(spark: SparkSession, table: str, day_from: str | None = None, day_to: str | None = None,
              day_col: str = "target_day") -> DataFrame:
    """A catalog table cut to a day range; the predicate prunes partitions."""
    df = spark.table(table)
    if day_from is not None:
        df = df.where(F.col(day_col) >= day_from)
    if day_to is not None:
        df = df.where(F.col(day_col) <= day_to)
    return df


def read_key_value(spark: SparkSession, path: str, skip_prefix: str = "ignore", sep: str = ",") -> DataFrame:
    """The first two fields of each line as ``key`` and ``value``; blank, short and skipped lines drop out."""
    f = F.split(F.col("value"), sep)
    return spark.read.text(path).where(~F.col("value").startswith(skip_prefix) & (F.trim("value") != "")) \
        .where(F.size(f) >= 2).select(F.get(f, 0).alias("key"), F.get(f, 1).alias("value"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, length, content)`` row per file."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "content")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors in LIBSVM format."""
    r = spark.read.format("libsvm")
    if num_features:
        r = r.option("numFeatures", num_features)
    return r.load(path)


def read_labeled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated lines: a label followed by dense features."""
    parts = F.split(F.trim(F.col("value")), r"\s+")
    nums = F.transform(parts, lambda x: x.try_cast("double"))
    return spark.read.text(path).where(F.trim("value") != "").select(
        F.get(nums, 0).alias("label"), array_to_vector(F.slice(nums, 2, F.size(nums) - 1)).alias("features"))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A whole database table (needs the driver jar on the classpath)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_range(spark: SparkSession, url: str, query: str, column: str, lower: int, upper: int, partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """A table or ``(subquery) alias`` read in ``partitions`` ranges of ``column``; the bounds only set the stride."""
    return spark.read.jdbc(url, query, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def read_jdbc_predicates(spark: SparkSession, url: str, table: str, predicates: list[str],
                         properties: dict | None = None) -> DataFrame:
    """One partition per predicate, such as ``ID % 10 = i``."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def read_wide_rows(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """Cells ``(row_key, family, qualifier, value, version)`` of one family as one row per key; absent cells are null.

    A cell's latest version counts; of versions put at the same time, the larger value.
    """
    latest = F.max_by("value", F.struct("version", "value"))
    return cells.where(F.col("family") == family).groupBy("row_key").pivot("qualifier", qualifiers).agg(latest)
