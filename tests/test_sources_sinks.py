"""Round trips for readers and writers, each in a fresh temporary folder."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from quarry.plans.calendar import date_dimension
from quarry.sinks import files as sinks
from quarry.sources import files as src
from tests.conftest import rows_of


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as f:
        f.write(text)


def test_lines_filename_and_day_dirs(spark, tmp_path):
    _write(tmp_path / "20240301", "a.txt", "x\ty\tz\n1\t2\n")
    _write(tmp_path / "20240302", "b.txt", "p\tq\tr\n")
    lines = src.read_with_filename(spark, str(tmp_path / "*" / "*.txt"))
    assert sorted((r["line"], r["file_name"]) for r in lines.collect()) == [
        ("1\t2", "a.txt"), ("p\tq\tr", "b.txt"), ("x\ty\tz", "a.txt")]
    days = src.read_day_dirs(spark, [str(tmp_path / "20240301"), str(tmp_path / "20240302")], "\t",
                             {"third": (2, "string"), "first": (0, "string")})
    assert rows_of(days) == sorted([("r", "p", "20240302"), ("z", "x", "20240301"), (None, "1", "20240301")],
                                   key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def test_delimited_drops_trailing_empty_fields(spark, tmp_path):
    _write(tmp_path, "d.txt", "a|1|x||\nb|oops|y\n")
    df = src.read_delimited(spark, str(tmp_path / "d.txt"), "|", {"k": (0, "string"), "n": (1, "int"), "e": (3, "string")})
    assert sorted(rows_of(df)) == sorted([("a", 1, None), ("b", None, None)])


def test_csv_json_key_value(spark, tmp_path):
    _write(tmp_path, "p.csv", "name;age\nann;31\nbob;x\n")
    df = src.read_csv(spark, str(tmp_path / "p.csv"), sep=";", schema="name string, age int")
    assert rows_of(df) == [("ann", 31), ("bob", None)]
    _write(tmp_path, "p.json", '{"name": "ann", "age": 31}\n{"name": "cy"}\n')
    assert rows_of(src.read_json(spark, str(tmp_path / "p.json"), "name string, age bigint")) == [("ann", 31), ("cy", None)]
    _write(tmp_path, "kv.txt", "k1,v1,extra\nignore,this\n\nshort\nk2,v2\n")
    assert rows_of(src.read_key_value(spark, str(tmp_path / "kv.txt"))) == [("k1", "v1"), ("k2", "v2")]


def test_whole_files_vectors_and_libsvm(spark, tmp_path):
    _write(tmp_path / "w", "one.txt", "hello")
    files = src.read_whole_files(spark, str(tmp_path / "w")).collect()
    assert len(files) == 1 and bytes(files[0]["content"]) == b"hello" and files[0]["length"] == 5
    _write(tmp_path, "v.txt", "1 0.5 2.0\n0 1.5 -1\n")
    vecs = src.read_labeled_vectors(spark, str(tmp_path / "v.txt")).collect()
    assert sorted((r["label"], list(r["features"])) for r in vecs) == [(0.0, [1.5, -1.0]), (1.0, [0.5, 2.0])]
    _write(tmp_path, "s.svm", "1 1:0.5 3:2\n0 2:1\n")
    svm = src.read_libsvm(spark, str(tmp_path / "s.svm"), 3).collect()
    assert sorted((r["label"], list(r["features"].toArray())) for r in svm) == [(0.0, [0.0, 1.0, 0.0]), (1.0, [0.5, 0.0, 2.0])]


def test_wide_rows(spark):
    cells = [("r1", "info", "a", "old", 1), ("r1", "info", "a", "new", 2), ("r1", "info", "b", "2", 1), ("r2", "info", "a", "3", 1),
             ("r2", "other", "b", "9", 1)]
    for rows in (cells, cells[::-1]):
        df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long").coalesce(1)
        assert rows_of(src.read_wide_rows(df, "info", ["a", "b"])) == [("r1", "new", "2"), ("r2", "3", None)]


def test_partition_writers(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    root = str(tmp_path / "t")
    sinks.replace_partition(df, root, {"d": "20240301"})
    sinks.replace_partition(df.limit(1), root, {"d": "20240302"})
    sinks.replace_partition(df.limit(0), root, {"d": "20240301"})
    got = spark.read.parquet(root)
    assert got.where("d = 20240301").count() == 0 and got.where("d = 20240302").count() == 1
    sinks.append_partitioned(df.withColumn("d", F.lit("x")), str(tmp_path / "a"), ["d"])
    sinks.append_partitioned(df.withColumn("d", F.lit("x")), str(tmp_path / "a"), ["d"])
    assert spark.read.parquet(str(tmp_path / "a")).count() == 4


def test_writers_follow_the_size_of_a_folder(spark, tmp_path):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 300 > 0, (F.col("id") % 4).cast("string")).alias("k"))
    sinks.append_partitioned(df, str(tmp_path / "t"), ["k"], file_rows=500)
    files = {d: len([f for f in os.listdir(tmp_path / "t" / d) if f.endswith(".parquet")]) for d in os.listdir(tmp_path / "t") if "=" in d}
    assert files == {"k=hot": 4, "k=0": 1, "k=1": 1, "k=2": 1, "k=3": 1, "k=__HIVE_DEFAULT_PARTITION__": 1}
    assert rows_of(spark.read.parquet(str(tmp_path / "t")).select("id", "k")) == rows_of(df)
    sinks.append_partitioned(df.where("false"), str(tmp_path / "t"), ["k"])
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3000


def test_delimited_and_gzip_writers_keep_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", None, 1), ("b", "x", None)], "k string, v string, n int")
    sinks.write_gzip(df, str(tmp_path / "g"), files=1)
    parts = [p for p in os.listdir(tmp_path / "g") if p.endswith(".gz")]
    with gzip.open(tmp_path / "g" / parts[0], "rt") as f:
        assert sorted(f.read().splitlines()) == ["a\t\t1", "b\tx\t"]


def test_time_slot_writer(spark, tmp_path):
    ts = [dt.datetime(2024, 3, 1, 0, 4, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, 23, 59, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id int, ts timestamp")
    sinks.write_by_time_slot(df, "ts", str(tmp_path / "s"))
    back = spark.read.parquet(str(tmp_path / "s"))
    assert sorted((r["id"], r["slot"]) for r in back.collect()) == [(0, 0), (1, 287)]




def test_date_dimension_values(spark):
    d = {r["day_caption"]: r for r in date_dimension(spark).collect()}
    assert d["2018-01-01"]["date_dim_id"] == 732
    assert d["2024-03-18"]["date_dim_id"] == 3000
    assert [d[x]["week"] for x in ("2016-01-02", "2016-01-03", "2017-12-31")] == [1, 2, 1]
    assert d["2016-01-03"]["day_of_week"] == 1
    assert d["2016-05-04"]["quarter_caption"] == "2016-02" and d["2016-05-04"]["month_caption"] == "2016-05"
