"""Relational operators against pure-Python brute force on generated rows with nulls, repeats and hot keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.relational import full_mismatch, global_positions, latest_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Keys drawn from a small range so repeats and one dominant key are common; None stands for a missing key.
KEYS = st.one_of(st.none(), st.integers(0, 5), st.just(1))


@SETTINGS
@given(left=st.lists(KEYS, max_size=30), right=st.lists(KEYS, max_size=30))
def test_full_mismatch_matches_set_difference(spark, left, right):
    l_df = spark.createDataFrame([(k,) for k in left], "k int").repartition(3)
    r_df = spark.createDataFrame([(k,) for k in right], "k int").repartition(2)
    got = sorted(((r["k"], r["side"]) for r in full_mismatch(l_df, r_df, ["k"]).collect()),
                 key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    lset, rset = {k for k in left if k is not None}, {k for k in right if k is not None}
    want = [(k, "left") for k in lset - rset] + [(k, "right") for k in rset - lset]
    # A null key never equals another, so each side's null shows up as its own mismatch.
    want += [(None, "left")] * (None in left) + [(None, "right")] * (None in right)
    want.sort(key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    assert got == want


ROWS = st.lists(st.tuples(KEYS, st.integers(0, 4), st.integers(0, 3)), max_size=40)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_keeps_the_greatest_row(spark, rows):
    # The payload is a function of the ordering columns, so rows tied on them carry the same payload.
    data = [(k, ts, v, f"{ts}:{v}") for k, ts, v in rows]
    df = spark.createDataFrame(data, "k int, ts int, v int, payload string").repartition(4)
    got = {r["k"]: (r["ts"], r["v"], r["payload"]) for r in latest_per_key(df, ["k"], ["ts", "v"]).collect()}
    want = {}
    for k, ts, v, p in data:
        if k not in want or (ts, v) > want[k][:2]:
            want[k] = (ts, v, p)
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(-3, 3), max_size=50))
def test_global_positions_number_rows_in_order(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(5)
    got = global_positions(df, [F.col("v").asc(), F.col("id").desc()]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(values) + 1))
    by_position = [(r["v"], r["id"]) for r in sorted(got, key=lambda r: r["position"])]
    assert by_position == sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (t[0], -t[1]))


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3)), max_size=40))
def test_latest_per_key_ranks_missing_order_values_lowest(spark, rows):
    data = [(k, ts, v, f"{ts}:{v}") for k, ts, v in rows]
    df = spark.createDataFrame(data, "k int, ts int, v int, payload string").repartition(4)
    got = {r["k"]: r["payload"] for r in latest_per_key(df, ["k"], ["ts", "v"]).collect()}
    want = {}
    for k, ts, v, p in data:
        rank = (ts is not None, ts or 0, v)
        if k not in want or rank > want[k][0]:
            want[k] = (rank, p)
    assert got == {k: p for k, (_, p) in want.items()}
