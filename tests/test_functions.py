"""Column helpers against plain Python on generated values."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.dates import epoch_day, epoch_hour

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.one_of(st.none(), st.text(alphabet="aBz9É |;\t\n0123456789", max_size=30))
EPOCH = 86400 * 365


@SETTINGS
@given(seconds=st.lists(st.integers(-EPOCH * 60, EPOCH * 80), min_size=1, max_size=20))
def test_epoch_day_and_hour_are_utc_in_any_session_zone(spark, seconds):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = spark.createDataFrame([(s,) for s in seconds], "s bigint").select(
            "s", epoch_day("s").alias("day"), epoch_hour("s").alias("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in rows:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r["s"])
        assert (r["day"], r["hour"]) == (t.date(), t.hour)


def _java_space_split(text: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t]
