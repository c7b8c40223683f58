"""Time-zone independent date and time expressions.

The jobs define their days and hours in UTC.  These expressions compute them
from epoch arithmetic or explicit zone offsets, so the result does not depend
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(epoch_seconds) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_hour(epoch_seconds) -> Column:
    """UTC hour of day (0-23) of an epoch-seconds value."""
    return F.pmod(F.floor(_col(epoch_seconds) / 3600), F.lit(24)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return epoch_day(F.unix_seconds(_col(ts)))


def parse_utc(text, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse ``text`` with ``fmt`` as a UTC wall-clock time; null when it does not parse."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_day(text, fmt: str = "yyyyMMdd") -> Column:
    """Parse a day string; null when it does not parse."""
    return F.to_date(F.try_to_timestamp(_col(text), F.lit(fmt)))


def day_string(d) -> Column:
    """A date as a ``yyyyMMdd`` string."""
    return F.date_format(_col(d), "yyyyMMdd")
