"""Review-date expressions: epoch-second strings to UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the timestamp range.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_prefix(raw: str | Column) -> Column:
    """The integer before the first '.' of an epoch-seconds string, or NULL.

    The fraction is cut, not rounded, and scientific notation such as
    ``1.29E+09`` reads as its leading integer.  Empty or non-numeric text is NULL.
    """
    return F.substring_index(_col(raw), ".", 1).try_cast("bigint")


def epoch_timestamp(seconds: str | Column) -> Column:
    """A ``timestamp_ntz`` holding the UTC wall time of epoch seconds.

    The epoch as a ``timestamp_ntz`` plus a day-time interval of the seconds,
    so the result does not depend on the session time zone.  Values outside
    the timestamp range give NULL.
    """
    s = _col(seconds)
    in_range = s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    zero = F.lit(0)
    offset = F.make_dt_interval(zero, zero, zero, s.cast("decimal(18,6)"))
    return F.when(in_range, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + offset)


def review_timestamp(raw: str | Column, strict: bool = False, tz: str = "UTC") -> Column:
    """Parse a review_date string into a ``timestamp_ntz`` wall time in ``tz`` (UTC by default).

    The result never depends on the session time zone.
    """
    seconds = epoch_prefix(raw)
    ts = epoch_timestamp(seconds)
    if tz != "UTC":
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    if strict:
        ts = F.when(_col(raw).isNull() | ts.isNotNull(), ts).otherwise(
            F.raise_error(F.concat(F.lit("unparseable review date: "), _col(raw)))
        )
    return ts
