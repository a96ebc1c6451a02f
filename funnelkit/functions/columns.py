"""Scalar column expressions shared by the pipelines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Far-future and far-past dates the warehouse writes for "not reached" / "unknown".
FAR_FUTURE = dt.datetime(3000, 1, 1)
FAR_PAST = dt.datetime(1000, 1, 1)
UNKNOWN_TEXT = "XNA"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (the tables store local time without zone)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def null_if(c, token) -> Column:
    """NULL when the column equals ``token`` (exact, case-sensitive), else the value."""
    return F.nullif(_col(c), F.lit(token))


def null_if_date(c, day: dt.datetime = FAR_FUTURE) -> Column:
    """NULL for a sentinel date such as 3000-01-01 or 1000-01-01."""
    return F.nullif(_col(c), ts_lit(day))


def null_if_empty(c) -> Column:
    """Empty text is treated as missing."""
    return F.nullif(_col(c), F.lit(""))


def indicator(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def recode(c, mapping: Iterable[tuple], default=None) -> Column:
    """Map codes to labels with an ordered ``CASE``; others get ``default``.

    ``default`` may be a Column (for pass-through) or a literal/None.
    """
    c = _col(c)
    expr = None
    for code, label in mapping:
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if expr is None else expr.otherwise(dflt)


def parse_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to ``timestamp_ntz``; NULL stays NULL, malformed text raises."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt))


def shift_hours(c, hours: int) -> Column:
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def day_of(c) -> Column:
    """Calendar day of a timestamp (or date)."""
    return F.to_date(_col(c))


def local_time(instant: dt.datetime, zone: str) -> dt.datetime:
    """The local time without zone at an instant; an instant without zone counts as UTC."""
    return (instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def local_date(instant, zone: str, offset_days: int = 0) -> Column:
    """The calendar day in ``zone`` at an instant (``timestamp``), moved by ``offset_days``, whatever the session's time zone."""
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), _col(instant).cast("timestamp_ntz"))
    return F.date_add(F.to_date(local), offset_days)


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 of a local timestamp (fraction dropped, no zone)."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit(dt.datetime(1970, 1, 1)), _col(c))
    return F.floor(micros / F.lit(1_000_000))


def from_epoch_seconds(c) -> Column:
    """The local timestamp (``timestamp_ntz``) of whole seconds since 1970-01-01, with no zone."""
    return ts_lit(dt.datetime(1970, 1, 1)) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(c).cast("decimal(18,6)"))


def minutes_between(start, end) -> Column:
    """Elapsed minutes from ``start`` to ``end``, fractions of seconds included, rounded half away from zero."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.round(micros.cast("decimal(20,0)") / F.lit(60_000_000)).cast("bigint")


def extract_click_id(url) -> Column:
    """Text after the first ``clickid=`` (anywhere, not anchored) up to ``&``.

    Not URL-decoded; empty or absent gives NULL.
    """
    return F.nullif(F.regexp_extract(_col(url), r"clickid=([^&]*)", 1), F.lit(""))


def surrogate_key(*cols) -> Column:
    """MD5 over the values joined by ``-``, NULL written as an empty part.

    Each part is escaped and tagged so that two key tuples give the same digest
    exactly when they are equal null-safe (an empty string differs from NULL,
    and a ``-`` inside a value cannot shift a boundary).
    """
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("")).otherwise(
            F.concat(F.lit("v"), F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("-"), F.lit("\\-")))))
    return F.md5(F.concat_ws("-", *parts))
