"""Date and time display texts, independent of the session time zone.

``date_format`` on a ``timestamp_ntz`` value passes through the session
zone, so a wall-clock time inside a daylight-saving gap would print an
hour off.  Casting a ``timestamp_ntz`` to string is zone-free, so every
display text here is cut out of that canonical ``yyyy-MM-dd HH:mm:ss``
form.  All helpers are native expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(ts: str | Column) -> Column:
    return _c(ts).cast("timestamp_ntz").cast("string")


def iso_date(ts: str | Column) -> Column:
    """``yyyy-MM-dd``; NULL stays NULL."""
    return F.substring(_text(ts), 1, 10)


def br_date(ts: str | Column) -> Column:
    """``dd/MM/yyyy``; NULL stays NULL."""
    t = _text(ts)
    return F.concat(F.substring(t, 9, 2), F.lit("/"), F.substring(t, 6, 2), F.lit("/"), F.substring(t, 1, 4))


def br_datetime(ts: str | Column) -> Column:
    """``dd/MM/yyyy HH:mm`` with minutes truncated; NULL stays NULL."""
    t = _text(ts)
    return F.concat(br_date(ts), F.lit(" "), F.substring(t, 12, 5))


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM``; NULL stays NULL."""
    return F.substring(_text(ts), 1, 7)


def date_br_text(d: str | Column) -> Column:
    """A DATE value as ``dd/MM/yyyy``; NULL stays NULL."""
    t = _c(d).cast("string")
    return F.concat(F.substring(t, 9, 2), F.lit("/"), F.substring(t, 6, 2), F.lit("/"), F.substring(t, 1, 4))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _c(ts).cast("timestamp_ntz"))


def ntz_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal from a Python value or ISO text."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: _dt.date | str) -> Column:
    """A DATE literal from a Python date or ISO text."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.lit(text).cast("date")


def lenient_br_date(text: str | Column) -> Column:
    """ISO-like text to ``dd/MM/yyyy``; anything else passes through.

    When the text contains '-', its first ten characters are read as
    year-month-day with one- or two-digit month and day; a real calendar
    date is rewritten, any other text is returned unchanged.
    """
    t = _c(text)
    day = F.substring(t, 1, 10)
    parsed = F.when(day.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(day, "yyyy-M-d"))
    return F.when(F.instr(t, "-") > 0, F.coalesce(date_br_text(parsed), t)).otherwise(t)


def sao_paulo_stamp(now: _dt.datetime, zone: str = "America/Sao_Paulo") -> str:
    """Run stamp ``dd/MM/yyyy HH:mm`` of an instant in the given zone."""
    from zoneinfo import ZoneInfo

    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return now.astimezone(ZoneInfo(zone)).strftime("%d/%m/%Y %H:%M")
