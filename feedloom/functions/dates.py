"""Date and month expressions: ISO 8601 parsing, month steps, file months."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, or a date-time with an optional Z; read as a zone-less wall clock.
ISO_8601 = r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})Z?)?$"

# Month of a monthly file name such as yellow_tripdata_2024-10.parquet.
FILE_MONTH = r"_tripdata_(\d{4}-\d{2})\.parquet$"
FILE_CATEGORY = r"^(.*)_tripdata_"


def _part(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, ISO_8601, idx).try_cast("int")


def parse_iso(text: Column) -> Column:
    """ISO 8601 text as ``timestamp_ntz``; NULL when it does not parse or names
    an impossible date such as month 13."""
    ok = text.rlike(ISO_8601)
    hour = F.coalesce(_part(text, 4), F.lit(0))
    minute = F.coalesce(_part(text, 5), F.lit(0))
    second = F.coalesce(_part(text, 6), F.lit(0))
    ts = F.try_make_timestamp_ntz(_part(text, 1), _part(text, 2), _part(text, 3), hour, minute, second)
    return F.when(ok, ts)


def month_start(ts: Column) -> Column:
    """First instant of the month of a zone-less timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hour_start(ts: Column) -> Column:
    """The zone-less timestamp truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def add_months(ts: Column, months: Column) -> Column:
    """``ts`` plus whole calendar months, the day clamped to the month's end."""
    return ts + F.make_ym_interval(F.lit(0), months)


def month_steps(start: Column, end: Column) -> Column:
    """Array of ``struct(step_no, step_at)``: step i is start plus i months,
    each computed from start, while not after end (end included)."""
    span = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    idx = F.sequence(F.lit(0), F.greatest(span, F.lit(0)))
    steps = F.transform(idx, lambda i: F.struct(i.alias("step_no"), add_months(start, i).alias("step_at")))
    return F.filter(steps, lambda s: s["step_at"] <= end)


def ym(ts: Column) -> Column:
    """YYYY-MM of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def file_month(file_name: Column) -> Column:
    """YYYY-MM named by a monthly file name."""
    return F.regexp_extract(file_name, FILE_MONTH, 1)


def file_category(file_name: Column) -> Column:
    """Category prefix of a monthly file name."""
    return F.regexp_extract(file_name, FILE_CATEGORY, 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier,
    truncated toward zero)."""
    return ((epoch_micros(end) - epoch_micros(start)) / 1_000_000).cast("long")


# Zone-less timestamps are wall clocks.  The arithmetic below uses only their
# date and time-of-day fields, so results never depend on the session time
# zone (daylight-saving changes included).
_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less wall clock."""
    days = F.datediff(F.to_date(ts), F.to_date(F.lit("1970-01-01"))).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * _MICROS_PER_DAY + clock + micros


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    days = F.floor(micros / _MICROS_PER_DAY).cast("long")
    rest = micros - days * _MICROS_PER_DAY
    day = F.date_add(F.to_date(F.lit("1970-01-01")), days.cast("int"))
    hour = F.floor(rest / 3_600_000_000).cast("int")
    minute = F.floor((rest % 3_600_000_000) / 60_000_000).cast("int")
    second = ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)


def ntz_to_instant(ts: Column) -> Column:
    """A zone-less wall clock as the instant with that UTC wall clock, for
    event-time operators (watermarks) that need instants."""
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return from_epoch_micros(F.unix_micros(ts))


def parse_iso_value(text: str | None) -> dt.datetime | None:
    """:func:`parse_iso` for one driver-side parameter."""
    m = re.match(ISO_8601, text or "")
    if not m:
        return None
    parts = [int(x) if x else 0 for x in m.groups()]
    try:
        return dt.datetime(*parts)
    except ValueError:
        return None


def add_months_value(ts: dt.datetime, months: int) -> dt.datetime:
    """:func:`add_months` for one driver-side value."""
    y, m = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, m + 1
    return ts.replace(year=year, month=month, day=min(ts.day, calendar.monthrange(year, month)[1]))


def month_steps_value(start: dt.datetime, end: dt.datetime, include_end: bool = True) -> list[dt.datetime]:
    """:func:`month_steps` for one driver-side period (a load's own arguments)."""
    out, i = [], 0
    while True:
        step = add_months_value(start, i)
        if step > end or (step == end and not include_end):
            return out
        out.append(step)
        i += 1
