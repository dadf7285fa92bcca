"""Calendar expressions over zoneless wall-clock timestamps.

Everything here is a native Column expression, so it stays inside whole-stage
code generation and never depends on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_floor(ts: Column) -> Column:
    """Floor a ``timestamp_ntz`` to the start of its wall-clock hour.

    Built from the calendar fields instead of ``date_trunc`` (which returns a
    zoned timestamp), so the session zone can never shift a daylight-saving
    hour. The repeated autumn hour stays one hour; the skipped spring hour
    simply has no rows.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(d: Column) -> Column:
    """Midnight of a date as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))


def weekday_sunday(ts: Column) -> Column:
    """Weekday with Sunday = 0 .. Saturday = 6 (the stored master calendar)."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_monday(ts: Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6 (the request calendar)."""
    return F.weekday(ts).cast("int")


def block_week(ts: Column) -> Column:
    """Week number counted in 7-day blocks from 1 January (1 .. 53)."""
    return (F.floor((F.dayofyear(ts) - 1) / 7) + 1).cast("int")


def iso_week(ts: Column) -> Column:
    """ISO 8601 week number."""
    return F.weekofyear(ts).cast("int")


def sunday_calendar(ts: Column) -> dict[str, Column]:
    """The five stored calendar columns of the master table."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "weekday": weekday_sunday(ts),
        "hour": F.hour(ts).cast("int"),
        "calendar_week": block_week(ts),
    }


def cyclical(x: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi x / period``."""
    angle = F.lit(2 * math.pi) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def weekend_flag(weekday: Column) -> Column:
    """1 when the weekday number is 5 or 6, else 0.

    On the Monday-based calendar that is Saturday and Sunday; on the stored
    Sunday-based calendar it is Friday and Saturday.
    """
    return weekday.isin(5, 6).cast("int")


def encodings(hour: Column, weekday: Column) -> dict[str, Column]:
    """Cyclical hour and weekday encodings plus the weekend flag."""
    hs, hc = cyclical(hour, 24)
    ws, wc = cyclical(weekday, 7)
    return {
        "hour_sin": hs,
        "hour_cos": hc,
        "weekday_sin": ws,
        "weekday_cos": wc,
        "is_weekend": weekend_flag(weekday),
    }


def iso_calendar(ts: Column) -> dict[str, Column]:
    """Request-side calendar: Monday-based weekday, ISO week and encodings."""
    wd = weekday_monday(ts)
    hr = F.hour(ts).cast("int")
    out = {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "weekday": wd,
        "hour": hr,
        "iso_week": iso_week(ts),
    }
    enc = encodings(hr, wd)
    out["is_weekend"] = enc.pop("is_weekend")
    out.update(enc)
    return out


def is_repeated_hour(ts: Column) -> Column:
    """Whether the wall clock shows this hour twice: 02:00 on the last Sunday of October."""
    return (F.month(ts) == 10) & (F.dayofmonth(ts) > 24) & (F.dayofweek(ts) == 1) & (F.hour(ts) == 2)


# Accepted request date layouts: year first and day first.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy")
_DATE_SHAPES = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z")


def parse_date_text(text: Column) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` or ``dd-MM-yyyy`` into a date.

    Anything else (padding, one-digit parts, impossible dates such as
    2025-02-30, words) gives NULL. ``try_to_date`` never raises under ANSI.
    """
    parsed = [
        F.when(text.rlike(shape), F.try_to_date(text, fmt))
        for fmt, shape in zip(DATE_FORMATS, _DATE_SHAPES)
    ]
    return F.coalesce(*parsed)
