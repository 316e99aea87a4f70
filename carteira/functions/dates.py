"""Day keys (``yyyyMMdd``) as native column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"
DAY_KEY_FORMAT = "yyyyMMdd"


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``.

    Computed from the instant's microseconds since the epoch, so it does not
    depend on the session or machine time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone`` (historical rules included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def local_day_key(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """``yyyyMMdd`` of the calendar date of an instant in ``zone``.

    ``2025-07-02 02:59:59`` UTC gives ``20250701`` in São Paulo.
    """
    return F.date_format(local_time(ts, zone), DAY_KEY_FORMAT)


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(local_time(ts, zone))


def day_key_to_date(day: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; null when not eight digits of a real date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.when(day.rlike(r"^[0-9]{8}$"), F.try_to_date(day, DAY_KEY_FORMAT))


def date_to_day_key(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, DAY_KEY_FORMAT)


def month_of(day: Column | str) -> Column:
    """``yyyyMM`` from a ``yyyyMMdd`` day key."""
    day = F.col(day) if isinstance(day, str) else day
    return F.substring(day, 1, 6)


def check_day(day: str | int) -> str:
    """Validate a day argument; an integer means the same eight digits."""
    text = str(day)
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"day must be eight digits yyyyMMdd, got {day!r}")
    return text
