"""Scalar column helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# 0001-01-01 and the day after 9999-12-31.
FIRST_DATE_MS, END_DATE_MS = -62_135_596_800_000, 253_402_300_800_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 from both ends.

    This is the trim of word-list entries: tabs, carriage returns and other control
    characters go, while non-breaking and other Unicode spaces stay. Spark's ``trim``
    removes only the space character, so it is not used here.
    """
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def departure_hour(sdeptime: Column | str = "sdeptime") -> Column:
    """Scheduled departure hour of an ``hhmm`` time: floor(hhmm / 100) mod 24.

    Midnight written as 2400 becomes hour 0; a null time stays null.
    """
    return F.pmod(F.floor(_col(sdeptime) / F.lit(100)), F.lit(24)).cast("int")


def utc_year(epoch_ms: Column | str = "first_time_abs") -> Column:
    """UTC calendar year of a time given as milliseconds since 1970-01-01.

    Works on whole days, so the answer does not depend on the session time zone.
    """
    days = F.floor(_col(epoch_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


def utc_month(epoch_ms: Column | str = "first_time_abs") -> Column:
    """UTC calendar month (1-12) of a time given as milliseconds since 1970-01-01."""
    days = F.floor(_col(epoch_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.month(F.date_from_unix_date(days))


def utc_date(epoch_ms: Column | str = "first_time_abs") -> Column:
    """UTC date of a time in epoch milliseconds, or null outside of the years 1 to 9999."""
    ms = _col(epoch_ms)
    known = (ms >= FIRST_DATE_MS) & (ms < END_DATE_MS)
    return F.when(known, F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")))


def utc_hour_start(epoch_ms: Column | str = "first_time_abs") -> Column:
    """Start of the UTC hour holding a time in epoch milliseconds, as a timestamp."""
    hour_ms = F.floor(_col(epoch_ms) / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR)
    return F.timestamp_millis(hour_ms)


def render_map(m: Column | str, entry_sep: str = ", ") -> Column:
    """Render a map as ``{k=v, k=v}`` with entries ordered by key (binary order)."""
    entries = F.array_sort(F.map_entries(_col(m)))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(parts, entry_sep), F.lit("}"))
