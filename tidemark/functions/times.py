"""Time parsing and formatting expressions (all results are UTC ``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# RFC 2822 date: optional weekday, day, month name, year, time with seconds, zone.
RFC2822 = (r"^(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
           r"(\d{2}):(\d{2}):(\d{2})\s+([+-]\d{4}|GMT|UT|Z)$")

# English month abbreviations in calendar order (RFC 2822 month names).
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp, independent of the session time zone."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_rfc2822(text: Column) -> Column:
    """Parse RFC 2822 date text to UTC; NULL when absent, malformed or impossible."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")

    def part(i: int) -> Column:
        return F.regexp_extract(t, RFC2822, i)

    month_map = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = month_map[F.lower(part(2))]
    local = F.try_make_timestamp_ntz(
        part(3).try_cast("int"), month, part(1).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), part(6).try_cast("decimal(8,6)"))
    zone = part(7)
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 4, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(zone.isin("GMT", "UT", "Z"), F.lit(0)).when(
        off_m < 60, sign * (off_h * 60 + off_m))
    return F.when(t.rlike(RFC2822), F.timestamp_add("MINUTE", -offset, local))


def day_of_week_sunday_zero(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1
