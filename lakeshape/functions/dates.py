"""Date and time expressions.  Invalid text becomes NULL, never an error,
whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(c: Column) -> Column:
    """``yyyyMMdd`` text -> date; anything but eight digits forming a real
    calendar date gives NULL."""
    s = c.cast("string")
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text -> date; empty or invalid text gives NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dmy_date(c: Column) -> Column:
    """``dd/MM/yyyy`` text -> date; anything else gives NULL."""
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "dd/MM/yyyy"))


def parse_date(c: Column, formats: list[str]) -> Column:
    """First format that parses wins; NULL when none does."""
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


_TIME_RE = r"^([0-9]{1,2}):([0-9]{1,2})$"


def normalize_time(c: Column) -> Column:
    """``H:M`` text (hour 0-23, minute 0-59, one or two digits each) ->
    ``HH:MM:00``; anything else gives NULL."""
    h = F.regexp_extract(c, _TIME_RE, 1)
    m = F.regexp_extract(c, _TIME_RE, 2)
    ok = c.rlike(_TIME_RE)
    hi = F.when(ok, h.cast("int"))
    mi = F.when(ok, m.cast("int"))
    return F.when(ok & (hi <= 23) & (mi <= 59), F.format_string("%02d:%02d:00", hi, mi))


def epoch_to_date(c: Column) -> Column:
    """Unix seconds -> UTC calendar date, independent of the session zone."""
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def year_to_date(c: Column, lo: int = 1, hi: int = 9999) -> Column:
    """Bare year -> 1 January of that year, behind a range test."""
    y = c.cast("int")
    return F.when((y >= lo) & (y <= hi), F.make_date(y, F.lit(1), F.lit(1)))


def date_parts(c: Column, prefix: str = "") -> list[Column]:
    """Year, month, day and weekday (0 = Sunday .. 6 = Saturday)."""
    return [
        F.year(c).alias(f"{prefix}year"),
        F.month(c).alias(f"{prefix}month"),
        F.dayofmonth(c).alias(f"{prefix}day"),
        (F.dayofweek(c) - 1).alias(f"{prefix}weekday"),
    ]


def path_date_parts(path: Column) -> list[Column]:
    """Integer year, month and day from ``.../yyyy/mm/dd/<name>`` paths."""
    pat = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$"
    return [
        F.regexp_extract(path, pat, i).try_cast("int").alias(name)
        for i, name in ((1, "ingest_year"), (2, "ingest_month"), (3, "ingest_day"))
    ]
