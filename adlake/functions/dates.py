"""Day and hour values of documents, date-range chunks and reload windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HOUR_LABEL = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def strict_day(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; null for any other form or an impossible day such as 2024-02-30."""
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def rolled_day(text: Column) -> Column:
    """As ``strict_day``, but days 29 to 31 that the month lacks run on into the next: 2024-02-30 is 2024-03-01."""
    first = F.concat(F.substring(text, 1, 8), F.lit("01")).try_cast("date")
    number = F.substring(text, 9, 2).try_cast("int")
    return F.when(text.rlike(ISO_DAY), F.coalesce(text.try_cast("date"), F.when(number.between(29, 31), F.date_add(first, number - 1))))


def day_timestamp(day: Column) -> Column:
    """Midnight of a date, zoneless."""
    return day.cast("timestamp_ntz")


def hour_of_label(label: Column) -> Column:
    """Seconds into the day given by the first 8 characters (HH:MM:SS) of an hour label; null if invalid."""
    head = F.substring(label, 1, 8)
    return F.when(
        head.rlike(HOUR_LABEL + r"\z"),
        F.substring(head, 1, 2).cast("int") * 3600
        + F.substring(head, 4, 2).cast("int") * 60
        + F.substring(head, 7, 2).cast("int"),
    )


def hour_timestamp(day: Column, label: Column) -> Column:
    """Zoneless timestamp of a day plus the HH:MM:SS start of an hour label; null if either is invalid."""
    secs = hour_of_label(label)
    return F.when(
        day.isNotNull() & secs.isNotNull(),
        F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz")),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def date_chunks(start: Column, end: Column, days: int) -> Column:
    """Array of ``{chunk_from, chunk_to}`` cutting the inclusive range into pieces of ``days`` days.

    Chunks start at ``start`` and every ``days`` days after while not past ``end``; each ends
    ``days - 1`` days after its start or at ``end``. An empty array when ``start > end``.
    """
    if days < 1:
        raise ValueError("chunk length must be at least one day")
    count = F.floor(F.datediff(end, start) / F.lit(days)).cast("int") + 1
    offsets = F.when(start <= end, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        offsets,
        lambda k: F.struct(
            F.date_add(start, k * days).alias("chunk_from"),
            F.least(F.date_add(start, k * days + (days - 1)), end).alias("chunk_to"),
        ),
    )


def lookback_start(as_of: Column, mode: str) -> Column:
    """First day a reload covers: yesterday for 'daily', the same day a month earlier for 'monthly'."""
    if mode == "daily":
        return F.date_sub(as_of, 1)
    if mode == "monthly":
        return F.add_months(as_of, -1)
    raise ValueError(f"unknown lookback mode {mode!r}; use 'daily' or 'monthly'")
