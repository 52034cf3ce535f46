"""Scalar helpers for query shapes that need more than one built-in: safe
split parts, epoch numbers, lenient JSON, time-zone shifts, interval
arithmetic and truncation with a chosen week start.  All return Columns of
built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = str | Column


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal(value) -> Column:
    """A literal that never passes through a time zone.

    Python datetimes become TIMESTAMP_NTZ literals read from their text, so a
    comparison with zone-less columns means the same wall-clock time whatever
    the session's time zone; other values are ordinary literals.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        return F.to_timestamp_ntz(F.lit(value.replace(tzinfo=None).isoformat(sep=" ")))
    return F.lit(value)


def epoch_seconds(c: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp, floored,
    computed from calendar fields so no time zone is involved."""
    ts = _c(c)
    days = F.datediff(F.to_date(ts), F.to_date(F.lit("1970-01-01")))
    return (days.cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.floor(F.second(ts))).cast("bigint")


def split_part(c: ColumnOrName, delimiter: str, index: int) -> Column:
    """The ``index``-th (0-based) part of ``c`` split on a literal delimiter;
    null when out of range."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.get(F.split(_c(c), pattern), index)


EPOCH_UNITS = {"seconds": F.timestamp_seconds, "millis": F.timestamp_millis,
               "micros": F.timestamp_micros}


def epoch_to_timestamp(c: ColumnOrName, unit: str = "seconds") -> Column:
    """An epoch number in seconds, milliseconds or microseconds as a timestamp."""
    return EPOCH_UNITS[unit](_c(c))


#: Follows a text inside an array, to tell whether the text was read to its end.
JSON_END = "\u0001end"


def strict_json(c: ColumnOrName) -> Column:
    """The JSON value that the whole text is; null where anything follows it.

    ``try_parse_json`` stops after the first value.  Read as an array of the text and
    a mark, the text must give one element.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _c(c), F.lit(', "\\u0001end"]')))
    parts = F.try_variant_get(both, "$", "array<variant>")
    ended = F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == JSON_END
    return F.when((F.size(parts) == 2) & ended, F.get(parts, F.lit(0)))


def json_lax(c: ColumnOrName, path: str, type_: str) -> Column:
    """A JSON path of a text column converted leniently: null when the text is
    not JSON, the path is missing or the value does not convert."""
    return F.try_variant_get(strict_json(c), path, type_)


def json_array(c: ColumnOrName, path: str) -> Column:
    """The JSON array at ``path`` as an array of JSON values (explode it for rows)."""
    return F.try_variant_get(strict_json(c), path, "array<variant>")


def shift_zone(c: ColumnOrName, source_zone: str, target_zone: str) -> Column:
    """Wall-clock time in ``source_zone`` re-expressed in ``target_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), _c(c))


def add_interval(c: ColumnOrName, unit: str, amount: int | Column) -> Column:
    """``c`` plus ``amount`` units (YEAR, QUARTER, MONTH, WEEK, DAY, HOUR, MINUTE, SECOND)."""
    n = amount if isinstance(amount, Column) else F.lit(amount)
    return F.timestamp_add(unit.upper(), n, _c(c))


def truncate(c: ColumnOrName, unit: str, week_start: str = "MONDAY") -> Column:
    """Truncate a zone-less timestamp (or date) to YEAR, QUARTER, MONTH, WEEK,
    DAY, HOUR, MINUTE or SECOND; weeks start on ``week_start`` (MONDAY or
    SUNDAY).

    Built from calendar fields, so the result is the same wall-clock time in
    any session time zone (``date_trunc`` would pass through the session
    zone).  Returns TIMESTAMP_NTZ.
    """
    ts = _c(c)
    u = unit.lower()
    d = F.to_date(ts)
    if u == "week" and week_start.upper() == "SUNDAY":
        return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz")
    if u in ("year", "quarter", "month", "week"):
        return F.trunc(d, u).cast("timestamp_ntz")
    if u == "day":
        return d.cast("timestamp_ntz")
    zero = F.lit(0)
    parts = {"hour": (F.hour(ts), zero, zero),
             "minute": (F.hour(ts), F.minute(ts), zero),
             "second": (F.hour(ts), F.minute(ts), F.floor(F.second(ts)))}[u]
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), *parts)
