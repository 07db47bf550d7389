"""Event-time parsing and window helpers.

Producers write event times as zoneless ISO-8601 text in UTC, sometimes with a
``Z`` or ``±HH:MM`` suffix, three or no fraction digits, or a space for ``T``;
a few values are not times at all.  ``event_time`` accepts exactly the ISO
forms and yields NULL for everything else, independently of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, HH:MM, optional :SS with 1-6 fraction digits,
# optional 'Z' or ±HH:MM offset.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

HOUR = "1 hour"
MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_zoned(text: Column | str) -> Column:
    """True when the text ends in ``Z`` or a numeric offset."""
    return _col(text).rlike(ZONE_SUFFIX_PATTERN)


def event_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant, NULL when the text is not a valid date and time.

    Valid text is completed to ``...HH:MM:SS[.f]`` plus a zone, ``Z`` when it
    has none, so zoneless text is read as UTC whatever
    ``spark.sql.session.timeZone`` is.  Calendar checks (30 February, hour 25)
    come from the cast itself.  Three regular expressions per value: the
    validity test and two rewrites.
    """
    t = _col(text)
    with_seconds = F.regexp_replace(t, r"([T ]\d{2}:\d{2})(?=[Z+-]|$)", "$1:00")
    with_zone = F.regexp_replace(with_seconds, r"([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)$", "$1Z")
    return F.when(t.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def hour_window(ts: Column | str, size: str = HOUR, slide: str | None = None) -> Column:
    """Epoch-aligned ``[start, end)`` window struct of a timestamp."""
    return F.window(_col(ts), size, slide) if slide else F.window(_col(ts), size)


def window_bounds(window_col: str = "window") -> list[Column]:
    """Flatten a window struct into ``window_start`` and ``window_end``."""
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (86_400 * MICROS_PER_SECOND)).cast("int"))


def arrival_slot(ts: Column | str, minutes: int = 10) -> Column:
    """Index of the epoch-aligned slot of ``minutes`` that an arrival time falls in."""
    return F.floor(F.unix_micros(_col(ts)) / (minutes * 60 * MICROS_PER_SECOND)).cast("long")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / float(MICROS_PER_SECOND)
