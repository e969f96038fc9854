"""Expressions for timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``to_timestamp`` are avoided because they use the session time
zone and would shift readings that fall in a daylight saving gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    get,
    hour,
    lit,
    translate,
    trunc,
    weekday,
    when,
)

from roadlake.functions.labels import classify

_YEAR_PATTERN = r"(?!0000)\d{4}"

# Timestamp formats used by the source systems.
_FORMAT_PATTERNS = {
    "canonical": rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d",  # 2024-03-05 10:11:12
    "day_first": rf"\d\d/\d\d/{_YEAR_PATTERN} \d\d:\d\d",  # 05/03/2024 10:11
    "iso_minutes": rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d",  # 2024-03-05T10:11
    "iso_seconds": rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d",  # 2024-03-05T10:11:12
}
TIMESTAMP_FORMATS = tuple(_FORMAT_PATTERNS)

# Meteorological season of each month, starting with January.
_SEASON_BY_MONTH = (
    ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
)


def matches_timestamp_format(text: Column, layouts: Sequence[str]) -> Column:
    """Check whether the whole string matches one of the formats, without validating the date."""
    pattern = "|".join(_FORMAT_PATTERNS[fmt] for fmt in layouts)
    return text.rlike(rf"\A(?:{pattern})\z")


def detect_timestamp_format(text: Column) -> Column:
    """Return the name of the format that the string matches, or null."""
    return classify(
        [(matches_timestamp_format(text, [fmt]), fmt) for fmt in TIMESTAMP_FORMATS]
    )


def parse_timestamp(text: Column, layouts: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse a string in one of the given formats; null for malformed input or invalid dates."""
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    reordered = concat(concat_ws("-", year, month, day), text.substr(11, 6))
    year_first = when(text.contains("/"), reordered).otherwise(text)
    return when(
        matches_timestamp_format(text, layouts), year_first.try_cast("timestamp_ntz")
    )


def format_timestamp(time: Column, layout: str = "canonical") -> Column:
    """Format a timestamp as a string, truncating it to the precision of the format."""
    text = time.cast("string").substr(1, 19)
    if layout == "canonical":
        return text
    if layout == "day_first":
        year = text.substr(1, 4)
        month = text.substr(6, 2)
        day = text.substr(9, 2)
        return concat(concat_ws("/", day, month, year), text.substr(11, 6))
    width = {"iso_minutes": 16, "iso_seconds": 19}[layout]
    return translate(text.substr(1, width), " ", "T")


def format_month(time: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``, e.g. ``2024-03``."""
    return time.cast("date").cast("string").substr(1, 7)


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add ``hours`` to a timestamp."""
    return time + expr("INTERVAL 1 HOUR") * hours


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return time + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (seconds_between(start, end) / 3600).cast("long")


def time_bucket(time: Column, unit: str) -> Column:
    """Truncate a timestamp to the start of its ``hour``, ``day`` or ``month``."""
    day = time.cast("date")
    if unit == "hour":
        return add_hours(day.cast("timestamp_ntz"), hour(time))
    if unit == "day":
        return day.cast("timestamp_ntz")
    if unit == "month":
        return month_start_date(time).cast("timestamp_ntz")
    raise ValueError(f"unit must be 'hour', 'day' or 'month', not {unit!r}")


def month_start_date(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(time.cast("date"), "month")


def is_weekend(time: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(time) >= 5


def season(time: Column) -> Column:
    """Return the season: Spring (Mar-May), Summer (Jun-Aug), Autumn (Sep-Nov) or Winter."""
    return get(lit(_SEASON_BY_MONTH), F.month(time) - 1)
