"""Parsing of manually entered dates and times. Timestamps are wall-clock values, unaffected by the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_date,
    datediff,
    lit,
    lower,
    regexp_extract,
    substr,
    to_date,
    trunc,
    when,
)

from wardlens import rules
from wardlens.functions.text import is_blank, contains_any_phrase

_TIMESTAMP_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d(?::\d\d)?"
# Some systems use month 00 as a sentinel for "no timestamp", so it is not flagged as an error.
_NONZERO_MONTH_TIMESTAMP_PATTERN = r"^\d{4}-(?!00)\d\d-\d\d \d\d:\d\d"
_FULL_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_APPROXIMATE_HOUR_PATTERN = r"around (1[0-2]|[1-9]) ?([ap])m"


def parse_time(text: Column) -> Column:
    """Parse a leading `yyyy-MM-dd HH:mm[:ss]` or `dd.MM.yyyy HH:mm[:ss]` timestamp, or return null."""
    return regexp_extract(
        _to_iso_date_format(text), _TIMESTAMP_PREFIX_PATTERN, 0
    ).try_cast("timestamp_ntz")


def time_flag(text: Column) -> Column:
    """Flag blank text as missing, and vague or invalid timestamps as unparsable. Other text is not flagged."""
    is_vague = contains_any_phrase(text, *rules.VAGUE_TIME_WORDS)
    return (
        when(parse_time(text).isNotNull(), when(is_vague, rules.UNPARSABLE))
        .when(is_blank(text, rules.TIME_PLACEHOLDERS), rules.MISSING)
        .when(
            is_vague
            | _to_iso_date_format(text).rlike(_NONZERO_MONTH_TIMESTAMP_PATTERN),
            rules.UNPARSABLE,
        )
    )


def parse_date(text: Column) -> Column:
    """Parse text that is exactly a valid `yyyy-MM-dd` date, or return null."""
    return when(text.rlike(_FULL_DATE_PATTERN), text.try_cast("date"))


def date_flag(text: Column) -> Column:
    """Flag a date as missing or unparsable, or return null if it is valid."""
    reason = when(is_blank(text, rules.DATE_PLACEHOLDERS), rules.MISSING).otherwise(
        rules.UNPARSABLE
    )
    return when(parse_date(text).isNull(), reason)


def days_until(start: Column, end: Column) -> Column:
    """Return the calendar days from `start` to `end`, or null if `end` is earlier, even on the same day."""
    return when(end >= start, datediff(end, start))


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def rough_hour(text: Column) -> Column:
    """Extract the hour (0-23) from the first phrase like "around 2pm", or null if there is none."""
    lowered = lower(text)
    hour = regexp_extract(lowered, _APPROXIMATE_HOUR_PATTERN, 1).try_cast("int")
    return hour % 12 + when(
        regexp_extract(lowered, _APPROXIMATE_HOUR_PATTERN, 2) == "p", 12
    ).otherwise(0)


def date_or_today(day: date | None) -> Column:
    return lit(day) if day else current_date()


def _to_iso_date_format(text: Column) -> Column:
    """Rewrite a leading `dd.MM.yyyy` as `yyyy-MM-dd`, so that one pattern handles both formats."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    is_dotted_format = (text.substr(3, 1) == ".") & (text.substr(6, 1) == ".")
    return when(is_dotted_format, concat(iso_date, substr(text, lit(11)))).otherwise(
        text
    )
