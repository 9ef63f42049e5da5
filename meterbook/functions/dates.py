"""Helpers for usage dates, which are stored as unvalidated strings, and UTC timestamps.

Results are independent of the session time zone. Column functions accept a column name or any SQL expression.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches_date_format(text: str | None) -> bool:
    """Check whether a string matches YYYY-MM-DD. Only the format is validated, so '2026-02-31' passes."""
    return text is not None and re.fullmatch(DAY_PATTERN, text) is not None


def day_string_or_null(text: str) -> Column:
    """Return the string if it matches YYYY-MM-DD, otherwise null."""
    return F.expr(rf"CASE WHEN {text} RLIKE r'\A{DAY_PATTERN}\z' THEN {text} END")


def try_parse_date(text: str = "utc_date") -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null if the format or date is invalid."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A(?!0000){DAY_PATTERN}\z' THEN try_cast({text} AS date) END"
    )


def period_of(text: str = "utc_date") -> Column:
    """Return the reporting month of a date string: its first seven characters, without validation."""
    return F.expr(f"substring({text}, 1, 7)")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(cast(floor(unix_seconds({timestamp}) / 86400) AS int))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"
    )


def month_number(date: str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.expr(f"year({date}) * 12 + month({date})")
