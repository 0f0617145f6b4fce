"""Date and time expressions. Unparseable strings become null, and results are independent of the session time zone.

A *timestamp string* is `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`, up to six fractional
digits and a time zone (`Z`, ` UTC`, `±HH:MM`). A *date string* is `d/M/yyyy`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    pmod,
    rint,
    struct,
    timestamp_micros,
    to_csv,
    trim,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    year,
)

from lastro.functions import ColumnOrName, as_column

# Default as-of time for jobs called from Python. The CLI defaults to `now` instead.
AS_OF = datetime(2025, 1, 1, 12)
# Month label for rows with a missing or unparseable timestamp.
NULL_MONTH_LABEL = "NaT"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's cast also accepts "2024", "10:30" and region-based zone IDs, so the format is validated first.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z| UTC|[+-]\d\d:\d\d)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def now() -> datetime:
    """Return the current time in the system time zone, so ages use the local date and instants are unambiguous."""
    return datetime.now().astimezone()


def parse_timestamp_with_format(text: ColumnOrName, fmt: str) -> Column:
    """Parse a string as a UTC timestamp using a Spark datetime pattern that has no time zone.

    The entire string must match, ignoring surrounding spaces. Numeric fields require one ASCII digit per pattern
    letter; single-letter fields accept one or two digits.
    """
    text = as_column(text)
    regex = re.sub(r"'[^']*'|([A-Za-z])\1*|.", _format_field_to_regex, fmt)
    zoned_text = when(_matches_pattern(text, regex), concat(trim(text), lit(" Z")))
    return try_to_timestamp(zoned_text, lit(f"{fmt} X"))


def _format_field_to_regex(field: re.Match) -> str:
    """Convert a datetime pattern field to a regex, since Spark's parser alone would accept signs and extra digits."""
    token, letter = field[0], field[1]
    if letter is None:
        return {"[": "(?:", "]": ")?", "''": "'"}.get(token) or re.escape(
            token.strip("'")
        )
    if token in ("yy", "yyyy", "MM", "dd", "HH", "hh", "mm", "ss"):
        return rf"\d{{{len(token)}}}"
    return r"\d\d?" if token in ("M", "d", "H", "h", "m", "s") else ".+"


def utc_instant(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp string, assuming UTC if it has no time zone.

    `formats` are fallback patterns (see `parse_timestamp_with_format`), tried in order if the default format fails.
    """
    text = as_column(text)
    trimmed = trim(text)
    zoned_text = (
        when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN),
            concat(trimmed, lit("Z")),
        )
        .when(_matches_pattern(text, _DATE_PATTERN), concat(trimmed, lit("T00:00:00Z")))
    )
    return coalesce(
        zoned_text.try_cast("timestamp_ltz"),
        *(parse_timestamp_with_format(text, fmt) for fmt in formats),
    )


def wall_clock(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp string as `timestamp_ntz`, dropping the time zone without converting.

    See `utc_instant` for `formats`.
    """
    text = as_column(text)
    valid_text = when(
        _matches_pattern(
            text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?"
        ),
        text,
    )
    candidates = (
        valid_text,
        *(
            format_utc_timestamp(parse_timestamp_with_format(text, fmt))
            for fmt in formats
        ),
    )
    return coalesce(*(candidate.try_cast("timestamp_ntz") for candidate in candidates))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC, returning an empty string for null. A cast would use the session time zone."""
    return to_csv(
        struct(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )


def calendar_day(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a `d/M/yyyy` string as a date. See `utc_instant` for `formats`."""
    text = as_column(text)
    parsed_date = when(
        text.rlike(r"\A\d\d?/\d\d?/\d{4}\z"), try_to_date(text, "d/M/yyyy")
    )
    return coalesce(
        parsed_date,
        *(utc_date(parse_timestamp_with_format(text, fmt)) for fmt in formats),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(date) * MICROS_PER_DAY)


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month. Group by this before formatting, since dates are cheaper."""
    return trunc(utc_date(timestamp), "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`, returning `NaT` for null."""
    return coalesce(date_format(date, "yyyy-MM"), lit(NULL_MONTH_LABEL))


def month_index(date: ColumnOrName) -> Column:
    """Convert a date to an integer month index, where consecutive months differ by one."""
    return (year(date) * 12 + month(date)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def instant_literal(moment: datetime) -> Column:
    """Convert a Python datetime to a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    since_epoch = aware_dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))


def age_years(birth_date: ColumnOrName, as_of: datetime) -> Column:
    """Compute age as floor(days since birth / 365). Leap days make it increment a few days before the birthday."""
    return floor(datediff(lit(as_of.date().isoformat()).cast("date"), birth_date) / 365)


def tenure_months(joined_at: ColumnOrName, as_of: datetime) -> Column:
    """Compute tenure as full 24-hour days since a wall-clock timestamp, divided by 30 and rounded half to even."""
    as_of_ntz = lit(as_of.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    seconds = floor((as_of_ntz - as_column(joined_at)).cast("decimal(18,6)"))
    return rint(floor(seconds / 86_400) / 30).cast("long")
