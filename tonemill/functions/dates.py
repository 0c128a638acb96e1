"""Timestamp parsing and bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Match exactly yyyy-MM-dd HH:mm:ss. Reject year 0000, which is not a valid calendar year.
REVIEW_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_review_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return null if malformed or invalid."""
    return F.when(
        text.rlike(REVIEW_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )
