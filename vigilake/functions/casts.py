"""Lenient casts for source strings. Unparseable values become null instead of raising."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """Parse a signed decimal as a bigint, trimming spaces and rounding half away from zero."""
    is_decimal = text.rlike(r"\A *[+-]?(\d+\.?\d*|\.\d+) *\z")
    return F.when(is_decimal, F.trim(text).try_cast("decimal(38,0)").try_cast("bigint"))


def compact_date(text: Column) -> Column:
    """Parse exactly eight digits as a YYYYMMDD date."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def joined_list(values: Column) -> Column:
    """Join an array with '; ', treating null elements as empty strings."""
    return F.array_join(values, "; ", "")


def utc_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal (default: now), regardless of session time zone."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
