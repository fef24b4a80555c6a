"""Time expressions: lenient and strict parsing of text times, and holding periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text times the library accepts: a date, optionally followed by a space or 'T'
# and a time of day with up to six fraction digits.
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
# The same, without the bare-date form; used when loading feed rows.
ISO_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

MICROS_PER_DAY = 86_400_000_000


def lenient_timestamp(text: Column, pattern: str = ISO_TIME_TEXT) -> Column:
    """Parse ISO text to a zoneless timestamp; anything else, impossible dates included, is NULL."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def strict_timestamp(text: Column, label: str, pattern: str = ISO_TIME_TEXT) -> Column:
    """Parse ISO text to a zoneless timestamp and fail the query on any value that does not parse."""
    parsed = lenient_timestamp(text, pattern)
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"unparseable {label}: '"), text, F.lit("'"))).cast(
                "timestamp_ntz"
            ),
        )
    )


def as_timestamp(value: Column, data_type) -> Column:
    """Bring a time column to timestamp_ntz: text is parsed leniently, timestamps pass."""
    from pyspark.sql.types import StringType

    if isinstance(data_type, StringType):
        return lenient_timestamp(value)
    return value.cast("timestamp_ntz")


def holding_days(open_time: Column, close_time: Column) -> Column:
    """Whole days elapsed from open to close, rounded down (-1 hour gives -1)."""
    micros = F.timestamp_diff("MICROSECOND", open_time, close_time)
    # Whole numbers keep every microsecond, however long the span.
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
