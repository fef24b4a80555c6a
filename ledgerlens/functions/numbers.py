"""Numeric expressions: NaN handling, range checks and strict parsing of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Inclusive bounds of a plausible value; anything outside is a warning.
RANGE_LOW = 0
RANGE_HIGH = 99_999_999

# A signed decimal with '.' as the point: 12, -3.5, .25, 4.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A signed whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def is_float_type(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_as_null(value: Column, data_type: DataType) -> Column:
    """Treat NaN as missing in float columns, so it fails every comparison."""
    if is_float_type(data_type):
        return F.nanvl(value, F.lit(None).cast(data_type))
    return value


def is_missing(value: Column, data_type: DataType) -> Column:
    """NULL, or NaN in a float column. Never NULL itself."""
    if is_float_type(data_type):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def out_of_range(value: Column, low=RANGE_LOW, high=RANGE_HIGH) -> Column:
    """True when the value is below ``low`` or above ``high``; bounds pass, NULL gives NULL."""
    return (value < F.lit(low)) | (value > F.lit(high))


def parse_decimal_text(text: Column) -> Column:
    """Parse '12.5', '-3', '.25' or 'NaN' to a double; NULL for NULL or anything else."""
    return (
        F.when(text == "NaN", F.lit(float("nan")))
        .when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def parse_integer_text(text: Column) -> Column:
    """Parse a whole number that fits in 64 bits; NULL otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
