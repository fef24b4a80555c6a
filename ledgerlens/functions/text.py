"""Text expressions used by the audit rules and the report's symbol cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen punctuation characters the audit flags in text values:
# ! @ # $ % ^ & * ( ) , . ? / " '
SPECIAL_CHARACTERS = "!@#$%^&*(),.?/\"'"

# Java regex character class matching any one of SPECIAL_CHARACTERS.
SPECIAL_CHARACTER_CLASS = "[" + "".join("\\" + ch for ch in SPECIAL_CHARACTERS) + "]"

# Longest text value, in Unicode code points, that the audit accepts.
MAX_TEXT_LENGTH = 50


def clean_symbol(symbol: Column) -> Column:
    """Remove every comma from a symbol; nothing else changes (NULL stays NULL)."""
    return F.replace(symbol, F.lit(","), F.lit(""))


def has_edge_space(value: Column) -> Column:
    """True when the first or last character is a plain space (U+0020); NULL gives NULL."""
    return value.startswith(" ") | value.endswith(" ")


def has_special_character(value: Column) -> Column:
    """True when the text contains any of the sixteen flagged punctuation characters."""
    return value.rlike(SPECIAL_CHARACTER_CLASS)


def is_long_text(value: Column, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """True when the text is longer than ``max_length`` code points."""
    return F.char_length(value) > max_length
