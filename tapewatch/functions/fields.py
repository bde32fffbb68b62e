"""Column expressions for reading caret-pipe delimited wire lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of every wire line: the two characters caret and pipe.
FIELD_SEPARATOR = "^|"
_SEPARATOR_REGEX = r"\^\|"
# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL_REGEX = r"\A-?[0-9]+(\.[0-9]+)?\z"


def split_fields(value: Column, max_fields: int = -1) -> Column:
    """Split a wire line on ``^|``, keeping empty fields, trailing ones included.

    With ``max_fields`` the split stops after that many fields, the last one
    holding the rest of the line, so long trailing remarks are not scanned.
    The field count stays exact up to ``max_fields - 1``.
    """
    return F.split(value, _SEPARATOR_REGEX, max_fields)


def nth_field(value: Column, index: int) -> Column:
    """Zero-based field of a wire line, found by literal separator search.

    Only valid when the line has more than ``index`` fields (see
    ``has_fields``); no regular expression or array is involved.
    """
    head = F.substring_index(value, FIELD_SEPARATOR, index + 1)
    return F.substring_index(head, FIELD_SEPARATOR, -1) if index else head


def has_fields(value: Column, count: int) -> Column:
    """True when the line has at least ``count`` fields."""
    if count <= 1:
        return value.isNotNull()
    return F.length(F.substring_index(value, FIELD_SEPARATOR, count - 1)) < F.length(value)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, or null when the line is too short."""
    return F.get(fields, index)


def is_plain_decimal(text: Column) -> Column:
    """True when the text is a plain decimal number with nothing around it."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL_REGEX), F.lit(False))


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal; null when it is not one or does not fit the type."""
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal({precision},{scale})"))
