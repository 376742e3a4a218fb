"""Typing rules for text fields landed from CSV extracts.

A field first loses its missing-value spellings, then is read as its declared
type. The number forms accepted are spelled out as patterns so that a value is
accepted or rejected the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.schema import DECLARED_TYPES, NULL_SPELLINGS

# Decimal or exponent notation, or an infinity.
DOUBLE_TEXT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Infinity)\z"
# A whole number, optionally written with a zero fraction such as 6.0.
LONG_TEXT_PATTERN = r"^([+-]?[0-9]+)(\.0*)?\z"


def without_null_spellings(field: str | Column) -> Column:
    """The field, or null when it is exactly one of the missing-value spellings."""
    c = F.col(field) if isinstance(field, str) else field
    return F.when(~c.isin(*NULL_SPELLINGS), c)


def parse_double(text: Column) -> Column:
    """Double value of a cleaned text field; null when null or not a number."""
    return F.when(text.rlike(DOUBLE_TEXT_PATTERN), text.try_cast(T.DoubleType()))


def parse_long(text: Column) -> Column:
    """Long value of a cleaned text field; null when null, fractional, text or out of range."""
    return F.when(
        text.rlike(LONG_TEXT_PATTERN),
        F.regexp_extract(text, LONG_TEXT_PATTERN, 1).try_cast(T.LongType()),
    )


def typed_field(name: str, cleaned: Column) -> Column:
    """A cleaned field in its declared type (text for undeclared columns)."""
    kind = DECLARED_TYPES.get(name, T.StringType())
    if isinstance(kind, T.DoubleType):
        return parse_double(cleaned)
    if isinstance(kind, T.LongType):
        return parse_long(cleaned)
    return cleaned


def field_fails(name: str, cleaned: Column, typed: Column) -> Column:
    """True when a field does not fit its declared type.

    A double fails when it holds text that is not a number; a long also fails
    when it is missing. Text columns never fail.
    """
    kind = DECLARED_TYPES.get(name, T.StringType())
    if isinstance(kind, T.DoubleType):
        return cleaned.isNotNull() & typed.isNull()
    if isinstance(kind, T.LongType):
        return typed.isNull()
    return F.lit(False)
