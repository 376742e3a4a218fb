"""Column expressions shared by the operators and queries."""

from statmart.functions.text import (
    field_fails,
    parse_double,
    parse_long,
    typed_field,
    without_null_spellings,
)
from statmart.functions.values import (
    half_year_index,
    half_year_label,
    is_present,
    period_months,
    period_start,
    present_value,
    scaled,
    share_pct,
)

__all__ = [
    "field_fails",
    "half_year_index",
    "half_year_label",
    "is_present",
    "parse_double",
    "parse_long",
    "period_months",
    "period_start",
    "present_value",
    "scaled",
    "share_pct",
    "typed_field",
    "without_null_spellings",
]
