"""Column expressions shared by the operators: lenient parsing of text fields,
case-insensitive matching with SQL three-valued logic, and guarded arithmetic."""

from haulpath.functions.parse import (
    clean_text,
    icontains,
    not_icontains,
    safe_div,
    to_date_text,
    to_double,
    to_int,
    to_timestamp_text,
)

__all__ = [
    "clean_text",
    "icontains",
    "not_icontains",
    "safe_div",
    "to_date_text",
    "to_double",
    "to_int",
    "to_timestamp_text",
]
