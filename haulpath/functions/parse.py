"""Parsing of numbers, dates and times that arrive as text.

Source systems send numbers, times and flags as strings.  Each helper turns a
text column into a typed column, giving NULL for anything that is not in the
expected shape instead of failing the job (ANSI casts would raise).

The helpers build Spark SQL expression text (the `*_sql` functions) and wrap
it in one `F.expr`: Catalyst parses the expression once on the JVM, which
keeps plan construction cheap for rule-heavy jobs with many such columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters trimmed from both ends of text (as a SQL string
# literal): space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"' \t\n\u000B\f\r'"
# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"
# A whole number: optional sign and digits only.
WHOLE_NUMBER = "'^[+-]?[0-9]+$'"
# A timestamp written yyyy-MM-dd HH:mm:ss, with an optional fraction and a
# space or 'T' between date and time.
TIMESTAMP_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$'"
# A calendar date written yyyy-MM-dd.
DATE_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def clean_sql(col: str) -> str:
    return f"trim(BOTH {WHITE_SPACE} FROM {col})"


def number_sql(col: str, to: str = "double") -> str:
    s = clean_sql(col)
    return f"(CASE WHEN {s} RLIKE {PLAIN_NUMBER} THEN try_cast({s} AS {to}) END)"


def int_sql(col: str) -> str:
    s = clean_sql(col)
    return f"(CASE WHEN {s} RLIKE {WHOLE_NUMBER} THEN try_cast({s} AS int) END)"


def timestamp_sql(col: str) -> str:
    s = clean_sql(col)
    return f"(CASE WHEN {s} RLIKE {TIMESTAMP_TEXT} THEN try_cast(replace({s}, 'T', ' ') AS timestamp_ntz) END)"


def date_sql(col: str) -> str:
    s = clean_sql(col)
    return f"(CASE WHEN {s} RLIKE {DATE_TEXT} THEN try_cast({s} AS date) END)"


def has_sql(col: str, text: str) -> str:
    """Case-insensitive substring test as SQL; NULL text gives NULL."""
    return f"contains(lower({col}), '{text.lower()}')"


def clean_text(c: str) -> Column:
    """The text with surrounding white space removed."""
    return F.expr(clean_sql(c))


def to_double(c: str) -> Column:
    """Text read as a double; NULL unless it is a plain decimal number."""
    return F.expr(number_sql(c))


def to_int(c: str) -> Column:
    """Text read as an int; NULL unless it is a whole number that fits."""
    return F.expr(int_sql(c))


def to_timestamp_text(c: str) -> Column:
    """Text read as a timestamp without zone; NULL for any other shape or an
    impossible date such as February 30."""
    return F.expr(timestamp_sql(c))


def to_date_text(c: str) -> Column:
    """Text read as a yyyy-MM-dd date; NULL otherwise."""
    return F.expr(date_sql(c))


def icontains(c: str, text: str) -> Column:
    """Case-insensitive substring test.  NULL text gives NULL, so the row
    fails both this test and its negation, as in SQL."""
    return F.expr(has_sql(c, text))


def not_icontains(c: str, text: str) -> Column:
    """Negated case-insensitive substring test; NULL text gives NULL."""
    return F.expr(f"NOT {has_sql(c, text)}")


def safe_div(num: Column, den: Column, when_zero: float | None = 0.0) -> Column:
    """num / den as a double, with `when_zero` (0 by default, or NULL) when the
    denominator is 0.  A NULL denominator gives NULL."""
    num_d = num.cast("double")
    den_d = den.cast("double")
    return F.when(den_d == 0, F.lit(when_zero).cast("double")).otherwise(num_d / den_d)
