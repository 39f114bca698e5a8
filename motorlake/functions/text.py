"""Text cleanup and strict parsing as Column expressions (JVM-side, codegen'd).

All trimming strips the space character only; tabs and other white space stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Year-month-day with dashes; month and day take one or two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_FORMAT = "yyyy-M-d"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing spaces (Spark's ``trim`` leaves tabs alone)."""
    return F.trim(col(c))


def rtrim_spaces(c: str | Column) -> Column:
    return F.rtrim(col(c))


def is_blank(c: str | Column) -> Column:
    """True for text that is empty after trimming spaces; null for null."""
    return trim_spaces(c) == F.lit("")


def is_null_text(c: str | Column) -> Column:
    """True for the text 'null' in any case, after trimming spaces."""
    return F.lower(trim_spaces(c)) == F.lit("null")


def parse_number(text: Column) -> tuple[Column, Column]:
    """Strictly parse trimmed text as a double.

    Returns ``(value, ok)``: ``ok`` is true when the text has the number form and
    gives a finite double; ``value`` is null otherwise.
    """
    t = trim_spaces(text)
    # Cast only text of the number form: a failing cast is far costlier than the check.
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    ok = F.coalesce(parsed.isNotNull() & (F.abs(parsed) < F.lit(float("inf"))), F.lit(False))
    return F.when(ok, parsed), ok


def parse_date(text: Column) -> tuple[Column, Column]:
    """Parse year-month-day text (dashes, one- or two-digit month and day)."""
    parsed = F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))
    return parsed, F.coalesce(parsed.isNotNull(), F.lit(False))


def first_word(text: Column) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(text, " ", 1)


def first_field(text: Column, delimiter: str) -> Column:
    """Text before the first ``delimiter`` (the whole text when it has none)."""
    return F.substring_index(text, delimiter, 1)


def second_field(text: Column, delimiter: str) -> Column:
    """Text between the first and second ``delimiter``; '' when there is no delimiter.

    Unlike splitting the whole text into an array, this scans only up to the second
    delimiter, which matters for long free-text values.
    """
    start = F.instr(text, delimiter)
    rest = F.substr(text, start + F.lit(len(delimiter)))
    return F.when(start > 0, F.substring_index(rest, delimiter, 1)).otherwise(F.when(text.isNotNull(), F.lit("")))


def after_prefix(text: Column, prefix: Column) -> Column:
    """Text from character ``length(prefix) + 2`` on: what follows ``prefix`` and one separator."""
    return F.substr(text, F.length(prefix) + F.lit(2))
