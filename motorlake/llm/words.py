"""Column expressions on the words of a text.

A word is a run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

def words(text: str | Column) -> Column:
    """The words of a text as an array; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":  # splitting at one character takes no regular expression
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: str | Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.size(words(text)).cast("long")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
