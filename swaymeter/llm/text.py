"""Column expressions that split text into words and lines. Null text has no words or lines."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    replace,
    size,
    split,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A separate projection is not enough: filter pushdown inlines the expression into every loop that references it.
    """
    return transform(array(value), lambda computed: func(computed))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Return all matches of ``WORD_PATTERN``. Splitting on a literal character is much faster than regex matching."""
    normalized = null_to_empty(text)
    for space in WHITE_SPACE.replace(" ", ""):
        normalized = replace(normalized, lit(space), lit(" "))
    return array_remove(split(normalized, " "), "")


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def has_word(text: Column | str) -> Column:
    return null_to_empty(text).rlike(WORD_PATTERN)


def split_lines(text: Column | str) -> Column:
    return coalesce(split(text, "\n"), array().cast("array<string>"))
