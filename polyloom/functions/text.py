"""Text predicates and clean-ups whose null or case rules differ from the obvious built-in."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    lit,
    nullif,
    size,
    sort_array,
    upper,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"
LIST_SEPARATOR = "; "


def empty_to_null(text: Column | str) -> Column:
    """Treat empty text as a missing value."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Whether the text is empty or only ASCII white space."""
    return ~text.rlike(r"\S")


def strip_whitespace(text: Column | str) -> Column:
    """Remove outer ASCII white space; ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITESPACE))


def join_parts(separator: str, *parts: Column | str) -> Column:
    """Join parts with a null part as empty text. Unlike ``concat_ws``, it keeps that part's separator."""
    return array_join(array(*parts), separator, null_replacement="")


def equals_ignoring_case(text: Column | str, value: str) -> Column:
    """Equality after upper-casing both sides. Accents and white space still matter."""
    return upper(text) == upper(lit(value))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Whether any keyword occurs anywhere in the text, ignoring case."""
    found = [upper(text).contains(upper(lit(keyword))) for keyword in keywords]
    return reduce(operator.or_, found, lit(False))


def join_sorted(values: Column) -> Column:
    """An array's values in code point order as one text, or null if it has none."""
    return when(size(values) > 0, array_join(sort_array(values), LIST_SEPARATOR))
