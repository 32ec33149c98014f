"""Exact percentages and strict number parsing."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER_PARTS_PATTERN = r"\A[+-]?([0-9]*)\.?([0-9]*)[eE]?(.*)"


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to two decimal places, or null when ``total`` is zero.

    Integer arithmetic avoids floating-point error: with doubles, 201 of 20,000 is not exactly 1.005.
    """
    basis_points = call_function("div", count.cast("bigint") * 20000 + total, total * 2)
    return when(total != 0, basis_points.cast("decimal(7,0)") / 100).cast(
        "decimal(5,2)"
    )


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse optionally signed ASCII digits, or return null if invalid or out of range. Unlike a cast, reject spaces."""
    return regexp_extract(text, _INTEGER_PATTERN, 0).try_cast(data_type)


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, fraction and exponent as a double, or return null if invalid."""
    return regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")


def numeric_sort_key(text: Column) -> Column:
    """Build an arbitrary-precision sort key for strings that :func:`parse_number` accepts; null for any others."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    significand = regexp_replace(concat(integer_part, fraction), r"\A0+", "")
    digits = btrim(significand, lit("0"))
    sign = when(digits == "", 0).when(text.startswith("-"), -1).otherwise(1)
    magnitude = (
        length(significand) - length(fraction) + zeroifnull(exponent.try_cast("double"))
    )
    # Nines' complement reverses the order for negatives. ":" sorts after "9", so a prefix follows its extensions.
    digit_key = when(
        sign < 0, concat(translate(digits, "0123456789", "9876543210"), lit(":"))
    ).otherwise(digits)
    key = struct(
        sign.alias("sign"),
        (sign * magnitude + 0.0).alias("magnitude"),
        digit_key.alias("digits"),
    )
    return when(text.rlike(_NUMBER_PATTERN), key)


def list_literal(values: Sequence, data_type: str) -> Column:
    """Build one literal from a long or nested list of numbers; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
