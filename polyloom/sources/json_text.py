"""Parse string columns that are expected to contain exactly one JSON object."""

import operator
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from polyloom.plans.barriers import with_column_no_pushdown

# Random sentinels, so input data cannot spoof the envelope's end marker or a marked value.
_END_MARK, _NUMBER_MARK, _TEXT_MARK = (uuid.uuid4().hex for _ in range(3))

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"(?<=[:,\[\s])(-?[0-9][0-9.eE+-]*+)(?=\s*[,}\]])"
_JSON_LIKE_STRING_PATTERN = rf'"(?=[\[{{\\])({_STRING_BODY_PATTERN})"(?!\s*:)'
_LENIENT_JSON_OPTIONS = {"allowUnquotedFieldNames": "true"}


def build_nested_schema(types_by_path: Mapping[str, str]) -> str:
    """Build a nested DDL schema with only the fields in a ``dotted.path: type`` mapping."""
    leaf_types, nested_paths = {}, {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested_paths.setdefault(name, {})[subpath] = data_type
        else:
            leaf_types[name] = data_type
    if conflicts := leaf_types.keys() & nested_paths.keys():
        raise ValueError(f"Cannot read {sorted(conflicts)} both whole and in parts")
    field_types = leaf_types | {
        name: f"struct<{build_nested_schema(children)}>"
        for name, children in nested_paths.items()
    }
    return ", ".join(f"`{name}` {data_type}" for name, data_type in field_types.items())


def with_json_object(
    df: DataFrame,
    json_col: str,
    output_col: str,
    schema: str,
    *,
    unquoted_names: bool = False,
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null unless the input is one complete object.

    ``schema`` declares the fields to read. A field with a mismatched type is null and does not affect the others.
    Non-string values read as ``string`` are returned as JSON; see :func:`restore_number_literals` for numbers.

    On its own, ``from_json`` ignores anything after the first value, returns the leading fields of a truncated
    object, and flags schema mismatches the same way as syntax errors. The input is therefore wrapped in an
    envelope whose end marker must be reached, and the few rows flagged as corrupt get a second, syntax-only pass.
    """
    options = {
        "allowUnquotedFieldNames": str(unquoted_names).lower(),
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "flagged",
    }
    envelope = concat(
        lit('{"parts":['), col(json_col), lit(f',{{"_end_mark":"{_END_MARK}"}}]}}')
    )
    parsed = from_json(
        envelope,
        f"parts array<struct<{schema}, _end_mark string>>, flagged string",
        options,
    )
    syntax_check = from_json(
        envelope, "parts array<struct<_end_mark string>>, flagged string", options
    )

    parts = col(output_col)["parts"]
    is_complete = (size(parts) == 2) & (get(parts, 1)["_end_mark"] == _END_MARK)
    is_well_formed = (
        col(output_col)["flagged"].isNull() | syntax_check["flagged"].isNull()
    )
    validated = when(
        is_complete & is_well_formed, get(parts, 0).dropFields("_end_mark")
    )
    return with_column_no_pushdown(
        with_column_no_pushdown(df, output_col, parsed), output_col, validated
    )


def _mark_tokens(json_text: Column, token_pattern: str, marker: str) -> Column:
    """Replace each value matching ``token_pattern`` with a JSON string of ``marker`` plus its only capture group."""
    skip_pattern = rf'(?:(?!{token_pattern})(?:"{_STRING_BODY_PATTERN}"|[^"]))*+'
    return regexp_replace(
        json_text, rf"\G({skip_pattern}){token_pattern}", f'$1"{marker}$3"'
    )


def _strip_markers(value: Column) -> Column:
    return regexp_replace(
        value, f'"{_NUMBER_MARK}([^"]*)"|{_NUMBER_MARK}|{_TEXT_MARK}', "$1"
    )


def _extract_field(json_text: Column, path: str) -> Column:
    return reduce(
        operator.getitem,
        path.split("."),
        from_json(
            json_text, build_nested_schema({path: "string"}), _LENIENT_JSON_OPTIONS
        ),
    )


def restore_number_literals(json_text: Column, path: str, parsed: Column) -> Column:
    """Return the value ``parsed`` from ``path``, with its numbers exactly as written in ``json_text``.

    The parser converts decimals to doubles, so 1.50 becomes 1.5 and distinct high-precision values can collide.
    The few values that may be affected are reparsed from a copy of the JSON with its numbers quoted as strings.
    """
    reparsed = _strip_markers(
        _extract_field(_mark_tokens(json_text, _NUMBER_PATTERN, _NUMBER_MARK), path)
    )
    return when(
        parsed.rlike(r'\A(-?[0-9]+\.|"-?Infinity|0\z|[\[{])'), reparsed
    ).otherwise(parsed)


def extract_path_values(json_text: Column, path: str) -> Column:
    """Return all non-null values at a dotted path in a well-formed JSON object, as an array of strings.

    Each path segment selects that field from every object matched so far. Arrays are flattened by one level.
    """

    def make_field_extractor(name: str) -> Callable[[Column], Column]:
        return lambda node: when(node.startswith("{"), _extract_field(node, name))

    def to_array(value: Column) -> Column:
        return when(value.startswith("["), from_json(value, "array<string>")).otherwise(
            array(value)
        )

    values = array(
        _mark_tokens(
            _mark_tokens(json_text, _JSON_LIKE_STRING_PATTERN, _TEXT_MARK),
            _NUMBER_PATTERN,
            _NUMBER_MARK,
        )
    )
    for name in path.split("."):
        values = flatten(
            transform(transform(values, make_field_extractor(name)), to_array)
        )
    return transform(array_compact(values), _strip_markers)
