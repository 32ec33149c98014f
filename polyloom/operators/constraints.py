"""Declarative table constraints, validated in batch.

A database enforces constraints row by row on each write. Here they are declared once and used both by audits,
which report violations, and by loads, which separate valid rows from invalid ones.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, length, when
from pyspark.sql.types import DataType, DecimalType, VarcharType

from polyloom.functions.text import empty_to_null


@dataclass(frozen=True)
class Field:
    """A column's declared type and constraints.

    ``VarcharType`` and ``DecimalType`` limit the size of values, and ``digits`` limits an integer's precision.
    ``check`` is a SQL predicate on the row, which passes when it evaluates to true or null.
    """

    name: str
    data_type: DataType
    required: bool = True
    digits: int | None = None
    check: str | None = None

    def value(self) -> Column:
        """Return the column, with empty strings converted to null."""
        return (
            empty_to_null(self.name)
            if isinstance(self.data_type, VarcharType)
            else col(self.name)
        )

    def violations(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true for violating rows and false or null otherwise."""
        conditions = {}
        if self.required:
            conditions["required"] = self.value().isNull()
        sized_type = self.data_type if self.digits is None else DecimalType(self.digits)
        if isinstance(sized_type, VarcharType):
            conditions["size"] = length(self.name) > sized_type.length
        elif isinstance(sized_type, DecimalType):
            conditions["size"] = (
                col(self.name).isNotNull()
                & col(self.name).try_cast(sized_type).isNull()
            )
        if self.check:
            conditions["check"] = ~expr(self.check)
        return {
            f"{kind}:{self.name}": condition for kind, condition in conditions.items()
        }


@dataclass(frozen=True)
class TableRules:
    """A table's fields and named unique keys. The first key is the primary key."""

    name: str
    fields: Sequence[Field]
    keys: Mapping[str, Sequence[str]]

    @property
    def primary_key(self) -> Sequence[str]:
        """The primary key columns."""
        return next(iter(self.keys.values()))

    @property
    def ddl(self) -> str:
        """The column definitions for ``CREATE TABLE``."""
        return ", ".join(
            f"`{field.name}` {field.data_type.simpleString()}" for field in self.fields
        )

    def normalize(self, df: DataFrame) -> DataFrame:
        """Convert empty strings to null. Call this before validating if checks should treat them as missing."""
        return df.withColumns({field.name: field.value() for field in self.fields})

    def is_valid(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate no field rule."""
        return reduce(
            operator.and_,
            [~condition.eqNullSafe(True) for condition in self._violations().values()],
        )

    def broken_rules(self) -> Column:
        """Return an array of the names of the field rules that a row violates, such as ``size:title``."""
        return array_compact(
            array(
                *[
                    when(condition, rule)
                    for rule, condition in self._violations().items()
                ]
            )
        )

    def invalid_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate a field rule, with an added ``broken_rules`` array column."""
        return df.where(~self.is_valid()).withColumn(
            "broken_rules", self.broken_rules()
        )

    def _violations(self) -> dict[str, Column]:
        return {
            rule: condition
            for field in self.fields
            for rule, condition in field.violations().items()
        }


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class ForeignKey:
    """Requires ``child.columns`` to exist in ``parent.parent_columns``, unless any child column is null."""

    child: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    on_delete: OnDelete = OnDelete.RESTRICT
    label: str | None = None

    @property
    def name(self) -> str:
        """The name used in reports: the child table and the label, which defaults to the column names."""
        return f"{self.child}.{self.label or '+'.join(self.columns)}"

    def as_child_values(self, parent_df: DataFrame) -> DataFrame:
        """Select the referenced parent columns and rename them to the child's column names."""
        return parent_df.select(*self.parent_columns).toDF(*self.columns)
