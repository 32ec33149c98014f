"""Deletes that enforce foreign keys. Inputs are never modified; the updated tables are returned."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from polyloom.operators.constraints import ForeignKey, OnDelete
from polyloom.operators.joins import anti_join, mark_join, semi_join


class DeleteRestrictedError(Exception):
    """Raised when a ``RESTRICT`` foreign key blocks a delete. ``blocking_rows`` holds the referencing rows."""

    def __init__(self, foreign_key: ForeignKey, blocking_rows: DataFrame):
        super().__init__(
            f"{foreign_key.name} still refers to rows of {foreign_key.parent}"
        )
        self.foreign_key = foreign_key
        self.blocking_rows = blocking_rows


def delete_by_key(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    table_name: str,
    keys_df: DataFrame,
) -> dict[str, DataFrame]:
    """Delete the rows of ``table_name`` that match ``keys_df`` on its columns, and return all tables.

    Depending on the foreign key's ``on_delete`` action, referencing rows are deleted, have their foreign key
    set to null, or fail the whole delete with :class:`DeleteRestrictedError`. Existing orphan rows are left
    unchanged. Cascades may span any number of tables but must not form a cycle.
    """
    updated_tables = dict(tables)
    restrict_checks = []

    def delete_recursive(
        name: str, delete_keys_df: DataFrame, path: tuple[str, ...]
    ) -> None:
        if name in path:
            raise ValueError(
                f"Deletes cascade in a circle: {' -> '.join([*path, name])}"
            )
        deleted_df = semi_join(
            updated_tables[name], delete_keys_df, delete_keys_df.columns
        )
        updated_tables[name] = anti_join(
            updated_tables[name], delete_keys_df, delete_keys_df.columns
        )
        for fk in foreign_keys:
            if fk.parent != name:
                continue
            parent_keys_df = fk.as_child_values(deleted_df)
            if fk.on_delete is OnDelete.CASCADE:
                delete_recursive(fk.child, parent_keys_df, (*path, name))
            elif fk.on_delete is OnDelete.SET_NULL:
                updated_tables[fk.child] = _nullify_references(
                    updated_tables[fk.child], parent_keys_df
                )
            else:
                restrict_checks.append((fk, parent_keys_df))

    delete_recursive(table_name, keys_df, ())
    for fk, parent_keys_df in restrict_checks:
        blocking_rows = semi_join(updated_tables[fk.child], parent_keys_df, fk.columns)
        if not blocking_rows.isEmpty():
            raise DeleteRestrictedError(fk, blocking_rows)
    return updated_tables


def _nullify_references(child_df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    flagged_df = mark_join(child_df, parent_keys_df, parent_keys_df.columns, "_gone")
    nullified_cols = {
        name: when(~col("_gone"), col(name)) for name in parent_keys_df.columns
    }
    return flagged_df.withColumns(nullified_cols).drop("_gone")
