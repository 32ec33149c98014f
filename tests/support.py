"""Shared test helpers."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polyloom.sources.tables import SCHEMAS, table_path

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = arrow_schema.names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_selected_tables(folder: Path, **tables) -> str:
    """Write only the given tables to a data folder as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(SCHEMAS[name], rows), table_path(str(folder), name)
        )
    return str(folder)


def write_all_tables(folder: Path, **tables) -> str:
    """Write every input table to a data folder and return its path. Unspecified tables are empty."""
    return write_selected_tables(folder, **dict.fromkeys(SCHEMAS, ()) | tables)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-11, abs=0) if isinstance(value, float) else value


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = sort_rows(relation.fetchall())
    assert collect_sorted(df) == [tuple(map(_approx_if_float, row)) for row in expected]
    return len(expected)


def _collect_metric_values(df: DataFrame, metric_name: str) -> list[int]:
    """Run the query and return the metric's value for each node in the final plan that reports it."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (metric := node.metrics().get(metric_name)).isDefined():
            values.append(metric.get().value())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return values


def measure_max_output_rows(df: DataFrame) -> int:
    """Run the query and return the largest output row count of any node in the final plan."""
    return max(_collect_metric_values(df, "numOutputRows"), default=0)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run the query and return the total shuffle bytes written."""
    return sum(_collect_metric_values(df, "shuffleBytesWritten"))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
