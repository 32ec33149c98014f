"""Catalogue delete operations. Each takes a mapping of table name to DataFrame and does not modify it."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from polyloom.jobs.florist.schema import FOREIGN_KEYS
from polyloom.operators.deletes import delete_by_key
from polyloom.operators.joins import anti_join, semi_join, skew_join
from polyloom.sources.outputs import OutputFolder

Tables = Mapping[str, DataFrame]


def _write_tables(
    tables: Tables, output: OutputFolder, *names: str
) -> dict[str, DataFrame]:
    return {
        **tables,
        **{name: output.write_table(f"{name}.parquet", tables[name]) for name in names},
    }


def delete_expired_bouquets(
    tables: Tables, cutoff: date, output: OutputFolder
) -> dict[str, DataFrame]:
    """Delete the bouquets whose availability ended before ``cutoff``, cascading to their ``bunches`` rows."""
    expired_keys = (
        tables["bouquets"]
        .where(col("disponible_hasta") < lit(cutoff))
        .select("referencia")
    )
    return _write_tables(
        delete_by_key(tables, FOREIGN_KEYS, "bouquets", expired_keys),
        output,
        "bouquets",
        "bunches",
    )


def delete_flowers(
    tables: Tables, flower_names: DataFrame, output: OutputFolder
) -> dict[str, DataFrame]:
    """Delete flowers and set substitute references to them to null. Raise before writing if any is in a bouquet."""
    updated_tables = delete_by_key(
        tables, FOREIGN_KEYS, "flowers", flower_names.select("nombre_flor")
    )
    return _write_tables(updated_tables, output, "flowers")


def find_unused_flowers(tables: Tables) -> DataFrame:
    """Return the ``nombre_flor`` of each flower that is not used in any bouquet."""
    used_flowers = tables["bunches"].selectExpr("flor AS nombre_flor")
    return anti_join(
        tables["flowers"].select("nombre_flor"), used_flowers, ["nombre_flor"]
    )


def process_delete_requests(
    tables: Tables, requests: DataFrame, request_col: str, output: OutputFolder
) -> DataFrame:
    """Validate a batch of flower delete requests, apply the accepted ones, and return each request's result.

    ``requests`` contains ``request_col``, which identifies the request, and ``nombre_flor``. Each request is
    validated independently against the original tables and is rejected entirely if any of its flowers is in
    use. The results, the ``bunches`` rows that block each rejected request, and the updated flowers table are
    written to ``output``.
    """
    requested_flowers = requests.select(request_col, col("nombre_flor").alias("flor"))
    requested_flowers = requested_flowers.where(col(request_col).isNotNull()).distinct()
    blocking_rows = output.write_table(
        "blocking_rows", skew_join(tables["bunches"], requested_flowers, ["flor"])
    )
    results = (
        requested_flowers.join(
            blocking_rows.groupBy(request_col, "flor").count(),
            [request_col, "flor"],
            "left",
        )
        .groupBy(request_col)
        .agg(
            count("flor").alias("requested_flowers"),
            count("count").alias("blocked_flowers"),
            coalesce(F.sum("count"), lit(0)).alias("blocking_rows"),
        )
        .withColumn("refused", col("blocking_rows") > 0)
    )
    results = output.write_table("verdicts", results)
    delete_flowers(
        tables, semi_join(requests, results.where("NOT refused"), [request_col]), output
    )
    return results
