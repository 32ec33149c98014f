"""Workarounds for cases where the Spark optimizer misestimates the cost of an expression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines the column's expression into the filter, which would parse a document or
    normalise a name once per reference. Spark does not do this with the output of a generator.
    """
    return df.withColumn(name, explode(array(expression)))


def get_target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core and meet the session's shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, since Spark sizes tasks by input size alone."""
    return df.repartition(get_target_task_count(df.sparkSession), *keys)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join, since Spark's size estimates ignore the rows added by an explode."""
    return df.hint("merge")
