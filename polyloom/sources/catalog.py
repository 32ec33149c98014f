"""Manage tables and views in the Spark catalog."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from polyloom.sources import files


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored as directories under a common location."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> "Database":
        """Get or create the database. Raise ``ValueError`` if it already exists at a different location."""
        location = files.qualify_path(spark, location)
        if spark.catalog.databaseExists(_quote_identifier(name)):
            existing_location = unquote(
                spark.catalog.getDatabase(_quote_identifier(name)).locationUri
            )
            if files.qualify_path(spark, existing_location) != location:
                raise ValueError(
                    f"Database {name} already exists at {existing_location}"
                )
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
            )
        return cls(spark, name, location)

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.sql_name(name))

    def create_table(
        self,
        name: str,
        columns: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        location: str | None = None,
    ) -> None:
        """Create a table if it does not exist. Pass ``location`` to register files stored outside the database."""
        if location is None:
            location = f"{self.location}/{name}"
            files.make_dirs(self.spark, location)
        table_options = {
            **(options or {}),
            "path": files.qualify_path(self.spark, location),
        }
        options_sql = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in table_options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(name)} ({columns}) "
            f"USING {file_format} OPTIONS ({options_sql})"
        )

    def replace_rows(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, matching columns by name."""
        df.select(*self.read(name).columns).write.insertInto(
            self.sql_name(name), overwrite=True
        )

    def load_table(
        self, name: str, columns: str, df: DataFrame, **storage_kwargs
    ) -> DataFrame:
        """Create a table if it does not exist, overwrite it with ``df``, and return it."""
        self.create_table(name, columns, **storage_kwargs)
        self.replace_rows(name, df)
        return self.read(name)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so every read reflects the current tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
