"""Write job outputs. Existing data is overwritten only when the caller requests it."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter

from polyloom.sources import files

# Readers rely on _SUCCESS to detect committed output, so it is written even if the cluster config disables it.
_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _reads_from(rows: DataFrame, path: str) -> bool:
    target_uri = urlsplit(files.qualify_path(rows.sparkSession, path))
    input_uris = [
        uri
        for uri in map(urlsplit, rows.inputFiles())
        if uri.netloc == target_uri.netloc
    ]
    return any(
        PurePosixPath(unquote(uri.path)).is_relative_to(target_uri.path)
        for uri in input_uris
    )


def create_writer(rows: DataFrame, path: str, replace: bool) -> DataFrameWriter:
    """Return a writer for ``path``, which must not exist unless ``replace`` is set.

    Overwriting a path that ``rows`` reads from is rejected, because Spark would delete the input before reading it.
    """
    writer = rows.write.option(_SUCCESS_MARKER_CONF_KEY, True)
    if not files.exists(rows.sparkSession, path):
        return writer
    if not replace:
        raise FileExistsError(path)
    if _reads_from(rows, path):
        raise ValueError(f"Cannot replace {path}, which the new rows are read from")
    return writer.mode("overwrite")


def write_table(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, so that downstream steps do not recompute them."""
    create_writer(rows, path, replace).options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


@dataclass(frozen=True)
class OutputFolder:
    """The directory for a job's named outputs. Set ``replace`` to let a rerun overwrite them."""

    location: str
    replace: bool = False

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.location}/{name}"

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a named output as Parquet and read it back."""
        return write_table(rows, self.path(name), replace=self.replace)
