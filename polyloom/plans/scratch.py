"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there. Unlike cached blocks, these tables survive executor loss, and
downstream steps are planned with their actual size rather than an estimate. Jobs release the tables they
no longer need; the rest are deleted by :func:`cleanup_scratch` or when the application exits.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from polyloom.session import is_local_mode, session_settings
from polyloom.sources import files
from polyloom.sources.catalog import Database
from polyloom.sources.outputs import OutputFolder, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass
class _Workspace:
    """This process's subdirectory of the scratch root, and the tables and databases created in it."""

    folder: str
    databases: list[str] = field(default_factory=list)
    tables: WeakKeyDictionary[DataFrame, str] = field(default_factory=WeakKeyDictionary)
    _writers: int = 0
    _lock: threading.Lock = field(default_factory=threading.Lock)
    _settings: ExitStack = field(default_factory=ExitStack)

    @contextmanager
    def writing(self, spark: SparkSession) -> Iterator[None]:
        """Delete each write's shuffle files as soon as it finishes, instead of waiting for garbage collection.

        Writes may run concurrently, so the first writer applies the setting and the last one restores it.
        """
        with self._lock:
            self._writers += 1
            if self._writers == 1:
                self._settings.enter_context(
                    session_settings(spark, _DROP_FINISHED_SHUFFLES)
                )
        try:
            yield
        finally:
            with self._lock:
                self._writers -= 1
                if not self._writers:
                    self._settings.close()


# Keyed by application id and scratch root.
_workspaces: dict[tuple[str, str], _Workspace] = {}
_workspace_lock = threading.Lock()


def generate_unique_name(label: str) -> str:
    """Return a name that is unique across runs and valid as both a directory and a catalog database name."""
    return f"{label}_{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A single-machine session falls back on its warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def _executors_see(spark: SparkSession, folder: str) -> bool:
    """Check whether an executor can read a file written by the driver, to tell a network mount from a local disk."""
    files.write_text(spark, f"{folder}/probe.txt", "shared")
    probe = spark.read.option("ignoreMissingFiles", True).text(
        f"{files.escape_glob(folder)}/probe.txt"
    )
    return not probe.isEmpty()


def _create_workspace(spark: SparkSession, shared: str) -> _Workspace:
    folder = f"{shared}/{generate_unique_name('polyloom')}"
    file_system, hadoop_path = files.get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    is_file_scheme = urlsplit(files.qualify_path(spark, folder)).scheme == "file"
    if (
        is_file_scheme
        and not is_local_mode(spark)
        and not _executors_see(spark, folder)
    ):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} names {shared}, which only this machine can see"
        )
    return _Workspace(folder)


def _get_or_create_workspace(spark: SparkSession) -> _Workspace:
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    with _workspace_lock:
        if key not in _workspaces:
            _workspaces[key] = _create_workspace(spark, scratch_root)
        return _workspaces[key]


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables and databases created by this run. DataFrames that read them become invalid."""
    for key in [
        key for key in _workspaces if key[0] == spark.sparkContext.applicationId
    ]:
        workspace = _workspaces.pop(key)
        for name in workspace.databases:
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
        file_system, hadoop_path = files.get_filesystem_and_path(
            spark, workspace.folder
        )
        file_system.delete(hadoop_path, True)


def release_materialized(*tables: DataFrame) -> None:
    """Delete results of :func:`materialize` that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _get_or_create_workspace(table.sparkSession).tables.pop(table, None):
            file_system, hadoop_path = files.get_filesystem_and_path(
                table.sparkSession, path
            )
            file_system.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path under the scratch root."""
    return f"{_get_or_create_workspace(spark).folder}/{generate_unique_name(label)}"


def create_scratch_database(spark: SparkSession, label: str) -> Database:
    """Create a temporary catalog database for a job whose tables need not be retained."""
    workspace = _get_or_create_workspace(spark)
    name = generate_unique_name(label)
    workspace.databases.append(name)
    return Database.open(spark, name, f"{workspace.folder}/{name}")


def create_scratch_output(spark: SparkSession, label: str) -> OutputFolder:
    """Return a temporary output folder for a job whose files need not be retained."""
    return OutputFolder(new_scratch_path(spark, label))


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it. ``options`` go to the Parquet writer."""
    spark = rows.sparkSession
    workspace = _get_or_create_workspace(spark)
    path = new_scratch_path(spark, label)
    with workspace.writing(spark):
        materialized = write_table(rows, path, options=options)
    workspace.tables[materialized] = path
    return materialized


def materialize_with_sum(
    rows: DataFrame,
    label: str,
    amount: Column | str,
    options: Mapping[str, str] | None = None,
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also sum ``amount`` during the same write. The sum is 0 for empty input."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.sum(amount).alias("total")), label, options
    )
    return materialized, observation.get["total"] or 0


def materialize_counting(
    rows: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows that match a SQL condition during the same write."""
    return materialize_with_sum(rows, label, expr(condition).cast("long"))
