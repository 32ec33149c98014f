"""Entry points for the album warehouse. Each runs in its own scratch database or directory."""

from pyspark.sql import DataFrame, SparkSession

from polyloom.jobs.warehouse.build import build_warehouse
from polyloom.jobs.warehouse.incremental import AlbumUpsert, ManagerShares
from polyloom.jobs.warehouse.staging import summarize_quarantine_reasons, stage_albums
from polyloom.jobs.warehouse.views import publish_view, register_tracks
from polyloom.plans.scratch import create_scratch_database, new_scratch_path
from polyloom.sources.tables import read_table, table_path
from polyloom.streaming.replay import replay


def _read_view(
    spark: SparkSession, data_dir: str, view_name: str, reads_tracks: bool = False
) -> DataFrame:
    database = create_scratch_database(spark, "warehouse")
    stage_albums(database, read_table(spark, data_dir, "albums"))
    if reads_tracks:
        register_tracks(database, table_path(data_dir, "tracks"))
    publish_view(database, view_name)
    return database.read(view_name)


def album_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest valid version of each album, quarantine invalid rows, and return the staged albums."""
    return stage_albums(
        create_scratch_database(spark, "warehouse"),
        read_table(spark, data_dir, "albums"),
    )


def album_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the albums and count, per violated rule, the quarantined rows and the albums with no valid version."""
    database = create_scratch_database(spark, "warehouse")
    stage_albums(database, read_table(spark, data_dir, "albums"))
    return summarize_quarantine_reasons(database)


def album_release_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album with the months since the performer's previous one and yearly publisher and manager counts."""
    return _read_view(spark, data_dir, "album_release_context")


def album_manager_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album with its manager's percentage of that year's albums."""
    return _read_view(spark, data_dir, "album_manager_year_share")


def manager_publisher_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager-publisher pair's album count as a percentage of the manager's and publisher's totals."""
    return _read_view(spark, data_dir, "manager_publisher_shares")


def album_track_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's track count and the performer's cumulative recording count as of its release date."""
    return _read_view(spark, data_dir, "album_track_recordings", reads_tracks=True)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table and all views, and report control totals for each."""
    return build_warehouse(data_dir, create_scratch_database(spark, "warehouse"))


def album_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract into a persisted staging table in micro-batches, and return the final table."""
    job = AlbumUpsert(spark, new_scratch_path(spark, "album_upsert"))
    return replay(job, read_table(spark, data_dir, "albums"))


def manager_share_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extract, including corrections, and return each manager's share of albums per release year."""
    job = ManagerShares(spark, new_scratch_path(spark, "manager_shares"))
    return replay(job, read_table(spark, data_dir, "albums"))
