"""Build the whole warehouse from one entry point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from polyloom.jobs.warehouse.staging import STAGED_VIEW, stage_albums
from polyloom.jobs.warehouse.views import VIEWS, publish_view, register_tracks
from polyloom.operators.joins import union_all
from polyloom.sources.catalog import Database
from polyloom.sources.tables import read_table, table_path

# Maps each object name in the control report to its source view and the column to sum.
_CONTROL_COLUMNS = {
    "album_staging_load": (STAGED_VIEW, "release_year"),
    "album_release_context": ("album_release_context", "months_since_prev_album"),
    "album_manager_year_share": (
        "album_manager_year_share",
        "manager_albums_that_year",
    ),
    "manager_publisher_shares": ("manager_publisher_shares", "albums_cnt"),
    "album_track_recordings": (
        "album_track_recordings",
        "performer_recordings_upto_album_date",
    ),
}


def compute_control_totals(database: Database) -> DataFrame:
    """Return the row count and one column sum for each published object, for reconciling a build."""
    return union_all(
        database.read(source).agg(
            lit(name).alias("object_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(column), lit(0)).alias("control_total"),
        )
        for name, (source, column) in _CONTROL_COLUMNS.items()
    )


def build_warehouse(source_dir: str, target: Database) -> DataFrame:
    """Stage the source albums, publish all views and return the control totals. The build is idempotent."""
    stage_albums(target, read_table(target.spark, source_dir, "albums"))
    register_tracks(target, table_path(source_dir, "tracks"))
    for name in VIEWS:
        publish_view(target, name)
    return compute_control_totals(target)
