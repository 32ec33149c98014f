"""Entry points for the music business reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from polyloom.jobs.concerts import bands, business, songs
from polyloom.sources.tables import read_table, read_tables


def busy_municipalities(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2010, 1, 1),
    end: date = date(2020, 1, 1),
    threshold: int = 20,
) -> DataFrame:
    """Return municipalities with more than ``threshold`` concerts in the date range ``[start, end)``."""
    return business.busy_municipalities(
        read_table(spark, data_dir, "concerts"), start, end, threshold
    )


def island_studios(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ("isla", "island")
) -> DataFrame:
    """Return studios whose address contains an island keyword."""
    return business.find_studios_by_address(
        read_table(spark, data_dir, "parties"), keywords
    )


def studio_vinyl_count(
    spark: SparkSession,
    data_dir: str,
    studio: str = "Veldora Recordings",
    album_format: str = "V",
) -> DataFrame:
    """Count albums in ``album_format`` (default: vinyl) with a track recorded at ``studio``."""
    tables = read_tables(spark, data_dir, "albums", "tracks")
    return business.count_studio_albums(
        **tables, studio=studio, album_format=album_format
    )


def album_only_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performer and album counts for managers with albums but no concerts or tours."""
    return business.album_only_managers(
        **read_tables(spark, data_dir, "parties", "albums", "concerts")
    )


def non_promotional_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tours that are not named after one of the performer's albums."""
    return business.non_promotional_tours(
        **read_tables(spark, data_dir, "concerts", "albums")
    )


def tour_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tour's months since the performer's previous tour began and its share of their tour concerts."""
    return business.compute_tour_metrics(read_table(spark, data_dir, "concerts"))


def music_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and missing parent keys for each foreign key between the music tables."""
    table_names = (
        "parties",
        "albums",
        "tracks",
        "involvement",
        "concerts",
        "attendances",
    )
    return business.audit_foreign_keys(read_tables(spark, data_dir, *table_names))


def bands_without_active_members(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 1)
) -> DataFrame:
    """Return bands that have membership records but no active members on ``day``."""
    return bands.find_bands_without_active_members(
        **read_tables(spark, data_dir, "parties", "involvement"), day=day
    )


def overlapping_band_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of musicians who held the same role in a band at the same time."""
    return bands.find_overlapping_roles(read_table(spark, data_dir, "involvement"))


def concert_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active band members for each concert."""
    return bands.build_lineups(
        **read_tables(spark, data_dir, "concerts", "involvement")
    )


def performers_younger_than_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performers whose mean member age at their concerts is below their mean audience age."""
    tables = read_tables(
        spark, data_dir, "parties", "concerts", "involvement", "attendances"
    )
    return bands.find_bands_younger_than_audience(**tables)


def band_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's network: its connected component via shared musicians."""
    return bands.find_band_networks(read_table(spark, data_dir, "involvement"))


def top_songwriters(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` musicians who wrote or co-wrote the most songs played live."""
    return songs.top_songwriters(
        **read_tables(spark, data_dir, "parties", "tracks", "concerts"), n=n
    )


def yearly_songwriter_chart(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return each year's top ``n`` songwriters by distinct songs played live, including ties."""
    return songs.rank_songwriters_by_year(
        **read_tables(spark, data_dir, "parties", "tracks", "concerts"), n=n
    )


def frequent_songs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return play counts for songs that account for at least ``min_share`` of all plays."""
    return songs.frequent_songs(read_table(spark, data_dir, "concerts"), min_share)


def longest_albums_with_ties(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top ``n`` albums by track count, including ties."""
    return songs.get_longest_albums(read_table(spark, data_dir, "tracks"), n)
