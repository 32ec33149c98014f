"""Reports on songs, songwriters and play counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, inline, year

from polyloom.operators.joins import skew_join, unpivot_keys
from polyloom.operators.ranking import top_with_ties
from polyloom.sources.tables import select_parties_by_kind

SONG_KEY = ["songtitle", "songwriter"]


def _explode_performances(concerts: DataFrame, *columns: str) -> DataFrame:
    return concerts.select(*columns, inline("performances")).dropna()


def _count_played_songs(
    parties: DataFrame, tracks: DataFrame, concerts: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct songs played live that each musician wrote or co-wrote, as ``num_songs``.

    ``per`` lists additional ``concerts`` columns to group by.
    """
    songs = tracks.selectExpr(
        "title AS songtitle", "writer AS songwriter", "cowriter"
    ).dropna(subset=SONG_KEY)
    authors = (
        unpivot_keys(songs, ["songwriter", "cowriter"], "musician")
        .drop("cowriter")
        .distinct()
    )
    played_songs = skew_join(
        authors, _explode_performances(concerts, *per).distinct(), SONG_KEY
    )
    counts = played_songs.groupBy(*per, "musician").agg(count("*").alias("num_songs"))
    return counts.join(select_parties_by_kind(parties, "musician"), "musician").select(
        counts.columns
    )


def top_songwriters(
    parties: DataFrame, tracks: DataFrame, concerts: DataFrame, n: int
) -> DataFrame:
    """Return at most ``n`` musicians with the most distinct songs played live, breaking ties by musician ID."""
    return (
        _count_played_songs(parties, tracks, concerts)
        .orderBy(desc("num_songs"), "musician")
        .limit(n)
    )


def rank_songwriters_by_year(
    parties: DataFrame, tracks: DataFrame, concerts: DataFrame, n: int
) -> DataFrame:
    """Return each year's top ``n`` songwriters by distinct songs played that year, including ties."""
    concerts_with_year = concerts.withColumn("chart_year", year("concert_date"))
    counts = _count_played_songs(
        parties, tracks, concerts_with_year, per=["chart_year"]
    )
    return top_with_ties(counts, n, {"num_songs": "desc"}, within=["chart_year"])


def frequent_songs(concerts: DataFrame, min_share: float) -> DataFrame:
    """Return songs that account for at least ``min_share`` of all plays.

    Counts are exact: map-side aggregation already reduces the shuffle for frequent songs, and a sketch would
    have to be merged in a single task.
    """
    counts = (
        _explode_performances(concerts)
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    total_plays = counts.agg(F.sum("plays")).scalar()
    return counts.where(col("plays") / total_plays >= min_share)


def get_longest_albums(tracks: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` albums by count of distinct track numbers, including ties."""
    by_album = tracks.where(col("pair").isNotNull()).groupBy("pair")
    track_counts = by_album.agg(count_distinct("track_no").alias("track_count"))
    return top_with_ties(track_counts, n, {"track_count": "desc"})
