"""View definitions for the warehouse.

Views are defined in SQL because Spark re-resolves a SQL view on every read. A view created from a DataFrame would
keep the file listing from when it was created.

The data may be skewed by performer, publisher, manager or year, so no window function runs over album rows.
Group totals are aggregated and joined back, and ordered windows process only one or two rows per performer and
day. Joins use ``<=>`` even though no join key is null: Spark then reshuffles both sides instead of reusing the
aggregate's partitioning, which adaptive query execution (AQE) requires to split a skewed partition.
"""

from polyloom.jobs.warehouse.staging import STAGED_VIEW
from polyloom.sources import files
from polyloom.sources.catalog import Database
from polyloom.sources.tables import SCHEMAS

TRACKS_TABLE = "tracks"


def _percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``100 * numerator / denominator`` in exact arithmetic, rounded half up to two decimal places."""
    return f"CAST(((20000 * {numerator} + {denominator}) DIV (2 * {denominator})) * 0.01 AS DECIMAL(5, 2))"


_RELEASE_CONTEXT_SQL = """
WITH release_days AS (
    SELECT performer, rel_date, min(pair) AS first_pair,
           lag(rel_date) OVER (PARTITION BY performer ORDER BY rel_date) AS day_before
    FROM {albums}
    GROUP BY performer, rel_date
),
publisher_years AS (SELECT publisher, release_year, count(*) AS n FROM {albums} GROUP BY ALL),
manager_years AS (SELECT manager, release_year, count(*) AS n FROM {albums} GROUP BY ALL),
sequenced AS (
    SELECT a.*, IF(a.pair = d.first_pair, d.day_before, a.rel_date) AS prev_rel_date
    FROM {albums} a
    JOIN release_days d ON a.performer <=> d.performer AND a.rel_date <=> d.rel_date
)
SELECT pair, performer, title, rel_date, a.release_year, a.publisher, a.manager, prev_rel_date,
       CAST(round(months_between(a.rel_date, a.prev_rel_date)) AS INT) AS months_since_prev_album,
       p.n AS albums_same_year_same_publisher_incl, p.n - 1 AS albums_same_year_same_publisher_excl,
       m.n AS albums_same_year_same_manager_incl, m.n - 1 AS albums_same_year_same_manager_excl
FROM sequenced a
JOIN publisher_years p ON a.publisher <=> p.publisher AND a.release_year <=> p.release_year
JOIN manager_years m ON a.manager <=> m.manager AND a.release_year <=> m.release_year
"""

_MANAGER_YEAR_SHARE_SQL = f"""
WITH manager_years AS (SELECT manager, release_year, count(*) AS n FROM {{albums}} GROUP BY ALL),
years AS (SELECT release_year, sum(n) AS total FROM manager_years GROUP BY ALL),
shares AS (SELECT m.*, y.total FROM manager_years m JOIN years y ON m.release_year <=> y.release_year)
SELECT a.pair, a.title, a.rel_date, a.release_year, a.manager,
       s.total AS total_albums_year, s.n AS manager_albums_that_year,
       {_percent_sql("s.n", "s.total")} AS pct_year_albums_by_this_manager
FROM {{albums}} a
JOIN shares s ON a.manager <=> s.manager AND a.release_year <=> s.release_year
"""

_MANAGER_PUBLISHER_SHARES_SQL = f"""
WITH joint AS (SELECT manager, publisher, count(*) AS n FROM {{albums}} GROUP BY ALL)
SELECT j.manager, j.publisher, j.n AS albums_cnt, m.total AS total_mgr, p.total AS total_pub,
       {_percent_sql("j.n", "m.total")} AS pct_of_manager_published_by_this_publisher,
       {_percent_sql("j.n", "p.total")} AS pct_of_publisher_managed_by_this_manager
FROM joint j
JOIN (SELECT manager, sum(n) AS total FROM joint GROUP BY ALL) m ON j.manager <=> m.manager
JOIN (SELECT publisher, sum(n) AS total FROM joint GROUP BY ALL) p ON j.publisher <=> p.publisher
"""

# Count tracks after joining them to albums, since pre-aggregating by album and day would shuffle them twice.
# The shuffle hash join avoids a sort. Each task holds one partition of albums, whose unique keys distribute evenly.
# Release-date rows have a null count, and the range frame includes recordings made on that same day.
_TRACK_RECORDINGS_SQL = """
WITH timeline AS (
    SELECT /*+ SHUFFLE_HASH(a) */ a.performer, t.rec_date AS day, count(*) AS recorded
    FROM {tracks} t JOIN {albums} a ON t.pair = a.pair
    WHERE t.rec_date IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT performer, rel_date, NULL FROM {albums}
),
running AS (
    SELECT performer, day, recorded IS NULL AS is_release,
           sum(recorded) OVER (PARTITION BY performer ORDER BY day RANGE UNBOUNDED PRECEDING) AS so_far
    FROM timeline
)
SELECT a.pair, a.title, a.rel_date, coalesce(t.n, 0) AS tracks_in_album,
       coalesce(r.so_far, 0) AS performer_recordings_upto_album_date
FROM {albums} a
JOIN running r ON r.is_release AND a.performer <=> r.performer AND a.rel_date <=> r.day
LEFT JOIN (SELECT pair, count(*) AS n FROM {tracks} GROUP BY ALL) t ON a.pair = t.pair
"""

VIEWS = {
    "album_release_context": _RELEASE_CONTEXT_SQL,
    "album_manager_year_share": _MANAGER_YEAR_SHARE_SQL,
    "manager_publisher_shares": _MANAGER_PUBLISHER_SHARES_SQL,
    "album_track_recordings": _TRACK_RECORDINGS_SQL,
}


def register_tracks(database: Database, tracks_path: str) -> None:
    """Register the source track files as an external table, without copying them."""
    # A catalog table over a missing path would read as empty and give every album 0 tracks.
    if not files.exists(database.spark, tracks_path):
        raise FileNotFoundError(tracks_path)
    database.create_table(TRACKS_TABLE, SCHEMAS["tracks"], location=tracks_path)


def publish_view(database: Database, view_name: str) -> None:
    """Create or replace one of ``VIEWS``."""
    table_names = {
        "albums": database.sql_name(STAGED_VIEW),
        "tracks": database.sql_name(TRACKS_TABLE),
    }
    database.publish_view(view_name, VIEWS[view_name].format(**table_names))
