"""Straightforward DuckDB reference queries that give the expected results for the warehouse tests."""

from polyloom.jobs.check_sql import percent_sql

STAGED_VERSIONS = """
SELECT *, year(rel_date)::INT AS release_year
FROM albums
WHERE length(pair) BETWEEN 1 AND 15 AND length(performer) BETWEEN 1 AND 50 AND length(format) = 1
  AND length(title) BETWEEN 1 AND 50 AND length(publisher) BETWEEN 1 AND 25
  AND rel_date IS NOT NULL AND manager BETWEEN -999999999 AND 999999999
QUALIFY row_number() OVER (PARTITION BY pair ORDER BY change_no DESC) = 1
"""

ALBUM_STAGING_UPSERT = STAGED_VERSIONS

ALBUM_STAGING_LOAD = f"SELECT * EXCLUDE (change_no) FROM ({STAGED_VERSIONS})"

_TEXT_LIMITS = {"pair": 15, "performer": 50, "format": 1, "title": 50, "publisher": 25}
_VIOLATION_CONDITIONS = {
    **{f"required:{name}": f"coalesce({name}, '') = ''" for name in _TEXT_LIMITS},
    **{
        f"size:{name}": f"length({name}) > {limit}"
        for name, limit in _TEXT_LIMITS.items()
    },
    "required:rel_date": "rel_date IS NULL",
    "required:manager": "manager IS NULL",
    "size:manager": "manager NOT BETWEEN -999999999 AND 999999999",
}
_REJECTIONS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, pair FROM albums WHERE {condition}"
    for rule, condition in _VIOLATION_CONDITIONS.items()
)

ALBUM_QUARANTINE_REASONS = f"""
SELECT rule, count(*) AS rejected_rows,
       count(DISTINCT nullif(pair, '')) FILTER (change_no IS NULL) AS lost_albums
FROM ({_REJECTIONS}) LEFT JOIN ({STAGED_VERSIONS}) USING (pair)
GROUP BY rule
"""

ALBUM_RELEASE_CONTEXT = f"""
SELECT pair, performer, title, rel_date, release_year, publisher, manager, earlier AS prev_rel_date,
       round(date_diff('month', earlier, rel_date)
             + CASE WHEN earlier = last_day(earlier) AND rel_date = last_day(rel_date) THEN 0
                    ELSE (day(rel_date) - day(earlier)) / 31 END)::INT AS months_since_prev_album,
       of_publisher AS albums_same_year_same_publisher_incl,
       of_publisher - 1 AS albums_same_year_same_publisher_excl,
       of_manager AS albums_same_year_same_manager_incl,
       of_manager - 1 AS albums_same_year_same_manager_excl
FROM (
    SELECT *, lag(rel_date) OVER career AS earlier,
           count(*) OVER label_year AS of_publisher, count(*) OVER manager_year AS of_manager
    FROM ({STAGED_VERSIONS})
    WINDOW career AS (PARTITION BY performer ORDER BY rel_date, pair),
           label_year AS (PARTITION BY publisher, release_year),
           manager_year AS (PARTITION BY manager, release_year)
)
"""

MANAGER_SHARE_STREAM = f"""
SELECT *, {percent_sql("manager_albums", "year_albums")} AS pct
FROM (
    SELECT release_year, manager, count(*) AS manager_albums,
           (sum(count(*)) OVER (PARTITION BY release_year))::BIGINT AS year_albums
    FROM ({STAGED_VERSIONS})
    GROUP BY release_year, manager
)
"""

ALBUM_MANAGER_YEAR_SHARE = f"""
SELECT pair, title, rel_date, release_year, manager, year_albums AS total_albums_year,
       manager_albums AS manager_albums_that_year, pct AS pct_year_albums_by_this_manager
FROM ({STAGED_VERSIONS}) JOIN ({MANAGER_SHARE_STREAM}) USING (release_year, manager)
"""

MANAGER_PUBLISHER_SHARES = f"""
SELECT *, {percent_sql("albums_cnt", "total_mgr")} AS pct_of_manager_published_by_this_publisher,
       {percent_sql("albums_cnt", "total_pub")} AS pct_of_publisher_managed_by_this_manager
FROM (
    SELECT DISTINCT manager, publisher, count(*) OVER (PARTITION BY manager, publisher) AS albums_cnt,
           count(*) OVER (PARTITION BY manager) AS total_mgr,
           count(*) OVER (PARTITION BY publisher) AS total_pub
    FROM ({STAGED_VERSIONS})
)
"""

ALBUM_TRACK_RECORDINGS = f"""
WITH staged AS ({STAGED_VERSIONS}),
recordings AS (SELECT performer, pair AS on_album, rec_date FROM tracks JOIN staged USING (pair))
SELECT pair, title, rel_date, count(*) FILTER (on_album = pair) AS tracks_in_album,
       count(*) FILTER (rec_date <= rel_date) AS performer_recordings_upto_album_date
FROM staged LEFT JOIN recordings USING (performer)
GROUP BY ALL
"""

WAREHOUSE_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, count(*) AS row_count,
               coalesce(sum({column}), 0)::BIGINT AS control_total FROM ({query})"""
    for name, column, query in [
        ("album_staging_load", "release_year", ALBUM_STAGING_LOAD),
        ("album_release_context", "months_since_prev_album", ALBUM_RELEASE_CONTEXT),
        (
            "album_manager_year_share",
            "manager_albums_that_year",
            ALBUM_MANAGER_YEAR_SHARE,
        ),
        ("manager_publisher_shares", "albums_cnt", MANAGER_PUBLISHER_SHARES),
        (
            "album_track_recordings",
            "performer_recordings_upto_album_date",
            ALBUM_TRACK_RECORDINGS,
        ),
    ]
)
