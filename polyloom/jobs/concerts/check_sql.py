"""Reference DuckDB SQL for the music business reports, kept simple and used to compute expected results in tests."""

from polyloom.jobs.check_sql import percent_sql

BUSY_MUNICIPALITIES = """
SELECT * FROM (
    SELECT municipality, count(municipality) FILTER (year(concert_date) // 10 = 201) AS concert_count
    FROM concerts GROUP BY ALL
) WHERE concert_count > 20
"""

ISLAND_STUDIOS = """
SELECT party_key AS name FROM parties WHERE kind = 'studio' AND regexp_matches(upper(address), 'ISLA|ISLAND')
"""

STUDIO_VINYL_COUNT = """
SELECT count(pair) AS num_albums FROM (
    SELECT pair FROM albums WHERE upper(format) = 'V'
    INTERSECT SELECT pair FROM tracks WHERE upper(studio) = 'VELDORA RECORDINGS'
)
"""

ALBUM_ONLY_MANAGERS = """
WITH studio_bound AS (
    SELECT manager FROM albums EXCEPT SELECT unnest([manager, tour_manager]) FROM concerts
)
SELECT concat(name, ' ', f_name, ' ', surname) AS full_name, count(DISTINCT performer) AS num_performers,
       count(DISTINCT pair) AS num_albums, 0 AS num_tours, 0 AS num_concerts
FROM albums JOIN studio_bound USING (manager) JOIN parties ON kind = 'manager' AND mobile = manager
GROUP BY name, f_name, surname
"""

# Unicode uppercases ß to SS, but DuckDB's upper() does not, so replace it explicitly.
NON_PROMOTIONAL_TOURS = """
SELECT performer, tour FROM concerts WHERE tour IS NOT NULL
EXCEPT
SELECT performer, tour FROM concerts JOIN albums USING (performer)
WHERE upper(replace(tour, 'ß', 'ss')) LIKE concat('%', upper(replace(title, 'ß', 'ss')), '%')
"""

TOUR_CONTEXT = f"""
SELECT *,
       round(date_diff('month', prev_first_date, first_date)
             + CASE WHEN prev_first_date = last_day(prev_first_date) AND first_date = last_day(first_date)
                    THEN 0 ELSE (day(first_date) - day(prev_first_date)) / 31 END
       )::INT AS months_since_prev_tour,
       {percent_sql("concerts", "performer_concerts")} AS pct_of_performer_concerts
FROM (
    SELECT *, lag(first_date) OVER (PARTITION BY performer ORDER BY first_date, tour) AS prev_first_date,
           (sum(concerts) OVER (PARTITION BY performer))::BIGINT AS performer_concerts
    FROM (
        SELECT performer, tour, min(concert_date) AS first_date, count(DISTINCT concert_date) AS concerts
        FROM concerts
        WHERE performer IS NOT NULL AND tour IS NOT NULL AND concert_date IS NOT NULL
        GROUP BY ALL
    )
)
"""

MUSIC_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{child_table}.{label}' AS child_column, count(*) AS checked_rows,
               count(*) FILTER (found IS NULL) AS orphan_rows,
               count(DISTINCT ({key_cols})) FILTER (found IS NULL) AS missing_keys
        FROM (SELECT * FROM (SELECT {key_cols} FROM {child_table}) WHERE COLUMNS(*) IS NOT NULL)
        LEFT JOIN (SELECT DISTINCT true, {parent_sql}) AS parent (found, {key_cols}) USING ({key_cols})"""
    for child_table, label, key_cols, parent_sql in [
        (
            "albums",
            "performer",
            "performer",
            "party_key FROM parties WHERE kind = 'performer'",
        ),
        ("albums", "manager", "manager", "mobile FROM parties WHERE kind = 'manager'"),
        (
            "concerts",
            "performer",
            "performer",
            "party_key FROM parties WHERE kind = 'performer'",
        ),
        (
            "concerts",
            "manager",
            "manager",
            "mobile FROM parties WHERE kind = 'manager'",
        ),
        (
            "involvement",
            "band",
            "band",
            "party_key FROM parties WHERE kind = 'performer'",
        ),
        (
            "involvement",
            "musician",
            "musician",
            "party_key FROM parties WHERE kind = 'musician'",
        ),
        ("tracks", "studio", "studio", "party_key FROM parties WHERE kind = 'studio'"),
        ("tracks", "pair", "pair", "pair FROM albums"),
        (
            "attendances",
            "client",
            "client",
            "party_key FROM parties WHERE kind = 'client'",
        ),
        (
            "attendances",
            "concert",
            "performer, concert_date",
            "performer, concert_date FROM concerts",
        ),
    ]
)

BANDS_WITHOUT_ACTIVE_MEMBERS = """
(SELECT party_key AS performer FROM parties WHERE kind = 'performer' INTERSECT SELECT band FROM involvement)
EXCEPT
SELECT band FROM involvement WHERE start_d <= '2025-01-01' AND coalesce(end_d, 'infinity') > '2025-01-01'
"""

OVERLAPPING_BAND_ROLES = """
WITH stints AS (
    SELECT *, coalesce(start_d, 'infinity') AS opens, coalesce(end_d, 'infinity') AS closes FROM involvement
)
SELECT band, role, one.musician AS musician_1, one.start_d AS start_1, one.end_d AS end_1,
       two.musician AS musician_2, two.start_d AS start_2, two.end_d AS end_2
FROM stints one JOIN stints two USING (band, role)
WHERE one.musician < two.musician AND one.opens <= two.closes AND two.opens <= one.closes
"""

_ACTIVE_MEMBER_CONDITION = "band = performer AND start_d <= concert_date AND concert_date < coalesce(end_d, 'infinity')"

CONCERT_LINEUPS = f"""
SELECT performer, concert_date, count(DISTINCT musician) AS member_count,
       string_agg(DISTINCT musician, '; ' ORDER BY musician) AS members
FROM concerts LEFT JOIN involvement ON {_ACTIVE_MEMBER_CONDITION}
WHERE performer IS NOT NULL AND concert_date IS NOT NULL
GROUP BY ALL
"""

PERFORMERS_YOUNGER_THAN_AUDIENCE = f"""
WITH present AS (
    SELECT performer, concert_date, 'musician' AS kind, musician AS party_key
    FROM concerts JOIN involvement ON {_ACTIVE_MEMBER_CONDITION}
    UNION ALL SELECT performer, concert_date, 'client', client FROM attendances
),
ages AS (
    SELECT performer, avg(concert_date - birthdate) FILTER (kind = 'musician') / 365.2422 AS band_age,
           avg(concert_date - birthdate) FILTER (kind = 'client') / 365.2422 AS audience_age
    FROM present JOIN parties USING (kind, party_key)
    GROUP BY ALL
)
SELECT performer, nationality, band_age, audience_age
FROM ages JOIN parties ON kind = 'performer' AND party_key = performer
WHERE band_age < audience_age
"""

BAND_NETWORKS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT one.band AS here, two.band AS there
    FROM involvement one JOIN involvement two USING (musician)
),
reach AS (
    SELECT band, band AS other FROM involvement WHERE band IS NOT NULL
    UNION SELECT band, there FROM reach JOIN links ON here = other
),
networks AS (SELECT band, min(other) AS network, count(other) AS band_count FROM reach GROUP BY ALL),
staff AS (
    SELECT network, count(DISTINCT musician) AS musician_count
    FROM networks JOIN involvement USING (band) GROUP BY ALL
)
SELECT band, network, band_count, musician_count FROM networks JOIN staff USING (network)
"""

_PLAYS = """
SELECT * FROM (
    SELECT year(concert_date)::INT AS chart_year, unnest(performances, recursive := true) FROM concerts
) WHERE songtitle IS NOT NULL AND songwriter IS NOT NULL
"""

_CREDITED_PLAYS = f"""
SELECT chart_year, musician, (title, writer) AS song
FROM (SELECT DISTINCT title, writer, unnest([writer, cowriter]) AS musician FROM tracks)
JOIN ({_PLAYS}) ON songtitle = title AND songwriter = writer
WHERE musician IN (SELECT party_key FROM parties WHERE kind = 'musician')
"""

TOP_SONGWRITERS = f"""
SELECT musician, count(DISTINCT song) AS num_songs FROM ({_CREDITED_PLAYS})
GROUP BY ALL ORDER BY num_songs DESC, musician LIMIT 5
"""

YEARLY_SONGWRITER_CHART = f"""
SELECT chart_year, musician, count(DISTINCT song) AS num_songs,
       (rank() OVER (PARTITION BY chart_year ORDER BY num_songs DESC))::INT AS place
FROM ({_CREDITED_PLAYS}) WHERE chart_year IS NOT NULL
GROUP BY chart_year, musician QUALIFY place <= 5
"""

FREQUENT_SONGS = f"""
SELECT songtitle, songwriter, count(*) AS plays FROM ({_PLAYS})
GROUP BY songtitle, songwriter QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

LONGEST_ALBUMS_WITH_TIES = """
SELECT pair, count(DISTINCT track_no) AS track_count, (rank() OVER (ORDER BY track_count DESC))::INT AS place
FROM tracks WHERE pair IS NOT NULL GROUP BY pair QUALIFY place <= 5
"""
