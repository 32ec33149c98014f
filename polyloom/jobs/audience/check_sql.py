"""DuckDB reference queries for the audience jobs, kept as simple as possible for the tests to compare against."""

CLIENTS_WITHOUT_PHONE = (
    "SELECT party_key AS e_mail FROM parties WHERE kind = 'client' AND phone IS NULL"
)

LOYAL_CLIENTS_STREAM = """
SELECT client AS e_mail, seen[1] AS performer, visits FROM (
    SELECT client, list_distinct(list(performer)) AS seen, count(*) AS visits FROM attendances GROUP BY ALL
) WHERE len(seen) = 1
"""

TOP_LOYAL_CLIENTS = f"SELECT * FROM ({LOYAL_CLIENTS_STREAM}) QUALIFY rank() OVER (ORDER BY visits DESC) = 1"

CLIENT_PERFORMER_SPREAD = """
SELECT client, count(DISTINCT performer) AS num_performers,
       count(DISTINCT concert_date || ' ' || performer) AS num_concerts
FROM attendances GROUP BY ALL
"""

TICKET_STREAM_DAILY = """
SELECT purchased_at::DATE AS purchase_day, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT ticket_id) FILTER (client IS NULL) AS anonymous_tickets
FROM attendances WHERE purchased_at IS NOT NULL GROUP BY ALL
"""

TICKET_STREAM_VALIDATION = """
SELECT DISTINCT ticket_id,
       CASE WHEN client IS NULL OR performer IS NULL OR concert_date IS NULL THEN 'missing_value'
            WHEN party_key IS NULL THEN 'unknown_client'
            WHEN listed IS NULL THEN 'unknown_concert'
            ELSE 'accepted' END AS outcome
FROM attendances
LEFT JOIN parties ON kind = 'client' AND party_key = client
LEFT JOIN (SELECT performer, concert_date, true AS listed FROM concerts) USING (performer, concert_date)
"""

# Exact values used to check the accuracy of the two approximate queries.
EXACT_REACH = """
SELECT performer, year(concert_date) AS concert_year, count(DISTINCT client) AS reach
FROM attendances WHERE client IS NOT NULL AND performer IS NOT NULL AND concert_date IS NOT NULL
GROUP BY performer, ROLLUP (concert_year)
"""

AUDIENCE_AGES = """
SELECT performer, list_sort(list((concert_date - birthdate)::DOUBLE / 365.2422::DOUBLE)) AS ages
FROM attendances JOIN parties ON kind = 'client' AND party_key = client
WHERE performer IS NOT NULL AND concert_date IS NOT NULL AND birthdate IS NOT NULL
GROUP BY ALL
"""
