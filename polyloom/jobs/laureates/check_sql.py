"""The laureate results stated in DuckDB SQL, as directly as possible, for the tests to compare with."""

from polyloom.jobs.check_sql import percent_sql
from polyloom.jobs.graph.check_sql import (
    CATEGORY_PROFILES,
    edges,
    english_literals,
    iri,
    links,
    profiles,
)


def _name_key_sql(name: str) -> str:
    # Unicode lower-cases İ to i and a combining dot, which DuckDB does not do by itself.
    lowered = f"lower(replace({name}, 'İ', 'i' || chr(775)))"
    tokens = rf"regexp_extract_all(regexp_replace({lowered}, '\([^)]*\)', ' ', 'g'), '[a-zÀ-ÿ]+')"
    plain = "strip_accents(token)"
    for letter, spelling in {
        "ß": "ss",
        "æ": "ae",
        "þ": "th",
        "ø": "o",
        "ð": "d",
    }.items():
        plain = f"replace({plain}, '{letter}', '{spelling}')"
    ends = f"[{plain} FOR token IN [{tokens}[1], {tokens}[-1]]]"
    return f"coalesce(array_to_string(list_sort(list_distinct({ends})), ' '), '')"


_RECORDS = """
SELECT record ->> '$.id' AS laureate_id, page_id, record, record -> '$.prizes[*]' AS prizes
FROM (
    SELECT page_id, unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM (
        SELECT page_id, (CASE WHEN json_valid(body) THEN body END) -> '$.laureates[*]' AS records
        FROM laureate_pages
    )
)
WHERE laureate_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY laureate_id ORDER BY page_id DESC, position DESC) = 1
"""

LAUREATE_IMPORT = f"""
SELECT laureate_id, page_id, record ->> '$.givenName.en' AS given_name,
       record ->> '$.familyName.en' AS family_name, record ->> '$.gender' AS gender,
       record ->> '$.birth.date' AS birth_date, record ->> '$.birth.place.city.en' AS birth_city,
       record ->> '$.birth.place.country.en' AS birth_country, record ->> '$.death.date' AS death_date,
       len(prizes)::INT AS prize_count
FROM ({_RECORDS})
"""

LAUREATE_PRIZE_AFFILIATIONS = f"""
WITH records AS ({_RECORDS}),
prizes AS (
    SELECT laureate_id, generate_subscripts(prizes, 1)::INT AS prize_no, unnest(prizes) AS prize FROM records
),
affiliations AS (
    SELECT laureate_id, prize_no, generate_subscripts(listed, 1)::INT AS affiliation_no,
           unnest(listed) ->> '$.name.en' AS affiliation
    FROM (SELECT *, prize -> '$.affiliations[*]' AS listed FROM prizes)
)
SELECT laureate_id, prize_no, affiliation_no,
       try_cast(regexp_extract(prize ->> '$.awardYear', '^[0-9]{{4}}$') AS INT) AS award_year,
       prize ->> '$.category.en' AS category, prize ->> '$.motivation.en' AS motivation, affiliation
FROM records LEFT JOIN prizes USING (laureate_id) LEFT JOIN affiliations USING (laureate_id, prize_no)
"""


def _category_laureates_sql(category: str) -> str:
    return f"""
    SELECT laureate_id, record ->> '$.givenName.en' AS given_name,
           record ->> '$.familyName.en' AS family_name,
           len([1 FOR prize IN prizes IF (prize ->> '$.category.en') = '{category}'])::INT AS category_prizes
    FROM ({_RECORDS}) WHERE category_prizes > 0
    """


def _keyed_laureates_sql(category: str) -> str:
    name = "regexp_replace(concat(given_name, ' ', family_name), '^[[:space:]]+|[[:space:]]+$', '', 'g')"
    return f"""
    SELECT *, {_name_key_sql("full_name")} AS join_key
    FROM (SELECT *, {name} AS full_name FROM ({_category_laureates_sql(category)}))
    """


def _matches(category: str) -> str:
    """Every laureate with every matching profile, or with nulls, numbered in ``match_no``."""
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY laureate_id
        ORDER BY person_label, person, birth_date, birth_place_label, country_label, abstract
    ) AS match_no
    FROM ({_keyed_laureates_sql(category)})
    LEFT JOIN (
        SELECT *, nullif({_name_key_sql("person_label")}, '') AS profile_key
        FROM ({profiles(f"cat:Laureates_in_{category}")})
    ) ON profile_key = join_key
    """


LAUREATES_OF_CATEGORY = _category_laureates_sql("Physics")

NAME_JOIN_KEYS = f"""
SELECT 'api' AS source, laureate_id AS record_id, full_name AS name, join_key
FROM ({_keyed_laureates_sql("Physics")})
UNION
SELECT 'graph', person, person_label, {_name_key_sql("person_label")}
FROM ({CATEGORY_PROFILES}) WHERE person_label IS NOT NULL
"""

LINKAGE_MATCH_RATES = f"""
WITH names AS ({NAME_JOIN_KEYS}), people AS (FROM names WHERE source = 'graph')
SELECT count(*) AS laureates, count(*) FILTER (by_name > 0) AS raw_matches,
       count(*) FILTER (by_key > 0) AS key_matches, count(*) FILTER (by_key > 1) AS ambiguous_matches,
       {percent_sql("raw_matches", "laureates")} AS raw_pct,
       {percent_sql("key_matches", "laureates")} AS key_pct
FROM (
    SELECT (SELECT count(*) FROM people WHERE name = nullif(api.name, '')) AS by_name,
           (SELECT count(DISTINCT record_id) FROM people WHERE join_key = nullif(api.join_key, '')) AS by_key
    FROM names api WHERE source = 'api'
)
"""

# DuckDB counts edits in bytes, so the only two non-ASCII characters a key can hold get ASCII stand-ins.
FUZZY_NAME_MATCHES = f"""
WITH names AS (
    SELECT *, translate(join_key, '×÷', '*/') AS bytes FROM ({NAME_JOIN_KEYS}) WHERE join_key <> ''
),
people AS (FROM names WHERE source = 'graph'),
unmatched AS (FROM names ANTI JOIN people USING (join_key) WHERE source = 'api')
SELECT a.record_id AS laureate_id, a.join_key, b.join_key AS matched_key, b.record_id AS person,
       levenshtein(a.bytes, b.bytes)::INT AS distance
FROM unmatched a LEFT JOIN people b ON levenshtein(a.bytes, b.bytes) <= 2
QUALIFY row_number() OVER (PARTITION BY laureate_id ORDER BY distance, matched_key, person) = 1
"""

NAME_KEY_CLUSTERS = f"""
SELECT join_key, count(DISTINCT person) AS person_count, count(DISTINCT name) AS spelling_count,
       first(name ORDER BY holders DESC, name) AS common_spelling
FROM (
    SELECT *, {_name_key_sql("name")} AS join_key, count(*) OVER (PARTITION BY name) AS holders
    FROM {english_literals("voc:label", "person", "name")}
    SEMI JOIN {edges("voc:subject", "person", "category")} USING (person)
)
WHERE join_key <> '' GROUP BY join_key HAVING person_count > 1
"""

_MATCHES_CTE = f"WITH matches AS MATERIALIZED ({_matches('Physics')})"

_FIRST_MATCHES = """
SELECT laureate_id, full_name, join_key, birth_date, birth_place_label, country_label, person, abstract
FROM matches WHERE match_no = 1
"""

_BIRTHPLACES = """
SELECT laureate_id, sum(n)::BIGINT AS match_count,
       if(match_count > 0, coalesce(string_agg(birth_place_label, '; ' ORDER BY first_no), ''), NULL)
           AS all_birth_places
FROM (
    SELECT laureate_id, birth_place_label, count(person) AS n, min(match_no) AS first_no
    FROM matches GROUP BY ALL
) GROUP BY laureate_id
"""

LAUREATE_FIRST_MATCH = _MATCHES_CTE + _FIRST_MATCHES

LAUREATE_ALL_BIRTHPLACES = _MATCHES_CTE + _BIRTHPLACES

CLEANING_HISTORY_REPLAY = f"""
SELECT laureate_id, given_name, full_name, join_key, birth_date, family_name
FROM ({_matches("Chemistry")}) WHERE match_no = 1
"""

_HUMANS = f"SELECT entity FROM {links('claim:P31', 'entity', 'kind')} WHERE kind = {iri('ent:Q5')}"

_RECONCILED = f"""
WITH named AS (
    SELECT DISTINCT entity, nullif({_name_key_sql("name")}, '') AS join_key
    FROM ({_HUMANS}) JOIN {english_literals("voc:label", "entity", "name")} USING (entity)
),
candidates AS (
    SELECT laureate_id, entity,
           coalesce(regexp_matches(birth_date, '^[0-9]{{4}}') AND born[:4] = birth_date[:4], false) AS agrees
    FROM ({_FIRST_MATCHES}) LEFT JOIN named USING (join_key)
    LEFT JOIN {edges("claim:P569", "entity", "born")} USING (entity)
    QUALIFY agrees = bool_or(agrees) OVER (PARTITION BY laureate_id)
)
SELECT laureate_id, ['unmatched', 'matched', 'ambiguous'][least(n, 2) + 1] AS status,
       if(n = 1, one, NULL) AS entity, n AS candidate_count
FROM (SELECT laureate_id, count(DISTINCT entity) AS n, min(entity) AS one FROM candidates GROUP BY ALL)
"""

LAUREATE_RECONCILE = f"{_MATCHES_CTE} SELECT * FROM ({_RECONCILED})"

_PROPERTY_LISTS = ", ".join(
    f"string_agg(DISTINCT shown, '; ' ORDER BY shown) FILTER (p = {iri(predicate)}) AS {column}"
    for column, predicate in [
        ("educated_at", "claim:P69"),
        ("employer", "claim:P108"),
        ("academic_degree", "claim:P512"),
        ("award_received", "claim:P166"),
        ("field_of_work", "claim:P101"),
        ("influenced_by", "claim:P737"),
    ]
)

ENTITY_ENRICHMENT = f"""
SELECT entity, {_PROPERTY_LISTS}
FROM ({_HUMANS}) LEFT JOIN (
    SELECT s, p, coalesce(min(name), o) AS shown
    FROM triples LEFT JOIN {english_literals("voc:label", "thing", "name")} ON thing = o AND o_kind = 'iri'
    GROUP BY s, p, o, o_kind
) ON s = entity
GROUP BY entity
"""

LAUREATE_DATASET_BUILD = f"""
{_MATCHES_CTE}
SELECT * EXCLUDE (match_count, candidate_count)
FROM ({_FIRST_MATCHES})
JOIN ({_BIRTHPLACES}) USING (laureate_id)
JOIN ({_RECONCILED}) USING (laureate_id)
LEFT JOIN ({ENTITY_ENRICHMENT}) USING (entity)
"""

# The true links by which the learned matcher is judged.
KNOWN_LINKS = f"""
SELECT person, entity FROM {links("voc:sameAs", "person", "entity")}
SEMI JOIN ({_HUMANS}) USING (entity) SEMI JOIN {edges("voc:subject", "person", "category")} USING (person)
"""

EXPRESSION_HISTORY_REPLAY = f"""
SELECT laureate_id, given_name,
       regexp_replace(concat(given_name, ' ', family_name), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS full_name,
       family_name, birth_date, try_cast(regexp_extract(birth_date, '^[0-9]{{4}}') AS INT) AS birth_year, death_date,
       try_cast(regexp_extract(death_date, '^[0-9]{{4}}') AS INT) - birth_year AS year_span
FROM ({LAUREATE_IMPORT})
"""
