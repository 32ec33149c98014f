"""Straightforward DuckDB SQL reference implementations of the graph jobs, used for expected results in tests."""

from polyloom.jobs.check_sql import percent_sql
from polyloom.jobs.graph.store import PREFIXES


def iri(name: str) -> str:
    """Expand a prefixed name to its full IRI as a SQL string literal."""
    prefix, _, local_name = name.partition(":")
    return f"'{PREFIXES[prefix]}{local_name}'"


def edges(
    predicate: str, subject_col: str, object_col: str, condition: str = "true"
) -> str:
    """Build a subquery of a predicate's distinct subject-object pairs, aliased to the given column names."""
    return f"""(
        SELECT DISTINCT s AS {subject_col}, o AS {object_col} FROM triples WHERE p = {iri(predicate)} AND {condition}
    )"""


def links(predicate: str, subject_col: str, object_col: str) -> str:
    """Like :func:`edges`, but restricted to IRI objects."""
    return edges(predicate, subject_col, object_col, "o_kind = 'iri'")


def english_literals(predicate: str, subject_col: str, object_col: str) -> str:
    """Like :func:`edges`, but restricted to English literals."""
    return edges(
        predicate, subject_col, object_col, "o_kind = 'literal' AND o_lang = 'en'"
    )


def _resource_edges(predicate: str, subject_col: str, object_col: str) -> str:
    """Like :func:`edges`, but with non-IRI objects set to null so that they never match as join keys."""
    return f"""(
        SELECT s AS {subject_col}, if(o_kind = 'iri', o, NULL) AS {object_col} FROM triples WHERE p = {iri(predicate)}
    )"""


def profiles(category: str) -> str:
    """Build the query for the profiles of a category's members."""
    return f"""
    SELECT DISTINCT person, person_label, birth_date, birth_place_label, country_label, abstract
    FROM {links("voc:subject", "person", "category")}
    LEFT JOIN {english_literals("voc:label", "person", "person_label")} USING (person)
    LEFT JOIN {english_literals("ont:abstract", "person", "abstract")} USING (person)
    LEFT JOIN {edges("ont:birthDate", "person", "birth_date")} USING (person)
    LEFT JOIN {_resource_edges("ont:birthPlace", "person", "place")} USING (person)
    LEFT JOIN {english_literals("voc:label", "place", "birth_place_label")} USING (place)
    LEFT JOIN {_resource_edges("ont:country", "place", "country")} USING (place)
    LEFT JOIN {english_literals("voc:label", "country", "country_label")} USING (country)
    WHERE category = {iri(category)}
    """


CATEGORY_PROFILES = profiles("cat:Laureates_in_Physics")

TRIPLE_STORE_LOAD = """
SELECT p, count(*) AS triple_count, count(DISTINCT s) AS subject_count,
       count(DISTINCT (o, o_kind, o_lang, o_datatype)) AS object_count
FROM (SELECT DISTINCT * FROM triples) GROUP BY p
"""

PROFILE_COVERAGE = f"""
WITH labelled AS (SELECT thing FROM {english_literals("voc:label", "thing", "text")}),
placed AS (
    SELECT thing FROM {links("ont:birthPlace", "thing", "place")}
    JOIN {links("ont:country", "place", "country")} USING (place)
    WHERE place IN (FROM labelled) AND country IN (FROM labelled)
),
facts AS (
    SELECT category, member IN (FROM labelled) AS named, member IN (FROM placed) AS located,
           member IN (SELECT thing FROM {english_literals("ont:abstract", "thing", "text")}) AS described,
           member IN (SELECT thing FROM {edges("ont:birthDate", "thing", "text")}) AS dated
    FROM {links("voc:subject", "member", "category")}
)
SELECT category, count(*) AS members, count(*) FILTER (named) AS with_label,
       count(*) FILTER (described) AS with_abstract, count(*) FILTER (dated) AS with_birth_date,
       count(*) FILTER (located) AS with_place,
       count(*) FILTER (named AND described AND dated AND located) AS complete,
       {percent_sql("members - complete", "members")} AS pct_lost
FROM facts GROUP BY category
"""

ABSTRACT_CSV_EXCHANGE = f"""
SELECT DISTINCT s AS resource, o_lang AS language, o AS abstract
FROM triples WHERE p = {iri("ont:abstract")} AND o_kind = 'literal'
"""

RESOURCE_AUTHORS_LANGUAGES = f"""
SELECT author, language FROM {edges("ont:author", "resource", "author")}
JOIN {edges("prop:language", "resource", "language")} USING (resource)
WHERE resource = {iri("res:Zelvamail")}
"""

RESOURCE_BY_HOMEPAGE = f"""
SELECT resource, language FROM {edges("prop:language", "resource", "language")}
JOIN {links("voc:homepage", "resource", "homepage")} USING (resource)
JOIN {links("ont:type", "resource", "kind")} USING (resource)
WHERE homepage = 'https://zelvamail.example/' AND kind = {iri("res:Webmail")}
"""

PRODUCTS_OF_AUTHOR = f"""
SELECT product FROM {links("ont:author", "product", "author")} WHERE author = {iri("res:Orvanta_Labs")}
"""

CREATORS_ALL_PAGES = f"""
SELECT n // 6 * 6 AS page_offset, (n - page_offset + 1)::INT AS position, creator, birth_date, birth_place
FROM (
    SELECT *, row_number() OVER (ORDER BY creator, birth_date, birth_place) - 1 AS n
    FROM {edges("ont:birthDate", "creator", "birth_date")}
    JOIN {edges("ont:birthPlace", "creator", "birth_place")} USING (creator)
    SEMI JOIN {links("ont:creator", "product", "creator")} USING (creator)
)
"""

CREATORS_PAGE = f"SELECT * FROM ({CREATORS_ALL_PAGES}) WHERE page_offset IN (0, 6)"

ASK_FACT_HOLDS = f"""
SELECT asked_type, asked_type IN (
    SELECT kind FROM {links("ont:type", "resource", "kind")} WHERE resource = {iri("res:Velmorra")}
) AS holds
FROM (SELECT unnest([{iri("res:Member_states")}, {iri("res:City")}]) AS asked_type)
"""

_POPULATIONS = f"""(
    SELECT s AS place, o AS population, try_cast(o AS DOUBLE) AS people FROM triples
    WHERE p = {iri("ont:populationTotal")} AND o_kind = 'literal'
      AND o_datatype IN ('xsd:integer', 'xsd:nonNegativeInteger', 'xsd:decimal', 'xsd:double')
      AND regexp_full_match(o, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
)"""

ASK_SMALLER_POPULATION = f"""
SELECT count(*) > 0 AS holds FROM {_POPULATIONS} one JOIN {_POPULATIONS} two ON one.people < two.people
WHERE one.place = {iri("res:Tarsuno")} AND two.place = {iri("res:New_Okkel")}
"""

PLACES_LARGER_THAN_COUNTRY = f"""
SELECT town.place, country, max(town.people) AS place_population, min(land.people) AS country_population
FROM {links("ont:country", "place", "country")}
JOIN {_POPULATIONS} town USING (place) JOIN {_POPULATIONS} land ON land.place = country
GROUP BY ALL HAVING bool_or(town.people > land.people)
"""

GRAPH_PATTERN_MATCH = f"""
SELECT DISTINCT place, population, place_name, country, country_name, person, name
FROM {_POPULATIONS}
JOIN {links("ont:birthPlace", "person", "place")} USING (place)
JOIN {english_literals("voc:label", "person", "name")} USING (person)
LEFT JOIN {english_literals("voc:label", "place", "place_name")} USING (place)
LEFT JOIN (SELECT s AS place, o AS country, o_kind FROM triples WHERE p = {iri("ont:country")}) USING (place)
LEFT JOIN {english_literals("voc:label", "land", "country_name")} ON land = country AND o_kind = 'iri'
WHERE people >= 100000
"""


def _build_distances_cte(predicate: str, origin: str) -> str:
    """Build the ``distances (node, hops)`` CTE using breadth-first search with a list of visited nodes."""
    return f"""
    WITH RECURSIVE steps AS {links(predicate, "src", "dst")},
    levels AS (
        SELECT 0 AS hops, [{iri(origin)}] AS nodes, [{iri(origin)}] AS seen
        UNION ALL
        SELECT hops + 1, found, seen || found FROM (
            SELECT hops, seen, list(DISTINCT src) AS found
            FROM levels JOIN steps ON list_contains(nodes, dst) AND NOT list_contains(seen, src)
            GROUP BY ALL
        )
    ),
    distances AS (SELECT unnest(nodes) AS node, hops FROM levels)
    """


CATEGORY_TREE_MEMBERS = f"""
{_build_distances_cte("voc:broader", "cat:Laureates_in_Physics")}
SELECT member, node AS category, hops AS depth
FROM {links("voc:subject", "member", "node")} JOIN distances USING (node)
QUALIFY row_number() OVER (PARTITION BY member ORDER BY hops, node) = 1
"""

INFLUENCE_LINEAGE = f"""
{_build_distances_cte("claim:P737", "ent:Q11")}
SELECT src AS entity, own.hops, min(dst) AS via
FROM steps JOIN distances own ON own.node = src JOIN distances closer ON closer.node = dst
WHERE closer.hops = own.hops - 1 GROUP BY ALL
"""

SAME_AS_CLUSTERS = f"""
WITH RECURSIVE stated AS {links("voc:sameAs", "here", "there")},
mutual AS (FROM stated UNION SELECT there, here FROM stated),
reach AS (
    SELECT here AS resource, here AS other FROM mutual
    UNION SELECT resource, there FROM reach JOIN mutual ON here = other
)
SELECT resource, min(other) AS canonical, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

INFLUENCE_RANK = f"""
WITH RECURSIVE steps AS {links("claim:P737", "src", "dst")},
nodes AS (
    SELECT entity, sum(leaves) AS outgoing, sum(1 - leaves)::BIGINT AS followers, count(*) OVER () AS n
    FROM (SELECT src AS entity, 1 AS leaves FROM steps UNION ALL SELECT dst, 0 FROM steps) GROUP BY entity
),
scores AS (
    SELECT 0 AS iteration, entity, outgoing, followers, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, entity, outgoing, followers, n,
           0.15 / n + 0.85 * coalesce(received, 0) + 0.85 / n * sum(if(outgoing = 0, score, 0)) OVER ()
    FROM scores LEFT JOIN (
        SELECT dst, sum(score / outgoing) AS received FROM scores JOIN steps ON src = entity GROUP BY dst
    ) ON dst = entity
    WHERE iteration < 20
)
SELECT entity, score, followers FROM scores WHERE iteration = 20
"""

_ANSWER_QUERIES = {
    "category_profiles": (CATEGORY_PROFILES, 6),
    "resource_authors_languages": (RESOURCE_AUTHORS_LANGUAGES, 2),
    "resource_by_homepage": (RESOURCE_BY_HOMEPAGE, 2),
    "products_of_author": (PRODUCTS_OF_AUTHOR, 1),
    "creators_page": (CREATORS_PAGE, 5),
    "ask_fact_holds": (ASK_FACT_HOLDS, 2),
    "ask_smaller_population": (ASK_SMALLER_POPULATION, 1),
}
_ALL_ANSWERS = " UNION ALL ".join(
    f"SELECT '{name}', COLUMNS(*)::VARCHAR {', NULL' * (6 - num_columns)} FROM ({sql})"
    for name, (sql, num_columns) in _ANSWER_QUERIES.items()
)

GRAPH_QUESTIONS_RUN = f"""
SELECT * FROM ({_ALL_ANSWERS}) answers(question, value_1, value_2, value_3, value_4, value_5, value_6)
"""
