"""The order results stated in DuckDB SQL, as directly as possible, for the tests to compare with."""

from polyloom.jobs.check_sql import percent_sql

# DuckDB needs field names in quotes, so each line is cut into tokens and bare names are quoted.
_LINES = r"""
SELECT line_id, content, CASE WHEN json_valid(quoted) THEN quoted::JSON END AS doc,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_document
FROM (
    SELECT *, array_to_string([
        regexp_replace(token, '^(\w+)\s*:$', '"\1":')
        FOR token IN regexp_extract_all(content, '"(?:[^"\\]|\\.)*"|\w+\s*:|.')
    ], '') AS quoted
    FROM landing_lines WHERE file_name = 'orders.json'
)
"""

_COLLECTION = f"""
SELECT line_id, doc ->> '$._id' AS order_id, doc ->> '$.Customer' AS customer,
       doc ->> '$.Address.City' AS city, doc ->> '$.Address.Country' AS country,
       if(json_type(doc, '$.Items') = 'ARRAY', json_array_length(doc, '$.Items'), NULL)::INT AS item_count,
       content AS document
FROM ({_LINES}) WHERE is_document
QUALIFY order_id IS NULL OR line_id = min(line_id) OVER (PARTITION BY order_id)
"""

_RANGE_NO = "CASE WHEN country >= 'T' THEN 3 WHEN country >= 'N' THEN 2 WHEN country >= 'G' THEN 1 ELSE 0 END"

ORDER_IMPORT = f"SELECT * EXCLUDE (document) FROM ({_COLLECTION})"

ORDERS_OF_COUNTRY = (
    f"SELECT line_id, order_id, document FROM ({_COLLECTION}) WHERE country = 'Spain'"
)

ORDER_RANGE_LOOKUP = f"""
SELECT line_id, order_id, document, {_RANGE_NO} AS range_no FROM ({_COLLECTION}) WHERE country = 'Spain'
"""

ORDERS_PER_COUNTRY = f"SELECT country, count(*) AS n FROM ({_COLLECTION}) GROUP BY ALL"

ORDERS_PER_FIELD = (
    f"SELECT city AS value, count(*) AS n FROM ({_COLLECTION}) GROUP BY ALL"
)

ORDER_STREAM_COUNTS = ORDERS_PER_COUNTRY

ORDER_COUNT = f"""
SELECT imported AS document_count, documents - imported AS duplicate_lines, blanks AS blank_lines,
       lines - documents - blanks AS corrupt_lines
FROM (
    SELECT (SELECT count(*) FROM ({_COLLECTION})) AS imported, count(*) FILTER (is_document) AS documents,
           count(*) FILTER (regexp_full_match(content, '[[:space:]]*')) AS blanks, count(*) AS lines
    FROM ({_LINES})
)
"""

ORDER_RANGE_LAYOUT = f"""
SELECT range_no, count(line_id) AS document_count,
       {percent_sql("count(line_id)", "sum(count(line_id)) OVER ()")} AS pct,
       min(country) AS min_country, max(country) AS max_country
FROM (SELECT unnest([0, 1, 2, 3]) AS range_no) LEFT JOIN ({_COLLECTION}) ON range_no = {_RANGE_NO}
GROUP BY range_no
"""

ORDER_SPLIT_POINTS = f"""
SELECT split_no, countries[ceil(split_no * len(countries) / 8)::BIGINT] AS split_key
FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS split_no, list_sort(list(country)) AS countries
    FROM ({_COLLECTION}) WHERE country IS NOT NULL HAVING count(*) > 0
)
"""

ORDER_COLLECTION_RUN = f"""
SELECT 'find' AS question, country, line_id, document, NULL::BIGINT AS n FROM ({_COLLECTION}) WHERE country = 'Spain'
UNION ALL SELECT 'per_country', country, NULL, NULL, n FROM ({ORDERS_PER_COUNTRY})
UNION ALL SELECT 'count', NULL, NULL, NULL, count(*) FROM ({_COLLECTION})
"""


def _as_list_sql(value: str) -> str:
    """A JSON value as a list: an array's elements, or else the value alone."""
    return f"if(json_type({value}) = 'ARRAY', json_extract({value}, '$[*]'), [{value}])"


ORDER_ARRAY_PATH_COUNTS = f"""
WITH documents AS (SELECT line_id, doc -> '$.Items' AS items FROM ({_LINES}) SEMI JOIN ({_COLLECTION}) USING (line_id)),
blends AS (SELECT line_id, unnest({_as_list_sql("items")}) -> '$.Blend' AS blend FROM documents),
reached AS (SELECT line_id, unnest({_as_list_sql("blend")}) ->> '$' AS path_value FROM blends)
SELECT path_value, count(DISTINCT line_id) AS document_count, count(path_value) AS occurrences
FROM documents LEFT JOIN (FROM reached WHERE path_value IS NOT NULL) USING (line_id) GROUP BY path_value
"""
