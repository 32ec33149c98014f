"""Reference DuckDB SQL for the publishing reports, kept simple and used to compute expected results in tests."""


def _build_table_ctes(null_value: str) -> str:
    def field_sql(position: int) -> str:
        return f"nullif(string_split(content, ',')[{position}], '{null_value}')"

    return f"""
    WITH ebooks AS (
        SELECT {field_sql(1)} AS isbn, {field_sql(2)} AS title, {field_sql(3)} AS author,
               if(regexp_full_match({field_sql(4)}, '[+-]?[0-9]+'), try_cast({field_sql(4)} AS INT), NULL) AS year
        FROM landing_lines WHERE file_name = 'ebooks.csv'
    ),
    epublishing AS (
        SELECT {field_sql(1)} AS isbn, {field_sql(2)} AS editorial
        FROM landing_lines WHERE file_name = 'epublishing.csv'
    )
    """


def _build_report_lines_sql(null_value: str, report_queries: list[str]) -> str:
    line_expr = f"concat_ws(',', UNPACK(coalesce(COLUMNS(*)::VARCHAR, '{null_value}')))"
    return _build_table_ctes(null_value) + " UNION ALL ".join(
        f"SELECT 'query{number}' AS folder, {line_expr} AS line FROM ({query})"
        for number, query in enumerate(report_queries, start=1)
    )


_TABLE_NULL = "\\N"
_BOOKS_BY_YEAR = "SELECT title, author FROM ebooks WHERE year = 2000"
_YEAR_COUNT = "SELECT count(*) AS book_count FROM ebooks WHERE year = 1980"
_PUBLISHER_COUNTS = (
    "SELECT editorial, count(*) AS book_count FROM epublishing GROUP BY ALL"
)
_BOOKS_BY_PUBLISHER = """
SELECT title, author, year FROM ebooks JOIN epublishing USING (isbn) WHERE editorial = 'Quillomere'
"""
_DATAFLOW_YEAR_COUNT = (
    "SELECT count(isbn) FROM ebooks WHERE year = 1980 HAVING count(*) > 0"
)
_DATAFLOW_PUBLISHER_COUNTS = (
    "SELECT editorial, count(isbn) AS book_count FROM epublishing GROUP BY ALL"
)

BOOKS_OF_YEAR = _build_table_ctes(_TABLE_NULL) + _BOOKS_BY_YEAR
BOOK_COUNT_OF_YEAR = _build_table_ctes(_TABLE_NULL) + _YEAR_COUNT
BOOKS_PER_PUBLISHER = _build_table_ctes(_TABLE_NULL) + _PUBLISHER_COUNTS
BOOKS_OF_PUBLISHER = _build_table_ctes(_TABLE_NULL) + _BOOKS_BY_PUBLISHER

BOOK_REPORTS_RUN = _build_report_lines_sql(
    _TABLE_NULL, [_BOOKS_BY_YEAR, _YEAR_COUNT, _PUBLISHER_COUNTS, _BOOKS_BY_PUBLISHER]
)

BOOK_REPORTS_DATAFLOW = _build_report_lines_sql(
    "",
    [
        _BOOKS_BY_YEAR,
        _DATAFLOW_YEAR_COUNT,
        _DATAFLOW_PUBLISHER_COUNTS,
        _BOOKS_BY_PUBLISHER,
    ],
)

BOOK_TABLES_LOAD = f"""
{_build_table_ctes(_TABLE_NULL)}
SELECT 'ebooks' AS table_name, * FROM ebooks
UNION ALL BY NAME SELECT 'epublishing' AS table_name, * FROM epublishing
"""

BOOK_DIALECT_AGREEMENT = f"""
SELECT coalesce(t.editorial, d.editorial) AS editorial, t.book_count AS table_count,
       d.book_count AS dataflow_count, coalesce(t.book_count = d.book_count, false) AS agree
FROM ({BOOKS_PER_PUBLISHER}) t
FULL JOIN ({_build_table_ctes("") + _DATAFLOW_PUBLISHER_COUNTS}) d ON t.editorial IS NOT DISTINCT FROM d.editorial
"""
