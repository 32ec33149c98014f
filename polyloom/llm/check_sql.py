"""DuckDB reference queries for the corpus results that can be expressed exactly in SQL."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(if(len(words) = 0, [NULL], words)) AS word,
        unnest(range(greatest(len(words), 1))) AS place, len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, if(place + 50 <= n_words, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM covered GROUP BY row_no, doc_id, n_words
"""
