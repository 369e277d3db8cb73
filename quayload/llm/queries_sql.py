"""DuckDB reference queries for the reports expressible in SQL. Suitable for small tables only."""

from quayload.llm.quality import (
    NOISY_PUNCTUATION_PATTERN,
    MENU_SEPARATOR_PATTERN,
    BOILERPLATE_PHRASES,
    SENTENCE_END_PATTERN,
    SYMBOL_PATTERN,
    WORD_PATTERN,
)


def _regexp_extract_all(text_expr: str, pattern: str) -> str:
    escaped = pattern.replace("'", "''")
    return f"regexp_extract_all({text_expr}, '{escaped}')"


_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
        )) AS shingle
        FROM (SELECT doc_id, {_regexp_extract_all(_LOWERCASE_TEXT, WORD_PATTERN)} AS words FROM documents)
        WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        SELECT * FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY one, other, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
    ), reached(doc_id, target) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

DOCUMENT_QUALITY = f"""
    WITH texts AS (
        SELECT doc_id, body, {_regexp_extract_all("body", WORD_PATTERN)} AS words
        FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
    ), windows AS (
        SELECT doc_id, unnest(starts) AS start,
               unnest(list_transform(starts, lambda n: array_to_string(words[n:n + 2], ' '))) AS run
        FROM (SELECT *, range(1, len(words) - 1) AS starts FROM texts)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place) AS repeated FROM (
            SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
            FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
        ) GROUP BY doc_id
    ), judged AS (
        SELECT *, len({_regexp_extract_all("line", WORD_PATTERN)}) AS n, len({_regexp_extract_all("line", NOISY_PUNCTUATION_PATTERN)}) AS loud,
               len({_regexp_extract_all("line", MENU_SEPARATOR_PATTERN)}) AS separators,
               CASE WHEN n = 0 THEN NULL
                    WHEN separators >= 2 AND n - separators <= 4 * (separators + 1)
                    THEN 'navigation'
                    WHEN length(line) <= 200
                     AND regexp_matches(lower(line), '{"|".join(BOILERPLATE_PHRASES)}')
                    THEN 'boilerplate'
                    WHEN len({_regexp_extract_all("line", SENTENCE_END_PATTERN)}) = 0 OR (loud > 3 AND 2 * loud > n)
                    THEN 'punctuation' END AS fault
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    ), lines AS (
        SELECT doc_id, count(*) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS n_dup_lines,
               count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
               count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
               count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
               CAST(sum(if(fault IS NULL, 0, length(line))) AS BIGINT) AS removed_chars,
               sum(length(line)) AS all_chars
        FROM judged GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len({_regexp_extract_all("body", SYMBOL_PATTERN)}) AS n_symbols, n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, removed_chars,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           NOT base_failed AND 100 * removed_chars <= 30 * all_chars AS kept
    FROM texts JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
