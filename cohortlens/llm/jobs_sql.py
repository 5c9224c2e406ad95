"""DuckDB queries for the corpus jobs expressible in SQL. Matching uses no hashes or indexes."""

_WHITESPACE_PATTERN = r"'[\x20\x09-\x0D]'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

_TEXTS_CTE = f"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
    FROM documents
)"""

_LINES_CTE = f"""
lines AS (
    SELECT *, regexp_replace(line, {_WHITESPACE_PATTERN}, '', 'g') AS bare
    FROM (
        SELECT doc_id, source, version, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT *, dense_rank() OVER (ORDER BY text) AS version,
                     string_split(text, chr(10)) AS parts FROM texts)
    )
)"""


def _build_windows_cte(width: int) -> str:
    """Build a CTE of each word, its position and the n-gram starting there (null if incomplete)."""
    return f"""
windows AS (
    SELECT doc_id, place, word,
           CASE WHEN count(*) OVER ahead = {width} THEN string_agg(word, ' ') OVER ahead END AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
)"""


def _build_coverage_cte(width: int, condition: str) -> str:
    """Build a CTE that flags each word covered by an n-gram satisfying ``condition``."""
    return f"""
covered AS (
    SELECT doc_id, place, word,
           max(meets) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS hit
    FROM (SELECT *, run IS NOT NULL AND {condition} AS meets FROM windows)
)"""


def _build_line_flags_cte(
    page_col: str, max_count: int, max_ratio: float, short_chars: int | None = None
) -> str:
    is_long = "false" if short_chars is None else f"line_chars > {short_chars}"
    return f"""
judged AS (
    SELECT *, bare != '' AND pages > {max_count}
              AND ({is_long} OR pages / host_pages > {max_ratio}::DOUBLE) AS goes
    FROM (
        SELECT *, count(DISTINCT {page_col}) OVER (PARTITION BY source, lower(bare)) AS pages,
               min(length(bare)) OVER (PARTITION BY source, lower(bare)) AS line_chars,
               count(DISTINCT {page_col}) OVER (PARTITION BY source) AS host_pages
        FROM lines
    )
)"""


EXACT_DUPLICATES_SQL = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
           first(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id
    FROM (SELECT *, regexp_replace(text, {_WHITESPACE_PATTERN}, '', 'g') AS content FROM texts)
)
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_TEXTS_CTE}, {_build_windows_cte(13)}, {_build_coverage_cte(13, "doc_id > min(doc_id) OVER (PARTITION BY run)")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (hit) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT hit), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE}, {_build_windows_cte(2)},
shingles AS (
    SELECT DISTINCT doc_id,
           translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, run FROM windows WHERE run IS NOT NULL
        UNION ALL SELECT doc_id, words[1] FROM texts WHERE len(words) = 1
    )
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
"""

BOILERPLATE_SQL = f"""
WITH {_TEXTS_CTE}, {_LINES_CTE}, {_build_line_flags_cte("doc_id", 2, 0.02)}
SELECT doc_id, count(*) AS n_lines,
       coalesce(list(place::INT ORDER BY place) FILTER (goes), []) AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
FROM judged
GROUP BY doc_id
"""

QUALITY_ASSESSMENT_SQL = f"""
WITH {_TEXTS_CTE}, {_LINES_CTE}, {_build_line_flags_cte("version", 5, 0.01, 7)},
{_build_windows_cte(5)}, {_build_coverage_cte(5, "count(*) OVER (PARTITION BY doc_id, run) > 1")},
by_line AS (
    SELECT doc_id, sum(length(bare))::BIGINT AS word_chars,
           count(*) FILTER (bare != '') - count(DISTINCT line) FILTER (bare != '') AS n_dup_lines,
           count(*) FILTER (goes) AS n_removed_lines,
           coalesce(sum(length(bare)) FILTER (NOT goes), 0) AS remaining
    FROM judged GROUP BY doc_id
),
by_word AS (
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (hit) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, n_repeat_words, base_failed, NOT (base_failed OR depleted) AS kept,
       n_removed_lines, depleted
FROM (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_lines > 0 AND (remaining < 30 OR 100 * remaining < 20 * word_chars) AS depleted
    FROM texts JOIN by_line USING (doc_id) JOIN by_word USING (doc_id)
)
"""
