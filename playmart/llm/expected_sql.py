"""Reference DuckDB SQL over a ``documents`` table, for the corpus queries that can be fully expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) - 1 AS number
    FROM documents WHERE text <> ''
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
           [line, lead(line, 1) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number FROM later
), ranges AS (
    SELECT doc_id, min(number)::INTEGER AS first, (max(number) + 1)::INTEGER AS beyond
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
), removed AS (
    SELECT doc_id, sum(beyond - first) AS n_removed, list({'start': first, 'end': beyond} ORDER BY first) AS removed
    FROM ranges GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS kept_text, count(*) AS n_kept
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, coalesce(kept_text, '') AS text, (coalesce(n_kept, 0) + coalesce(n_removed, 0))::BIGINT AS n_lines,
       coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(removed.removed, []) AS removed
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)
"""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, CASE WHEN position + 34 <= n_words THEN string_agg(word, ' ') OVER onward END AS content
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, position, count(content) OVER (PARTITION BY content) > 1 AS repeated FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM (
        SELECT * FROM judged
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
