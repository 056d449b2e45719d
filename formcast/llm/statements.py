"""Reference DuckDB SQL for passage-level and byte-level deduplication.

The queries read a `documents` view with unique ids. They enumerate every window, so they are only
suitable for small tables.
"""

_DEDUP_SQL_TEMPLATE = """
WITH split AS (
    SELECT doc_id, {units} AS units FROM documents WHERE doc_id IS NOT NULL
), numbered AS (
    SELECT doc_id, unnest(units) AS unit, generate_subscripts(units, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(unit, '{gap}') OVER ahead END AS content
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, unit,
        content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), totals AS (
    SELECT doc_id, count(place) AS size, count(*) FILTER (removed) AS n_removed,
        coalesce(string_agg(unit, '{gap}' ORDER BY place) FILTER (NOT removed), '') AS kept
    FROM split LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
)
{result}
"""

PASSAGE_DEDUP_SQL = _DEDUP_SQL_TEMPLATE.format(
    units=r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')",
    gap=" ",
    result="SELECT doc_id, size AS n_words, n_removed, sha256(kept) AS kept_sha256 FROM totals",
)

BYTE_DEDUP_SQL = _DEDUP_SQL_TEMPLATE.format(
    units="regexp_extract_all(hex(encode(text)), '..')",
    gap="",
    result="""
SELECT doc_id, size AS n_bytes, n_removed, count(span) AS n_spans, sha256(unhex(kept)) AS kept_sha256
FROM totals LEFT JOIN (
    SELECT DISTINCT doc_id, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span
    FROM covered WHERE removed
) USING (doc_id)
GROUP BY ALL
""",
)
