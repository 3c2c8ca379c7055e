"""DuckDB SQL reference implementations of :mod:`assaymill.llm.queries`, not designed to scale."""

_WHITESPACE_TOKENS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_TOKENS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_windows_sql(size: int) -> str:
    """Build SQL for each ``word`` in ``docs``, its ``start`` and its window of up to ``size``."""
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    ) AS following
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)"""


ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_TOKENS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_TOKENS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i : i + 9] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, start, following[: size] AS phrase
    FROM ({_word_windows_sql(10)}) JOIN (SELECT DISTINCT size FROM windows) ON size <= len(following)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT *, unnest(range(start, start + size)) AS place
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_WINDOWS = f"""
WITH docs AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
marked AS (
    SELECT doc_id, start, word,
           len(following) = 13 AND min(doc_id) OVER (PARTITION BY following) < doc_id AS is_seen
    FROM ({_word_windows_sql(13)})
),
kept AS (
    SELECT doc_id, start, word FROM marked
    QUALIFY NOT bool_or(is_seen) OVER (PARTITION BY doc_id ORDER BY start ROWS 12 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""
