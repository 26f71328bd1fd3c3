"""DuckDB reference queries that tests use to verify corpus reports. Ids are assumed to be unique."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[place:place + size - 1] FOR place IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

RULE_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[place:place + 2] FOR place IN range(1, len(words) - 1)]) AS run
    FROM texts
),
repeated AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
