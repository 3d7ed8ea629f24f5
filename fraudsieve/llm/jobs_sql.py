"""Brute-force DuckDB SQL reference queries for the jobs with exact results."""

import string

from fraudsieve.llm.corpus import WORD

_A_TO_Z = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_LOWERED = f"translate(coalesce(text, ''), {_A_TO_Z})"
_WORDS = f"regexp_extract_all({_LOWERED}, '{WORD}')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (width, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)"""

# The ``license_labels`` columns derived from the three license family phrases.
BASE_LICENSE_PHRASES = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest([
        CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(1, len(words) + 1)]) AS label
    FROM docs),
found AS (
    SELECT doc_id, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS repeats
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(repeats, 'revisit', 'response') AS record_type,
    if(repeats, first_id, NULL) AS refers_to
FROM payloads"""

REPEATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_A_TO_Z}) AS key
    FROM lines),
common AS (SELECT key, key != '' AND count(DISTINCT doc_id) >= 10 AS goes FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS kept_sha256
FROM keyed JOIN common USING (key) GROUP BY doc_id"""

_VECTORS = """vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""

BEST_MATCHES = f"""
WITH {_VECTORS}
SELECT query_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (SELECT q.row_no, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.row_no != c.row_no WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5"""

TRAINING_TRIPLETS = f"""
WITH {_VECTORS},
scored AS (
    SELECT q.row_no, q.vec_id AS anchor_id, c.vec_id, q.label = c.label AS same_label,
        list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.row_no != c.row_no WHERE q.vec_id % 100 = 0),
positives AS (
    SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id) AS place
    FROM scored WHERE same_label QUALIFY place <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY row_no, place ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (row_no)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
counts AS (
    SELECT lang, width, phrase, count(*) AS a
    FROM (SELECT lang, width,
              unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces))
    GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE width = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE width > 1 AND a >= 30),
inside AS (
    SELECT lang, array_to_string(part, ' ') AS phrase, max(a) AS longer
    FROM (SELECT *, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part FROM candidates)
    WHERE len(part) < width GROUP BY 1, 2),
scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, (2000000 * c.a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, width)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) LEFT JOIN inside USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000"""
