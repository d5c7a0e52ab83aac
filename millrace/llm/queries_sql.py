"""Brute-force reference implementations of the corpus queries that can be expressed in DuckDB SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT doc, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
        FROM phrases JOIN windows USING (size, phrase)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM (SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW onward AS (PARTITION BY doc ORDER BY place)
    QUALIFY row_number() OVER onward <= greatest(n_words - 2, 1)
),
sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc AS one, b.doc AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reached(doc, doc_id) AS (SELECT doc, doc_id FROM docs UNION SELECT one, doc_id FROM links JOIN reached ON other = doc),
components AS (SELECT doc, min(doc_id) AS component_id FROM reached GROUP BY doc)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN components USING (doc) LEFT JOIN sizes USING (doc)
"""
