"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

_LOWERCASE_TEXT = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz')"""
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)"""

CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width, words[place:place + width - 1] AS passage
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS places(place)
    WHERE len(words) > 0),
docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[place:place + width - 1] FOR place IN range(1, len(words) + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM runs JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""
