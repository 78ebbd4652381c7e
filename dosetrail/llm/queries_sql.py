"""Brute-force DuckDB SQL versions of the exact corpus queries, used as reference implementations in tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
                 least(len(words), 10) AS width FROM benchmark),
windows AS (SELECT item_id, width, place AS item_place, words[place : place + width - 1] AS run
            FROM items, unnest(range(1, len(words) - width + 2)) AS places(place) WHERE width > 0),
runs AS (SELECT doc_id, place, words[place : place + width - 1] AS run
         FROM docs, (SELECT DISTINCT width FROM windows), unnest(range(1, len(words) - width + 2)) AS places(place)),
hits AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, place - item_place ORDER BY place) AS streak
         FROM runs JOIN windows USING (run)),
covered AS (SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
            FROM hits, unnest(range(place, place + width)) AS inside(word) GROUP BY doc_id),
matches AS (SELECT doc_id, count(*) + width - 1 AS length FROM hits
            GROUP BY doc_id, item_id, width, place - item_place, streak)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated,
       (SELECT coalesce(max(length), 0) FROM matches WHERE matches.doc_id = docs.doc_id) AS longest_match
FROM docs LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
             FROM docs, unnest(range(1, greatest(len(words) - 3, 2))) AS places(place) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
            GROUP BY ALL),
links AS (SELECT overlap.doc_id, other FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
          WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reached AS (SELECT doc_id, doc_id AS origin FROM docs
            UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
