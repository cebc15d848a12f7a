"""Brute-force DuckDB reference queries for the corpus jobs expressible in SQL. Tests check job output against them."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS size, array_to_string(words[start:start + 12], ' ') AS run
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS starts(start) WHERE len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN range(1, least(len(words), greatest(len(words) - 4, 1)) + 1)]) AS shingles
    FROM docs),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id
"""

RELATED_DOCUMENTS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
corpus AS (SELECT count(*) AS n, avg(len(words)) AS mean_size FROM docs),
postings AS (
    SELECT doc_id, size, term, count(*) AS tf
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS term FROM docs) GROUP BY ALL),
terms AS (SELECT term, ln(1 + (n - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM postings, corpus GROUP BY term, n),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           round(sum(idf * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.size / mean_size))), 6) AS score
    FROM postings q JOIN postings d USING (term) JOIN terms USING (term), corpus
    WHERE q.doc_id % 100 = 0 GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""

PAYLOAD_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes, if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

LICENSE_PHRASES = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'),
           (['all', 'rights', 'reserved'], 'reserved')),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS word
    FROM docs, phrases WHERE list_contains(words, phrase[1]))
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
