"""DuckDB equivalents of the ``queries`` results that can be expressed in SQL. Expects one view per input table."""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS other
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN other IS NULL THEN 'response' ELSE 'revisit' END AS record_type, other AS refers_to
FROM linked
"""

_FOLDED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_FOLDED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_FOLDED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
places AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places),
hits AS (
    SELECT doc, item, unnest(range(place, place + width)) AS hit
    FROM runs JOIN windows ON word = run[1] AND ahead[1:width] = run)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items, sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc) GROUP BY doc
"""

RULE_STATISTICS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT doc, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM places WINDOW text AS (PARTITION BY doc ORDER BY place)),
repeated AS (SELECT doc, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, run) > 1),
covered AS (SELECT doc, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)
"""
