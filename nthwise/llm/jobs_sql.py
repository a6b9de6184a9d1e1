"""DuckDB reference queries that the tests use to verify the exactly computed outputs of the corpus jobs."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_COUNTS = rf"""
WITH split AS (SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
twice AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM twice),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

PASSAGES_REMOVED = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
later AS (SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BASE_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along AS two, two || ' ' || lead(word, 2) OVER along AS three
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
labelled AS (
    SELECT doc_id, place, CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
        WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM phrases WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN labelled USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
