"""Reference SQL implementations of the corpus queries, in DuckDB's dialect.

The statements are not designed to scale and share no code with the operators. Tests compare the
query results against them.
"""

# Reference for the ``quality_verdicts`` columns that depend only on the document itself.
TEXT_MEASURES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM texts
), repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS word_no FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

# Reference for the ``personal_data_report`` columns that count well-formed matches.
PERSONAL_DATA_COUNTS_SQL = r"""
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
        regexp_extract_all(body, '[0-9]+(\.[0-9]+){3}') AS ips,
        [regexp_extract_all(reverse(card), '[0-9]')::INT[]
            FOR card IN regexp_extract_all(body, '[0-9]([ -]?[0-9])+')] AS cards,
        regexp_extract_all(body, '\+[0-9][ ().0-9-]+[0-9]') AS phones
    FROM documents
)
SELECT doc_id, len(emails) AS n_email,
    len([ip FOR ip IN ips IF list_max(string_split(ip, '.')::DOUBLE[]) <= 255]) AS n_ip,
    len(list_filter(cards, lambda digits: len(digits) BETWEEN 12 AND 19 AND list_sum(
        list_transform(digits, lambda digit, i: if(i % 2 = 1, digit, 2 * digit % 10 + digit // 5))
    ) % 10 = 0)) AS n_card,
    len([phone FOR phone IN phones IF len(regexp_extract_all(phone, '[0-9]')) BETWEEN 9 AND 15])
        AS n_phone
FROM matches
"""

# Reference for ``near_duplicate_components``, comparing all document pairs that share a shingle.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    )
), members AS (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, b.row_no, one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other
), components AS (
    SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN components USING (doc_id)
"""

# Reference for ``archive_round_trip``, computed directly from the source pages.
ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
        FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id IS DISTINCT FROM response, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM response, response, NULL) AS refers_to,
    regexp_replace(coalesce(url, 'about:blank'), '[\x00-\x20]', '%20', 'g') AS url
FROM payloads
"""
