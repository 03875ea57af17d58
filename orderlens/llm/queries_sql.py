"""Reference DuckDB SQL for the exact corpus queries, run against views named after the tables."""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

COMMON_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        {_LOWER_ASCII}) AS key
    FROM lines),
common AS (
    SELECT key, true AS goes FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda at_: words[at_:at_ + 2])) AS three
    FROM split),
twice AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM twice, range(3) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           list_transform([1, 9, 17, 25], lambda start:
               ('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT) AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(body, 1, a) AS prefix, '<M>' || substr(body, a + 1, b - a) AS middle,
           '<S>' || substr(body, b + 1) AS suffix
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
       if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""

EMBEDDING_DEVIATIONS = """
WITH entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM embeddings WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)),
totals AS (SELECT dimension, count(*) AS n, sum(x) AS total FROM entries GROUP BY dimension)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM entries JOIN totals USING (dimension) GROUP BY vec_id, n
"""
