"""Reference implementations of selected corpus queries in DuckDB SQL.

They favour readability over scalability. The tests validate the Spark jobs against them.
"""

from hailmark.llm.repetition import NGRAM_LIMITS

PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY wording) < doc_id
), removed AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS wording
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(wording, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_NORMALISED_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALISED_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, words[place:place + size - 1] AS wording
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), beginnings AS (
    SELECT doc_id, place, list(word) OVER ahead AS next_ten
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), candidates AS (
    SELECT doc_id, place, next_ten[1:size] AS wording
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM beginnings)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS place
    FROM candidates JOIN windows USING (wording)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

_NGRAM_SHARES_SQL = ",\n        ".join(
    f"coalesce(sum(length(word)) FILTER (size = {n}) / any_value(word_chars), 0)"
    f" AS dup_{n}gram_share"
    for n in NGRAM_LIMITS
)
_WITHIN_LIMITS_SQL = " AND ".join(
    f"dup_{n}gram_share <= {limit}" for n, limit in NGRAM_LIMITS.items()
)

REPETITION_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), beginnings AS (
    SELECT doc_id, place, list(word) OVER ahead AS next_ten
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), recurring AS (
    SELECT doc_id, place, size, place > min(place) OVER same AS is_later
    FROM (SELECT *, unnest(range(5, len(next_ten) + 1)) AS size FROM beginnings)
    WINDOW same AS (PARTITION BY doc_id, next_ten[1:size])
    QUALIFY count(*) OVER same > 1
), covered AS (
    SELECT doc_id, size, is_later, unnest(range(place, place + size)) AS place FROM recurring
), repeat_words AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered WHERE size = 5 GROUP BY doc_id
), ngram_shares AS (
    SELECT doc_id,
        {_NGRAM_SHARES_SQL}
    FROM texts
    LEFT JOIN (SELECT DISTINCT doc_id, size, place FROM covered WHERE is_later) USING (doc_id)
    LEFT JOIN words USING (doc_id, place)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - 1 AS repeats,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
), line_totals AS (
    SELECT doc_id, sum(repeats) AS dup_lines, sum(repeats * chars) AS dup_chars
    FROM lines WHERE chars > 0 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    CAST(coalesce(dup_lines, 0) AS BIGINT) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND dup_chars / word_chars <= 0.2 AND {_WITHIN_LIMITS_SQL} AS kept,
    coalesce(dup_chars / word_chars, 0) AS dup_line_share,
    ngram_shares.* EXCLUDE (doc_id)
FROM texts
JOIN ngram_shares USING (doc_id)
LEFT JOIN repeat_words USING (doc_id)
LEFT JOIN line_totals USING (doc_id)
"""
