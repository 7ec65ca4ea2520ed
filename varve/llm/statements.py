"""Reference implementations of some of the named queries in DuckDB SQL. Suitable for small tables only."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    text="translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SHINGLE_WINDOW_SQL = (
    "(PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)"
)

TEXT_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER {_SHINGLE_WINDOW_SQL} AS shingle
    FROM numbered QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

# The language model score columns that do not depend on preceding tokens.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' end')) AS token FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""

# The quality verdict columns that do not depend on other documents.
QUALITY_SIGNALS_SQL = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format(text="body")} AS words,
        list_filter(string_split(body, chr(10)), lambda line: len({_WORDS_SQL.format(text="line")}) > 0) AS lines
    FROM documents
),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER {_SHINGLE_WINDOW_SQL} AS run
    FROM numbered QUALIFY place <= n - 4
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
