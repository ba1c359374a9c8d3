"""DuckDB SQL equivalents of jobs in `queries`, run against views named after the tables."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_WORDS = _WORDS.format(_LOWERED.format("text"))
_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

WITHOUT_REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

WITHOUT_COMMON_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, {_LOWERED.format(_TRIMMED_LINE)} AS content FROM lines),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY content) >= 10 AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWERED_WORDS}, '')) AS word
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.1::DOUBLE)
           / (SELECT coalesce(sum(n), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""
