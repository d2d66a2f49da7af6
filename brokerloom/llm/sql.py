"""DuckDB reference SQL for the corpus queries, covering the results that can be specified exactly."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT row_no, start, bytes[start + 1 : start + 200] AS content
    FROM (SELECT row_no, bytes, unnest(range(octet_length(bytes) - 199)) AS start FROM texts)
), repeats AS (
    SELECT row_no, start FROM windows
    WHERE content IN (SELECT content FROM windows GROUP BY content HAVING count(*) > 1)
), bounds AS (
    SELECT row_no, start, true AS is_repeat FROM repeats
    UNION ALL
    SELECT row_no, octet_length(bytes), false FROM texts
), gaps AS (
    SELECT row_no, start, is_repeat, lag(start + 200) OVER (PARTITION BY row_no ORDER BY start) AS reached
    FROM bounds
    QUALIFY reached IS NULL OR reached < start
), kept AS (
    SELECT row_no, doc_id, octet_length(bytes) AS n_bytes, count(*) FILTER (is_repeat) AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(reached, 0) + 1 : start]), '' ORDER BY start)) AS rest
    FROM texts JOIN gaps USING (row_no)
    GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans, sha256(rest) AS kept_sha256 FROM kept
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

UNIGRAM_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
           flatten([[ascii(digit)::BIGINT >> n & 1 FOR n IN range(8)] FOR digit IN split(doc_id::TEXT, '')]) AS bits
    FROM documents
), texts AS MATERIALIZED (
    -- CRC-32, bit by bit. A space stands for the end token, since no word holds one.
    SELECT row_number() OVER () AS row_no, doc_id, list_append({_WORDS_SQL}, ' ') AS tokens,
           coalesce(xor(list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295),
                        4294967295) % 7 = 2, false) AS held_out
    FROM lowered
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
"""

MIX_TARGETS_SQL = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight if just the scarcer sources were full. The true level is the highest of these.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcer - source_size))
           / (sum(weight) OVER () - sum(weight) OVER scarcer + weight) AS level
    FROM sources
    WINDOW scarcer AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

SURFACE_COUNTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS content, {_WORDS_SQL} AS words,
           [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS content FROM placed
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word) AS n
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS word FROM repeats) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

FULL_RESULT_QUERIES = {
    "repeated_passages": REPEATED_PASSAGES_SQL,
    "nearest_vectors": NEAREST_VECTORS_SQL,
}
# These cover only the leading columns, because the remaining ones depend on a model or a shuffle.
LEADING_COLUMN_QUERIES = {
    "language_model_scores": UNIGRAM_SCORES_SQL,
    "source_mix": MIX_TARGETS_SQL,
    "quality_verdicts": SURFACE_COUNTS_SQL,
}
