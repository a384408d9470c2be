"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
triples AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS triple
    FROM placed WINDOW onwards AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS n_words
    FROM (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1),
         range(3) AS steps(step)
    GROUP BY row_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated.n_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeated USING (row_no))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * n_dup_lines <= n_lines AND 2 * n_capitals <= word_chars AS kept
FROM measured
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT asking.row_no, asking.vec_id AS query_id, offered.vec_id,
           list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.row_no <> offered.row_no
    WHERE asking.vec_id % 50 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
