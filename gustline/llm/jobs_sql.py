"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_dot_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

WORDS_LEFT_AFTER_REPEATS = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, array_to_string(list(word) OVER ahead, ' '), NULL) AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows),
marked AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY pos ROWS 34 PRECEDING) AS cut FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL),
links AS (SELECT src, dst FROM pairs JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
          WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
