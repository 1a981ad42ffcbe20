"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents), windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(len(words) - size + 1)])
               AS phrase
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE size > 0
), phrases AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(len(words) - size + 1) AS starts
          FROM texts, (SELECT DISTINCT size FROM windows))
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(start, start + size)))) AS hit,
           list_sort(list_distinct(list(item_id))) AS items
    FROM phrases JOIN windows USING (phrase) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = component_id AS kept
FROM reach GROUP BY vec_id
"""
