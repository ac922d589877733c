"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

REPEATED_BYTES = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
    places AS (
        SELECT doc_id, place, bytes[place:place] AS byte,
               CASE WHEN place + 49 <= octet_length(bytes) THEN bytes[place:place + 49] END AS passage
        FROM (SELECT *, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts)),
    owners AS (SELECT passage, min(doc_id) AS owner FROM places GROUP BY passage),
    covered AS (
        SELECT doc_id, place, byte,
               coalesce(bool_or(owner < doc_id) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING), false)
               AS is_gone
        FROM places LEFT JOIN owners USING (passage)),
    runs AS (
        SELECT *, is_gone AND NOT lag(is_gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_run
        FROM covered)
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_gone) AS n_removed,
           count(*) FILTER (opens_run) AS n_spans,
           sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT is_gone), ''))) AS kept_sha256
    FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

REPEATED_WINDOWS = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (
        SELECT doc_id, place, words[place] AS word,
               CASE WHEN place + 49 <= len(words) THEN array_to_string(words[place:place + 49], ' ') END AS passage
        FROM (SELECT *, generate_subscripts(words, 1) AS place FROM texts)),
    owners AS (SELECT passage, min(doc_id) AS owner FROM places GROUP BY passage),
    covered AS (
        SELECT doc_id, place, word,
               coalesce(bool_or(owner < doc_id) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING), false)
               AS is_gone
        FROM places LEFT JOIN owners USING (passage))
    SELECT doc_id, count(place) AS n_words, count(*) FILTER (is_gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_gone), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asked.vec_id AS query_id, found.vec_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.steps, found.steps)]), 0) AS score
        FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 100 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id,
           score::BIGINT AS score
    FROM scores QUALIFY rank <= 10"""
