"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_HITS = r"""
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM (SELECT true AS is_doc, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark)
), phrases AS (
    SELECT id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE NOT is_doc AND len(words) > 0)
), places AS (
    SELECT row, place, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE is_doc)
), hits AS (
    SELECT row, id::VARCHAR AS item, unnest(range(place, place + width)) AS word_number
    FROM (
        SELECT row, place, array_to_string(run[1:width], ' ') AS phrase
        FROM places, (SELECT DISTINCT width FROM phrases)
    ) JOIN phrases USING (phrase)
), totals AS (
    SELECT row, count(DISTINCT word_number) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY row
)
SELECT
    id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row)
WHERE is_doc
"""

BENCHMARK_RANKINGS = r"""
WITH terms AS MATERIALIZED (
    SELECT is_doc, id, term, count(*) AS tf
    FROM (
        SELECT is_doc, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        )) AS term
        FROM (
            SELECT true AS is_doc, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark
        )
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE is_doc
), corpus AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf) AS n_terms FROM terms WHERE is_doc
), scores AS (
    SELECT items.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_documents) // n_terms)))
    )::BIGINT AS score
    FROM (SELECT id, term FROM terms WHERE NOT is_doc) items JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - k + 2), lambda i: words[i:i + k - 1])) AS words
        FROM pieces, range(1, 5) lengths(k)
    )
    GROUP BY ALL HAVING a >= 30
), absorbed AS (
    SELECT lang, words
    FROM counts JOIN (
        SELECT lang, words[i:i + k - 1] AS words, a AS longer
        FROM counts, range(1, 4) starts(i), range(2, 4) lengths(k)
        WHERE k < len(words) AND i + k - 1 <= len(words)
    ) USING (lang, words)
    WHERE 100 * longer >= 80 * a
), scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a, head.a AS l, tail.a AS r,
        ((2000000 * whole.a::HUGEINT) // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT * FROM counts ANTI JOIN absorbed USING (lang, words), range(1, 4) cuts(k) WHERE k < len(words)) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
