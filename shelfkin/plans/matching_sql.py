"""DuckDB reference SQL for the matching and search queries."""

from shelfkin.plans.inputs_sql import (
    CATEGORIES,
    LISTINGS,
    SEARCHES,
    top_k_matches,
    cosine,
    latest_descriptions,
    mean_vectors,
    nearest_neighbours,
    term_counts,
    text_vectors,
    tfidf,
    with_tokens,
    with_unit_vector,
)


def _filtered_vectors(source: str) -> str:
    filtered_tokens = (
        "list_filter(tokens, lambda t: t NOT IN ('small', 'large', 'mini'))"
    )
    return mean_vectors(
        f"SELECT * REPLACE ({filtered_tokens} AS tokens) FROM ({with_tokens(source)})",
        "'unk'",
    )


def _combined_corpus(queries: str, corpus: str) -> str:
    return f"""
    SELECT * REPLACE ({{'asks': true, 'key': id}} AS id) FROM ({queries})
    UNION ALL BY NAME SELECT * REPLACE ({{'asks': false, 'key': id}} AS id) FROM ({corpus})"""


def _cosine_scores(weights: str) -> str:
    """Compute non-zero query-document cosine similarities from a combined corpus's ``(id, term, weight)`` rows."""
    return f"""
    WITH scaled AS MATERIALIZED (
        SELECT id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS weight FROM ({weights}))
    SELECT a.id.key AS query_id, b.id.key AS match_id, sum(a.weight * b.weight) AS exact, round(exact, 6) AS score
    FROM scaled a JOIN scaled b USING (term) WHERE a.id.asks AND NOT b.id.asks GROUP BY 1, 2"""


def _listing_category_scores(weights: str) -> str:
    return f"""
    SELECT a.id AS query_id, b.id AS match_id, b.text, coalesce(exact, 0) AS exact, coalesce(score, 0) AS score
    FROM ({LISTINGS}) a CROSS JOIN ({CATEGORIES}) b
    LEFT JOIN ({_cosine_scores(weights)}) found ON found.query_id = a.id AND found.match_id = b.id"""


def _as_floats(source: str) -> str:
    return f"SELECT * REPLACE (vector::FLOAT[] AS vector) FROM ({source})"


_COMPLETE_PAIRS = "FROM text_pairs WHERE left_text NOTNULL AND right_text NOTNULL"
_PAIR_TEXTS = _combined_corpus(
    f"SELECT pair_id AS id, left_text AS text {_COMPLETE_PAIRS}",
    f"SELECT pair_id AS id, right_text AS text {_COMPLETE_PAIRS}",
)
_PAIR_SCORES = f"""
    WITH weights AS (
        SELECT 'bow' AS method, id, term, weight::DOUBLE AS weight FROM ({term_counts(_PAIR_TEXTS)})
        UNION ALL SELECT 'tfidf', * FROM ({tfidf(_PAIR_TEXTS)})
        UNION ALL SELECT 'word_vectors', id, generate_subscripts(vector, 1)::VARCHAR, unnest(vector)
                  FROM ({text_vectors(_PAIR_TEXTS)})),
    sides AS (
        SELECT method, id.key AS pair_id, term, sum(if(id.asks, weight, 0)) AS a, sum(if(id.asks, 0, weight)) AS b
        FROM weights GROUP BY ALL),
    totals AS (
        SELECT method, pair_id, sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS cosine,
               sqrt(sum((a - b) ** 2)) AS length
        FROM sides GROUP BY ALL)
    SELECT pair_id, method, if(left_text ISNULL OR right_text ISNULL, NULL, coalesce(cosine, 0)) AS score,
           if(left_text ISNULL OR right_text ISNULL, NULL, round(coalesce(length, 0), 6)) AS distance
    FROM (SELECT *, unnest(['bow', 'tfidf', 'word_vectors']) AS method FROM text_pairs)
    LEFT JOIN totals USING (pair_id, method)"""

INDEX_ENTRIES = f"""
    SELECT *, row_number() OVER (ORDER BY batch_no, id) - 1 AS text_index
    FROM ({_as_floats(with_unit_vector(text_vectors(LISTINGS)))})"""
_INNER_PRODUCTS = f"""
    SELECT a.id AS query_id, text_index AS match_id, b.id AS listing_id, b.text AS body,
           round(list_dot_product(a.vector::DOUBLE[], b.vector::DOUBLE[]), 6) AS score
    FROM ({_as_floats(with_unit_vector(text_vectors(SEARCHES)))}) a, ({INDEX_ENTRIES}) b"""
_SQUARED_DISTANCES = f"""
    SELECT a.id AS query_id, b.id AS match_id,
           round(list_distance(a.vector::DOUBLE[], b.vector::DOUBLE[]) ** 2, 6) AS score
    FROM ({_as_floats(text_vectors(SEARCHES))}) a, ({_as_floats(text_vectors(LISTINGS))}) b"""
_LISTING_DISTANCES = f"""
    WITH items AS MATERIALIZED ({text_vectors(LISTINGS)})
    SELECT a.id AS query_id, b.id AS match_id, round(list_distance(a.vector, b.vector), 6) AS score
    FROM items a JOIN items b ON a.id <> b.id"""
_FIRST_BATCH_TFIDF = tfidf(
    _combined_corpus(SEARCHES, LISTINGS),
    fitted_on=f"batch_no = (SELECT min(batch_no) FROM ({LISTINGS}))",
)

SIMILARITY_MATRIX = f"""
    SELECT query_id AS listing_id, match_id AS category_id, exact AS score
    FROM ({_listing_category_scores(tfidf(_combined_corpus(LISTINGS, CATEGORIES)))})"""

DISTANCE_MATRIX = f"""
    SELECT a.id AS listing_id, b.id AS category_id, round(list_distance(a.vector, b.vector), 6) AS distance
    FROM ({text_vectors(LISTINGS)}) a, ({text_vectors(CATEGORIES)}) b"""

PAIR_SIMILARITY = f"SELECT pair_id, method, score FROM ({_PAIR_SCORES})"

PAIR_DISTANCE = f"SELECT pair_id, method, distance FROM ({_PAIR_SCORES})"

QUERY_TOP_MATCHES = f"""
    SELECT query_id, match_rank, listing_id, body, score
    FROM ({top_k_matches(_cosine_scores(tfidf(_combined_corpus(SEARCHES, LISTINGS))), 3, "score >= 0.8")})
    JOIN listings ON listing_id = match_id"""

LISTING_TOP_MATCHES = f"""
    SELECT query_id AS listing_id, match_rank, match_id, score
    FROM ({nearest_neighbours(text_vectors(LISTINGS), 3, "score >= 0.8")})"""

LISTING_NEAREST_BY_DISTANCE = f"""
    SELECT query_id AS listing_id, match_rank, match_id, score AS distance
    FROM ({top_k_matches(_LISTING_DISTANCES, 3, direction="ASC")})"""

LISTING_MATCHES_OVER_THRESHOLD = f"""
    WITH weights AS MATERIALIZED ({tfidf(LISTINGS)})
    SELECT a.id AS listing_id, b.id AS match_id, round(sum(a.weight * b.weight), 6) AS score
    FROM weights a JOIN weights b USING (term) WHERE a.id <> b.id GROUP BY a.id, b.id HAVING score >= 0.8"""

BEST_CATEGORIES = f"""
    SELECT query_id AS listing_id, match_rank, match_id AS category_id, text AS category_text, score
    FROM ({top_k_matches(_listing_category_scores(term_counts(_combined_corpus(LISTINGS, CATEGORIES))), 3)})"""

BUILD_SEARCH_INDEX = (
    f"SELECT id AS listing_id, text_index, batch_no, vector FROM ({INDEX_ENTRIES})"
)

INDEX_SEARCH_COSINE = f"""
    SELECT query_id, match_rank, match_id AS text_index, listing_id, body, score
    FROM ({top_k_matches(_INNER_PRODUCTS, 3, "score >= 0.8")})"""

INDEX_SEARCH_EUCLIDEAN = f"""
    SELECT query_id, match_rank, match_id AS listing_id, score AS squared_distance
    FROM ({top_k_matches(_SQUARED_DISTANCES, 3, "score <= 0.8", "ASC")})"""

TFIDF_INDEX_SEARCH = f"""
    SELECT query_id, match_rank, match_id AS listing_id, score
    FROM ({top_k_matches(_cosine_scores(_FIRST_BATCH_TFIDF), 3, "score >= 0.8")})"""

_LISTING_PRODUCT_SCORES = f"""
    SELECT a.id AS query_id, b.id AS match_id, b.text AS description, {cosine()} AS score
    FROM ({_filtered_vectors(LISTINGS)}) a, ({_filtered_vectors(latest_descriptions())}) b"""

MATCH_TEXT_TABLES = f"""
    SELECT id AS listing_id, coalesce(match_rank, 0) AS match_rank, match_id AS stock_code, description, score
    FROM ({LISTINGS}) LEFT JOIN ({top_k_matches(_LISTING_PRODUCT_SCORES, 3, "score >= 0.8")}) ON id = query_id"""
