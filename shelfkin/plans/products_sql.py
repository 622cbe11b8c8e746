"""DuckDB reference SQL for the product queries."""

from shelfkin.plans.inputs_sql import (
    PRODUCT_VECTORS,
    PRODUCTS,
    MODEL_METADATA_COLUMNS,
    latest_descriptions,
    mean_vectors,
    nearest_neighbours,
    with_tokens,
)

_EARLIER_DESCRIPTIONS = latest_descriptions(
    "purchased_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'"
)
_LATER_DESCRIPTIONS = latest_descriptions(
    "purchased_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00'"
)
_MERGED_DESCRIPTIONS = f"""
    SELECT id, coalesce(later.text, earlier.text) AS text,
           CASE WHEN later.text ISNULL THEN 'kept' WHEN earlier.text ISNULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM ({_EARLIER_DESCRIPTIONS}) earlier FULL JOIN ({_LATER_DESCRIPTIONS}) later USING (id)"""

PRODUCT_TOKEN_FEATURES = f"""
    SELECT id AS stock_code, text AS description, tokens AS description_preprocessed FROM ({PRODUCTS})"""

PRODUCT_FEATURES_MERGE = f"""
    SELECT id AS stock_code, text AS description, tokens AS description_preprocessed, outcome
    FROM ({with_tokens(_MERGED_DESCRIPTIONS)})"""

DESCRIPTION_TRAINING_SET = f"""
    SELECT id AS stock_code, tokens AS description_preprocessed, tokens NOTNULL AS has_features
    FROM (SELECT id FROM ({latest_descriptions()})) LEFT JOIN ({with_tokens(_EARLIER_DESCRIPTIONS)}) USING (id)"""

DESCRIPTION_VOCABULARY = f"""
    SELECT word, count(*) AS occurrences, word IN (SELECT word FROM word_vectors) AS has_vector
    FROM (SELECT unnest(tokens) AS word FROM ({PRODUCTS})) GROUP BY word HAVING count(*) >= 5"""

PRODUCT_EMBEDDINGS = f"""
    SELECT id AS stock_code, tokens AS description_preprocessed, vector AS prediction, {MODEL_METADATA_COLUMNS}
    FROM ({PRODUCT_VECTORS})"""

SIMILAR_PRODUCTS = f"""
    SELECT id AS stock_code, coalesce(match_rank, 0) AS match_rank, match_id AS similar_code, score, {MODEL_METADATA_COLUMNS}
    FROM ({latest_descriptions()}) LEFT JOIN ({nearest_neighbours(PRODUCT_VECTORS, 5, "score > 0")}) ON id = query_id"""

SIMILAR_PRODUCTS_REFRESH = f"""
    WITH old_vectors AS MATERIALIZED ({mean_vectors(with_tokens(_EARLIER_DESCRIPTIONS))}),
    new_vectors AS MATERIALIZED ({mean_vectors(with_tokens(_MERGED_DESCRIPTIONS))}),
    old_lists AS MATERIALIZED ({nearest_neighbours("FROM old_vectors", 5, "score > 0")}),
    new_lists AS MATERIALIZED ({nearest_neighbours("FROM new_vectors", 5, "score > 0")})
    SELECT query_id AS stock_code, new_lists.match_rank, match_id AS similar_code, new_lists.score,
           old_lists.match_rank AS previous_rank
    FROM new_lists LEFT JOIN old_lists USING (query_id, match_id)"""
