"""DuckDB reference SQL for the embedding queries."""

from shelfkin.plans.inputs_sql import (
    LISTINGS,
    mean_vectors,
    nearest_neighbours,
    text_vectors,
    with_ascii_words,
    with_unit_vector,
)

_USABLE_EMBEDDINGS = """
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))"""
_FIRST_STATES = "SELECT text_id AS id, arg_min(hidden_state, token_pos) AS vector FROM token_states GROUP BY text_id"

TEXT_MEAN_VECTORS = (
    f"SELECT id AS listing_id, known_tokens, vector FROM ({text_vectors(LISTINGS)})"
)

TEXT_VECTORS_ALL_TOKENS = f"""
    SELECT id AS listing_id, len(tokens)::INT AS token_count, vector
    FROM ({mean_vectors(with_ascii_words(LISTINGS), divisor="len(tokens)")})"""

POOL_TOKEN_STATES = """
    SELECT text_id, any_value(tokens)::INT AS token_count, list(lowest ORDER BY place) AS first_vector,
           list(mean ORDER BY place) AS mean_vector
    FROM (SELECT text_id, place, count(*) AS tokens, arg_min(value, token_pos) AS lowest, avg(value::DOUBLE) AS mean
          FROM (SELECT text_id, token_pos, unnest(hidden_state) AS value, generate_subscripts(hidden_state, 1) AS place
                FROM (SELECT DISTINCT * FROM token_states))
          GROUP BY ALL)
    GROUP BY text_id"""

UNIT_WORD_VECTORS = f"SELECT word, norm, vector AS unit_vector FROM ({with_unit_vector('FROM word_vectors')})"

MODEL_SAVE_RELOAD = r"""
    SELECT word, vector, if(regexp_full_match(word, '[^ \n\r]+'), vector, NULL) AS text_vector,
           len(vector)::INT AS dimension, 'stock_code' AS lookup_key, 'description_preprocessed' AS lookup_feature
    FROM word_vectors"""

WORD_SYNONYMS = f"""
    SELECT query_id AS word, match_rank, match_id AS synonym, score
    FROM ({nearest_neighbours("SELECT word AS id, vector::DOUBLE[] AS vector FROM word_vectors", 5)})"""

VECTOR_NEIGHBOURS = f"""
    SELECT query_id AS vec_id, match_rank, match_id AS neighbour_id, score,
           round(list_distance(a.vector, b.vector), 6) AS distance
    FROM ({nearest_neighbours(_USABLE_EMBEDDINGS, 5, "score > 0")})
    JOIN ({_USABLE_EMBEDDINGS}) a ON a.id = query_id JOIN ({_USABLE_EMBEDDINGS}) b ON b.id = match_id"""

ENCODER_TOP_MATCHES = f"""
    SELECT query_id AS text_id, match_rank, match_id, score
    FROM ({nearest_neighbours(_FIRST_STATES, 3, "score >= 0.8")})"""
