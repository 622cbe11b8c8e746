"""DuckDB reference SQL for the ranking and recommendation queries."""

from shelfkin.plans.inputs_sql import (
    COMPLETE_LINES,
    PRODUCT_VECTORS,
    SEARCHES,
    top_k_matches,
    cosine,
    latest_descriptions,
    mean_vectors,
    nearest_neighbours,
    norm,
    with_ascii_words,
    with_tokens,
    with_unit_vector,
)
from shelfkin.plans.invoices_sql import PURCHASE_SEQUENCES

_KNOWN_PRODUCTS = (
    f"SELECT id, text, vector FROM ({with_unit_vector(PRODUCT_VECTORS)}) WHERE norm > 0"
)
_PURCHASES = f"""
    SELECT *, count(*) OVER (PARTITION BY customer_id) - purchase_no + 1 AS recency FROM ({PURCHASE_SEQUENCES})"""
_RANK = "row_number() OVER (ORDER BY score DESC, stock_code) AS match_rank"


def _customer_profiles(condition: str = "true") -> str:
    """Build SQL for each customer's mean product vector over the purchases that match ``condition``.

    The query returns ``(id, known, vector)`` and ignores purchases of products without a non-zero vector.
    """
    return f"""
    SELECT customer_id AS id, any_value(known) AS known, list(mean ORDER BY place) AS vector
    FROM (SELECT customer_id, place, count(*) AS known, avg(value) AS mean
          FROM (SELECT customer_id, unnest(vector) AS value, generate_subscripts(vector, 1) AS place
                FROM ({_PURCHASES}) JOIN ({_KNOWN_PRODUCTS}) ON stock_code = id WHERE {condition})
          GROUP BY ALL)
    GROUP BY customer_id"""


def _top_six_products(query_vectors: str, key_col: str = "customer_id") -> str:
    scored_pairs = f"""
    SELECT a.id AS query_id, b.id AS match_id, b.text, {cosine()} AS score
    FROM (FROM ({query_vectors}) WHERE {norm("vector")} > 0) a, ({_KNOWN_PRODUCTS}) b"""
    return f"""
    SELECT query_id AS {key_col}, match_rank, match_id AS stock_code, text AS description, score FROM ({top_k_matches(scored_pairs, 6)})"""


def _hit_rate(method: str, condition: str) -> str:
    return f"""
    SELECT '{method}' AS method, count(*) AS customers, count(score) AS hits, hits / nullif(customers, 0) AS hit_rate
    FROM (FROM ({_PURCHASES}) WHERE recency = 1 AND purchase_no > 1)
    LEFT JOIN ({_top_six_products(_customer_profiles(condition))}) USING (customer_id, stock_code)"""


def _mean_vectors_all_tokens(source: str) -> str:
    return mean_vectors(with_ascii_words(source), divisor="len(tokens)")


RANK_BY_PRODUCT = f"""
    WITH items AS MATERIALIZED ({PRODUCT_VECTORS})
    SELECT *, {_RANK}
    FROM (SELECT a.id AS stock_code, b.id AS anchor_code, {cosine()} AS score FROM items a, items b
          WHERE b.id = (SELECT stock_code FROM ({COMPLETE_LINES}) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"""

RANK_BY_KEYWORDS = f"""
    SELECT *, {_RANK}
    FROM (SELECT a.id AS stock_code, a.text AS description, {cosine()} AS score
          FROM ({_mean_vectors_all_tokens(latest_descriptions())}) a,
               ({_mean_vectors_all_tokens("SELECT 0 AS id, 'White Metal Lantern' AS text")}) b)"""

KEYWORD_PRODUCT_SEARCH = _top_six_products(
    mean_vectors(with_tokens(SEARCHES)), "query_id"
)

CUSTOMER_MEAN_VECTORS = f"""
    SELECT customer_id, purchases, coalesce(known, 0) AS known_purchases, vector
    FROM (SELECT customer_id, count(*) AS purchases FROM ({COMPLETE_LINES}) GROUP BY customer_id)
    LEFT JOIN ({_customer_profiles()}) ON id = customer_id"""

RECOMMEND_FROM_HISTORY = _top_six_products(_customer_profiles())

RECOMMEND_FROM_RECENT = _top_six_products(_customer_profiles("recency <= 10"))

RECOMMENDATION_HIT_RATE = f"""
    {_hit_rate("history", "recency > 1")} UNION ALL {_hit_rate("recent", "recency BETWEEN 2 AND 11")}"""

SIMILAR_PRODUCT_GROUPS = f"""
    WITH RECURSIVE matches AS MATERIALIZED ({nearest_neighbours(PRODUCT_VECTORS, 5, "score >= 0.8")}),
    links AS (SELECT query_id AS here, match_id AS there FROM matches UNION SELECT match_id, query_id FROM matches),
    reached(stock_code, origin) AS (
        SELECT id, id FROM ({latest_descriptions()})
        UNION SELECT there, origin FROM reached JOIN links ON here = stock_code WHERE origin < there)
    SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size
    FROM (SELECT stock_code, min(origin) AS group_code FROM reached GROUP BY stock_code)"""
