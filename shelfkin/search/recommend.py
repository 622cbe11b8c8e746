"""Item recommendations based on vector similarity.

``items`` is a DataFrame of ``(id, vector)``; purchases are rows of ``(customer_id, stock_code)``. Results use the
search result schema: ``(query_id, match_rank, match_id, score)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.features.purchases import most_recent
from shelfkin.functions.vectors import array_literal, cosine, is_nonzero, l2_normalize
from shelfkin.operators.components import connected_components
from shelfkin.operators.joins import skew_aware_join, measured_join
from shelfkin.operators.ordering import with_row_number
from shelfkin.operators.pooling import ItemVectors
from shelfkin.runtime import SizedFrame, as_dataframe, materialize
from shelfkin.search.neighbours import Corpus, nearest, rank
from shelfkin.search.rules import MatchRule

SIMILAR_ITEMS = MatchRule(limit=5, threshold=0, strict=True, exclude_self=True)
RECOMMENDATIONS = MatchRule(limit=6, threshold=None)
RECENT_PURCHASES = 10


def similar_items(
    items: DataFrame | SizedFrame, rule: MatchRule = SIMILAR_ITEMS
) -> DataFrame:
    """Return the most similar other items for each item in the catalogue."""
    items = _filter_comparable_items(materialize(items), rule)
    return nearest(items, items, rule)


def _filter_comparable_items(items: SizedFrame, rule: MatchRule) -> SizedFrame:
    """Drop zero vectors if the rule rejects a similarity of 0, since they score 0 against every vector."""
    return (
        items.where(is_nonzero("vector"))
        if rule.is_similarity and not rule.accepts(0.0)
        else items
    )


def refresh_similar_items(
    old_matches: DataFrame,
    items: DataFrame | SizedFrame,
    changed: DataFrame,
    rule: MatchRule = SIMILAR_ITEMS,
) -> DataFrame:
    """Incrementally refresh matches after the items with an ``id`` in ``changed`` were inserted, updated or deleted.

    The result equals a full recomputation. A full search is needed only for changed items and for those that had
    one as a match. All other items are scored against the changed items only and re-ranked with their old matches.
    """
    items = _filter_comparable_items(materialize(items), rule)
    changed = materialize(changed.select("id"))
    invalidated = skew_aware_join(
        old_matches,
        changed.select(F.col("id").alias("match_id")),
        ["match_id"],
        "left_semi",
    )
    stale = materialize(changed.frame.union(invalidated.select("query_id")).distinct())

    recomputed = nearest(
        skew_aware_join(items.spread(), stale, ["id"], "left_semi"), items, rule
    )
    unaffected = skew_aware_join(items.spread(), stale, ["id"], "left_anti")
    new_candidates = nearest(
        unaffected, skew_aware_join(items, changed, ["id"], "left_semi"), rule
    )
    retained = skew_aware_join(
        old_matches,
        stale.select(F.col("id").alias("query_id")),
        ["query_id"],
        "left_anti",
    )
    return recomputed.unionByName(rank(retained.unionByName(new_candidates), rule))


def similar_groups(items: DataFrame | SizedFrame, rule: MatchRule) -> DataFrame:
    """Return the match graph's connected components as ``(id, group_id, group_size)``, labelled by lowest id."""
    items = materialize(items)
    roots = connected_components(similar_items(items, rule), "query_id", "match_id")
    members = items.frame.join(roots, F.col("id") == F.col("node"), "left")
    members = members.select("id", F.coalesce("root", "id").alias("group_id"))
    group_sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    joined = skew_aware_join(members, group_sizes, ["group_id"], "left")
    return joined.select(
        "id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def rank_all(items: DataFrame, target: Sequence[float], decimals: int = 6) -> DataFrame:
    """Rank items by cosine similarity to ``target``, replacing ``vector`` with ``score`` and 1-based ``match_rank``."""
    scored = items.withColumn(
        "score", F.round(cosine("vector", array_literal(target)), decimals)
    ).drop("vector")
    return with_row_number(
        materialize(scored).frame, [F.desc("score"), "id"], "match_rank", start=1
    ).frame


def candidates(items: DataFrame | SizedFrame) -> SizedFrame:
    """Return the items eligible for recommendation: those with a non-zero vector, L2-normalized."""
    return materialize(
        as_dataframe(items)
        .where(is_nonzero("vector"))
        .withColumn("vector", l2_normalize("vector"))
    )


def _vectors_by_stock_code(known: SizedFrame) -> ItemVectors:
    return ItemVectors(
        known.select(F.col("id").alias("stock_code"), "vector"), "stock_code"
    )


def customer_vectors(
    purchases: DataFrame,
    known: SizedFrame | ItemVectors,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Average the vectors of purchased :func:`candidates` into ``(*keys, purchases, known_purchases, vector)``."""
    means = (
        known if isinstance(known, ItemVectors) else _vectors_by_stock_code(known)
    ).means(purchases, keys)
    return means.withColumnsRenamed(
        {"items": "purchases", "known_items": "known_purchases"}
    )


def build_customer_profiles(
    purchases: DataFrame,
    known: SizedFrame | ItemVectors,
    keys: Sequence[str] = ("customer_id",),
) -> SizedFrame:
    """Return the non-zero customer vectors as search queries. With multiple ``keys``, ``id`` is a struct of them."""
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    queries = customer_vectors(purchases, known, keys).select(key.alias("id"), "vector")
    return materialize(queries).where(is_nonzero("vector"))


class Recommender:
    """A reusable form of :func:`recommend` that prepares the items once for multiple batches of purchases."""

    def __init__(self, known: SizedFrame, rule: MatchRule = RECOMMENDATIONS):
        self._vectors = _vectors_by_stock_code(known)
        self._corpus = Corpus(known, rule)

    def recommend(self, purchases: DataFrame) -> DataFrame:
        return self._corpus.nearest(build_customer_profiles(purchases, self._vectors))


def recommend(
    purchases: DataFrame, known: SizedFrame, rule: MatchRule = RECOMMENDATIONS
) -> DataFrame:
    """Return the :func:`candidates` nearest to each customer's mean purchase vector, including items already bought."""
    return Recommender(known, rule).recommend(purchases)


def hit_rates(
    purchases: DataFrame,
    known: SizedFrame,
    rule: MatchRule = RECOMMENDATIONS,
    num_recent: int = RECENT_PURCHASES,
) -> DataFrame:
    """Compute how often a customer's held-out last purchase is among the recommendations from earlier purchases.

    Returns one row per ``method``: ``history`` uses all earlier purchases, and ``recent`` uses the last
    ``num_recent`` of them. Customers with a single purchase are excluded.
    """
    latest = materialize(most_recent(purchases, num_recent + 1).drop("purchased_at"))
    held_out = latest.where(F.col("recency") == 1)
    key_cols = ["customer_id", "stock_code"]
    history = measured_join(
        purchases.select(*key_cols, "line_id"),
        held_out.select("line_id"),
        ["line_id"],
        "left_anti",
    )
    recent = latest.frame.where(F.col("recency") > 1).select(history.columns)
    train = history.withColumn("method", F.lit("history")).union(
        recent.withColumn("method", F.lit("recent"))
    )

    recommendations = nearest(
        build_customer_profiles(train, known, ["customer_id", "method"]), known, rule
    )
    recommendations = recommendations.select(
        "query_id.*", F.col("match_id").alias("stock_code")
    )
    hits = measured_join(
        recommendations, held_out.select(*key_cols), key_cols, "left_semi"
    )
    methods = F.explode(F.array(F.lit("history"), F.lit("recent"))).alias("method")
    totals = latest.frame.agg(
        F.count_if(F.col("recency") == 2).alias("customers")
    ).select(methods, "customers")
    return (
        totals.unionByName(
            hits.select("method", F.lit(1).alias("hit")), allowMissingColumns=True
        )
        .groupBy("method")
        .agg(F.sum("customers").alias("customers"), F.count("hit").alias("hits"))
        .withColumn("hit_rate", F.try_divide("hits", "customers"))
    )
