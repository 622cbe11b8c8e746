"""Text similarity for ``(id, text)`` DataFrames, using any vector representation.

Ids are unique within a DataFrame. A trainable representation is fitted on both DataFrames together, so that they
share one vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions import vectors
from shelfkin.functions.binding import let
from shelfkin.operators.joins import skew_aware_join
from shelfkin.runtime import SizedFrame, materialize, measure
from shelfkin.search.neighbours import nearest, nearest_neighbours, score_matrix
from shelfkin.search.representations import Representation
from shelfkin.search.rules import MatchRule

PAIR_METRICS = {
    "cosine": vectors.cosine,
    "euclidean": vectors.distance,
    "squared_euclidean": vectors.squared_distance,
}


def _drop_null_texts(texts: DataFrame) -> DataFrame:
    return texts.select("id", "text").where(F.isnotnull("text"))


def _embed_both(
    left: DataFrame, right: DataFrame, representation: Representation
) -> tuple[DataFrame | SizedFrame, ...]:
    if not representation.learns:
        return representation.embed(_drop_null_texts(left)), representation.embed(
            _drop_null_texts(right)
        )
    # The two id columns may have different types, so store them in separate fields.
    combined = (
        _drop_null_texts(left)
        .toDF("left", "text")
        .unionByName(_drop_null_texts(right).toDF("right", "text"), True)
    )
    embedded = materialize(
        representation.fit_embed(
            combined.select(F.struct("left", "right").alias("id"), "text")
        )[1]
    )
    id_cols = (F.col("id.left"), F.col("id.right"))
    return tuple(
        measure(
            embedded.frame.where(id_col.isNotNull()).select(
                id_col.alias("id"), "vector"
            )
        )
        for id_col in id_cols
    )


def text_score_matrix(
    left: DataFrame,
    right: DataFrame | None,
    representation: Representation,
    metric: str = "cosine",
    decimals: int | None = None,
) -> DataFrame:
    """Return ``(query_id, match_id, score)`` for every pair of non-null texts.

    If ``right`` is ``None``, ``left`` is compared with itself.
    """
    if right is None:
        embedded = materialize(representation.fit_embed(_drop_null_texts(left))[1])
        return score_matrix(embedded, embedded, metric, decimals)
    return score_matrix(*_embed_both(left, right, representation), metric, decimals)


def top_matches(
    queries: DataFrame,
    corpus: DataFrame | None,
    representation: Representation,
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Return each non-null query text's top matches in ``corpus``, or among the other queries if it is ``None``."""
    if corpus is None:
        return nearest_neighbours(
            representation.fit_embed(_drop_null_texts(queries))[1], rule
        )
    return nearest(*_embed_both(queries, corpus, representation), rule)


def with_matched_text(matches: DataFrame, corpus: DataFrame | SizedFrame) -> DataFrame:
    """Add each match's raw ``text``. Joining it last avoids carrying long texts through the search."""
    texts = corpus.select(F.col("id").alias("match_id"), "text")
    joined = skew_aware_join(matches, texts, ["match_id"], costly=True)
    return joined.select("query_id", "match_rank", "match_id", "text", "score")


def join_text_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair texts by id as ``(id, left_text, right_text)``. Each id must appear exactly once in each input."""
    combined = left.select("id", "text", F.lit(True).alias("is_left")).union(
        right.select("id", "text", F.lit(False))
    )
    is_left = F.col("is_left")
    pairs = materialize(
        combined.groupBy("id").agg(
            F.max(F.when(is_left, F.col("text"))).alias("left_text"),
            F.max(F.when(~is_left, F.col("text"))).alias("right_text"),
            ((F.count_if(is_left) == 1) & (F.count("id") == 2)).alias("matched"),
        )
    ).frame
    if unmatched := pairs.where(~F.col("matched")).select("id").take(5):
        raise ValueError(
            f"The two lists do not have the same positions; see {[row.id for row in unmatched]}"
        )
    return pairs.drop("matched")


def pair_scores(
    pairs: DataFrame, representation: Representation, metric: str = "cosine"
) -> DataFrame:
    """Return ``(id, score)`` for each ``(id, left_text, right_text)`` row.

    Pairs with a null text get a null score and are excluded when fitting the representation.
    """
    if metric not in PAIR_METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from {tuple(PAIR_METRICS)}"
        )
    has_both_texts = F.isnotnull("left_text") & F.isnotnull("right_text")
    embedded = _embed_pairs(pairs.where(has_both_texts), representation)
    metric_fn = PAIR_METRICS[metric]
    if vectors.is_sparse(embedded.schema["left"].dataType):
        score = let(
            vectors.align_sparse("left", "right"),
            lambda weights: metric_fn(weights["left"], weights["right"]),
        )
    else:
        score = metric_fn("left", "right")
    return embedded.select("id", score.alias("score")).unionByName(
        pairs.where(~has_both_texts).select("id"), True
    )


def _embed_pairs(pairs: DataFrame, representation: Representation) -> DataFrame:
    """Embed text pairs as ``(id, left, right)``. Only trainable representations need to explode and regroup them."""
    if not representation.learns:
        left_embedded = representation.embed(
            pairs.withColumnRenamed("left_text", "text"), keep=["right_text"]
        )
        both_embedded = representation.embed(
            left_embedded.withColumnsRenamed({"right_text": "text", "vector": "left"}),
            keep=["left"],
        )
        return both_embedded.withColumnRenamed("vector", "right")

    def get_side_vector(side: int) -> Column:
        return F.first(
            F.when(F.col("id.side") == side, F.col("vector")), ignorenulls=True
        )

    exploded = pairs.select(
        "id", F.posexplode(F.array("left_text", "right_text")).alias("side", "text")
    )
    _, embedded = representation.fit_embed(
        exploded.select(F.struct("id", "side").alias("id"), "text")
    )
    return embedded.groupBy(F.col("id.id").alias("id")).agg(
        get_side_vector(0).alias("left"), get_side_vector(1).alias("right")
    )
