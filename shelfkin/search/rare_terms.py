"""Exact cosine search over sparse vectors with a positive threshold, using prefix filtering on rare terms.

All vectors list their terms in the same global order, rarest first. The cosine of two unit vectors is at most the
product of their suffix norms, starting at their first shared term. Only each vector's prefix therefore takes part in
the join, which mostly excludes frequent terms (Bayardo et al., 2007; Anastasiu and Karypis, 2014). A second bound,
from the suffix norms within a few hashed term groups, prunes most false positives. Pairs that pass both bounds are
scored on their full vectors.

When even the prefix terms are frequent, that join would shuffle far more pairs than there are vectors. A block nested
loop join with the same bounds is used instead, and each task emits only the pairs that reach the threshold.

Throughout this module, ``asked`` is the query side, ``held`` is the corpus side and ``floor`` is the pruning threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import (
    to_contiguous_array,
    flatten,
    index_in,
    to_matrix,
    to_vectors,
)
from shelfkin.operators.joins import skew_aware_join
from shelfkin.operators.ordering import top_n_per_group
from shelfkin.operators.packing import (
    estimate_block_count,
    serialize_table,
    block_nested_loop_join,
    unpack,
)
from shelfkin.operators.rows import hash128
from shelfkin.runtime import (
    SizedFrame,
    arrow_batch_udf,
    materialize,
    pickle_module_by_value,
)
from shelfkin.search.rules import MatchRule

pickle_module_by_value(__name__)

TERM_GROUPS = 32
# Allowance for floating-point error in the two bounds.
TOLERANCE = 1e-4
VECTORS_PER_BATCH = 500
# Join on term only if that produces at most this many pairs per vector.
MAX_JOIN_PAIRS_PER_VECTOR = 16
PAIRS_PER_BATCH = 1 << 20
_CONTENT_HASH_TYPE = "struct<high: bigint, low: bigint>"


def supports_rule(rule: MatchRule) -> bool:
    """Return whether the rule uses cosine and rejects every pair without a shared term."""
    return (
        rule.metric == "cosine" and rule.threshold is not None and not rule.accepts(0.0)
    )


def _distinct_vectors(vectors: SizedFrame) -> SizedFrame:
    non_empty = vectors.frame.where(F.size("vector") > 0)
    return materialize(
        non_empty.select(hash128("vector").alias("content"), "vector").dropDuplicates(
            ["content"]
        )
    )


def _with_term_groups(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "groups",
        F.transform("vector.term", lambda term: F.pmod(F.hash(term), TERM_GROUPS)),
    )


def _build_postings(vectors: SizedFrame, side: str, floor: float) -> DataFrame:
    """Return one row per prefix ``term``, with the suffix norm from that term, both overall and per term group."""
    names = [side, "term", f"{side}_remaining", f"{side}_sketch"]

    def extract_prefix_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_PER_BATCH):
                yield pa.record_batch(
                    _prefix_terms(batch.slice(start, VECTORS_PER_BATCH), floor),
                    names=names,
                )

    types = [_CONTENT_HASH_TYPE, "string", "double", "array<float>"]
    schema = ", ".join(map(" ".join, zip(names, types)))
    return _with_term_groups(vectors.spread()).mapInArrow(extract_prefix_terms, schema)


def _prefix_terms(vectors: pa.RecordBatch, floor: float) -> list[pa.Array]:
    rows, entries = flatten(vectors["vector"])
    terms, weights = entries.flatten()
    groups = vectors["groups"].flatten().to_numpy()
    sq_weights = np.square(weights.to_numpy())
    sq_weights /= np.bincount(rows, sq_weights)[rows]
    suffix_norms = np.sqrt(np.maximum(1 - _exclusive_prefix_sums(sq_weights, rows), 0))
    prefix = np.flatnonzero(suffix_norms >= floor)

    totals = np.bincount(
        rows * TERM_GROUPS + groups, sq_weights, len(vectors) * TERM_GROUPS
    ).reshape(-1, TERM_GROUPS)
    prefix_sums = _exclusive_prefix_sums(
        np.eye(TERM_GROUPS)[groups[prefix]] * sq_weights[prefix, None], rows[prefix]
    )
    sketches = np.sqrt(np.maximum(totals[rows[prefix]] - prefix_sums, 0)).astype(
        np.float32
    )
    return [
        vectors["content"].take(rows[prefix]),
        terms.take(prefix),
        suffix_norms[prefix],
        to_vectors(sketches),
    ]


def _exclusive_prefix_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return, for each value, the sum of the preceding values in its row."""
    prefix_sums = np.cumsum(values, axis=0) - values
    return prefix_sums - prefix_sums[np.searchsorted(rows, rows)]


def _paired_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the cosine similarity of each pair of non-empty sparse vectors."""
    num_pairs = len(left)
    rows, entries = flatten(pa.concat_arrays([left, right.cast(left.type)]))
    terms, weights = entries.flatten()
    weights = (
        weights.to_numpy()
        / np.sqrt(np.bincount(rows, np.square(weights.to_numpy())))[rows]
    )
    # After sorting by pair and term, a term shared by both vectors appears as two adjacent equal keys.
    keys = rows % num_pairs * len(terms) + terms.dictionary_encode().indices.to_numpy()
    order = np.argsort(keys)
    shared = np.flatnonzero(np.diff(keys[order]) == 0)
    first, second = order[shared], order[shared + 1]
    return pa.array(
        np.bincount(
            rows[first] % num_pairs, weights[first] * weights[second], num_pairs
        ),
        pa.float64(),
    )


def _estimate_join_size(asked: SizedFrame, held: SizedFrame, floor: float) -> float:
    """Return the number of pairs that a join on prefix terms would produce."""
    side_flags = F.lit(asked is held).alias("asks"), F.lit(True).alias("holds")
    terms = _build_postings(held, "held", floor).select("term", *side_flags)
    if asked is not held:
        terms = terms.union(
            _build_postings(asked, "asked", floor).select(
                "term", F.lit(True), F.lit(False)
            )
        )
    num_pairs = F.count_if("asks").cast("double") * F.count_if("holds")
    return (
        terms.groupBy("term")
        .agg(num_pairs.alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0.0
    )


def _blocks(vectors: SizedFrame, floor: float) -> SizedFrame:
    """Hash-partition vectors into serialized ``(block, vectors, postings)`` rows, with postings sorted by term."""

    def build_block(rows: pa.Table) -> pa.Table:
        indexed = rows.drop_columns("content").append_column(
            "content", [np.arange(len(rows))]
        )
        postings = pa.concat_tables(
            pa.table(
                _prefix_terms(batch, floor), ["row", "term", "remaining", "sketch"]
            )
            for batch in indexed.to_batches(VECTORS_PER_BATCH)
        )
        tables = {
            "vectors": rows.select(["content", "vector"]),
            "postings": postings.sort_by("term"),
        }
        return pa.table(
            {
                "block": rows["block"][:1],
                **{name: [serialize_table(table)] for name, table in tables.items()},
            }
        )

    num_blocks = max(
        estimate_block_count(vectors),
        vectors.frame.sparkSession.sparkContext.defaultParallelism,
    )
    assigned = _with_term_groups(vectors.frame).withColumn(
        "block", F.pmod("content.low", F.lit(num_blocks)).cast("int")
    )
    grouped = assigned.repartitionById(num_blocks, "block").groupBy("block")
    return materialize(
        grouped.applyInArrow(build_block, "block int, vectors binary, postings binary")
    )


def _iter_candidate_pairs(
    asked: pa.Table, held: pa.Table, floor: float
) -> Iterator[np.ndarray]:
    """Yield batches of ``query_row << 32 | corpus_row`` for postings that share a term and pass the bounds.

    A pair may appear in more than one batch.
    """
    query_terms, terms = (
        to_contiguous_array(side["term"]).value_counts() for side in (asked, held)
    )
    query_offsets, offsets = (
        np.r_[0, np.cumsum(side.field("counts").to_numpy())].tolist()
        for side in (query_terms, terms)
    )
    query_sketches, sketches = (
        to_matrix(side["sketch"], np.float32) for side in (asked, held)
    )
    query_rows = asked["row"].to_numpy() << 32
    rows = held["row"].to_numpy()
    positions = index_in(query_terms.field("values"), terms.field("values"))
    buffer, num_buffered = [], 0
    for term, position in zip(
        np.flatnonzero(positions >= 0).tolist(), positions[positions >= 0].tolist()
    ):
        offset = offsets[position]
        count = offsets[position + 1] - offsets[position]
        step = PAIRS_PER_BATCH // count + 1
        for start in range(query_offsets[term], query_offsets[term + 1], step):
            bounds = (
                query_sketches[start : min(start + step, query_offsets[term + 1])]
                @ sketches[offset : offset + count].T
            )
            if len(candidates := np.flatnonzero(bounds >= floor)):
                buffer.append(
                    query_rows[start + candidates // count]
                    | rows[offset + candidates % count]
                )
                num_buffered += len(candidates)
            if num_buffered >= PAIRS_PER_BATCH:
                yield np.unique(np.concatenate(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer))


def _score_pairs_by_block(
    asked: SizedFrame, held: SizedFrame, floor: float
) -> DataFrame:
    """Return ``(asked, held, score)`` for pairs that reach ``floor``. A self-join emits one direction only."""
    is_self_join = asked is held

    def score_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *serialized, is_same_block in zip(*batch.columns):
                left, left_postings, right, right_postings = map(unpack, serialized)
                max_terms = max(
                    to_contiguous_array(side["vector"]).value_lengths().to_numpy().max()
                    for side in (left, right)
                )
                step = PAIRS_PER_BATCH // (2 * int(max_terms)) + 1
                for pairs in _iter_candidate_pairs(
                    left_postings, right_postings, floor
                ):
                    if is_self_join and is_same_block.as_py():
                        pairs = pairs[pairs >> 32 < pairs & 0xFFFFFFFF]
                    for chunk in (
                        pairs[start : start + step]
                        for start in range(0, len(pairs), step)
                    ):
                        left_rows = left.take(chunk >> 32)
                        right_rows = right.take(chunk & 0xFFFFFFFF)
                        scores = _paired_cosines(
                            to_contiguous_array(left_rows["vector"]),
                            to_contiguous_array(right_rows["vector"]),
                        )
                        scored = pa.table(
                            {
                                "asked": left_rows["content"],
                                "held": right_rows["content"],
                                "score": scores,
                            }
                        )
                        yield from scored.filter(
                            scores.to_numpy() >= floor
                        ).to_batches()

    blocks = _blocks(held, floor)
    query_blocks = (blocks if is_self_join else _blocks(asked, floor)).frame.toDF(
        "lane", "own_vectors", "own_postings"
    )
    # A self-join visits each block pair once. Alternate which block is the query side (`lane`) to balance the load.
    self_join_condition = F.expr(
        "lane = block OR (lane < block) = ((lane + block) % 2 = 0)"
    )
    joined = block_nested_loop_join(
        blocks, query_blocks, self_join_condition if is_self_join else F.lit(True)
    )
    joined = joined.selectExpr(
        "own_vectors", "own_postings", "vectors", "postings", "lane = block AS is_same"
    )
    scored = joined.mapInArrow(
        score_block_pairs,
        f"asked {_CONTENT_HASH_TYPE}, held {_CONTENT_HASH_TYPE}, score double",
    )
    return scored.groupBy("asked", "held").agg(F.max("score").alias("score"))


def _score_pairs_by_term(
    asked: SizedFrame, held: SizedFrame, floor: float
) -> DataFrame:
    """Return ``(asked, held, score)`` for pairs that may reach ``floor``. A self-join emits one direction only."""
    joined = skew_aware_join(
        _build_postings(asked, "asked", floor),
        _build_postings(held, "held", floor),
        ["term"],
    )
    if asked is held:
        joined = joined.where(F.col("asked") < F.col("held"))
    sketch_product = F.expr(
        " + ".join(
            f"get(asked_sketch, {i}) * get(held_sketch, {i})"
            for i in range(TERM_GROUPS)
        )
    )
    is_candidate = (F.col("asked_remaining") * F.col("held_remaining") >= floor) & (
        sketch_product >= floor
    )
    pairs = joined.where(is_candidate).select("asked", "held").distinct()

    for side, vectors in (("asked", asked), ("held", held)):
        pairs = skew_aware_join(
            pairs,
            vectors.renamed(side, f"{side}_vector"),
            [side],
            costly=side == "asked",
        )
    score = arrow_batch_udf("double")(_paired_cosines)("asked_vector", "held_vector")
    return pairs.select("asked", "held", score.alias("score"))


def _find_similar_vector_pairs(
    asked: SizedFrame, held: SizedFrame, rule: MatchRule
) -> DataFrame:
    """Return ``(asked, held, score)`` for the pairs of deduplicated vectors that pass the threshold."""
    floor = max(rule.threshold - rule.resolution - TOLERANCE, 0.0)
    use_term_join = _estimate_join_size(
        asked, held, floor
    ) <= MAX_JOIN_PAIRS_PER_VECTOR * (asked.rows + held.rows)
    scored = (_score_pairs_by_term if use_term_join else _score_pairs_by_block)(
        asked, held, floor
    )
    if rule.decimals is not None:
        scored = scored.withColumn("score", F.round("score", rule.decimals))
    if asked is held:
        symmetric_pairs = F.array(
            F.struct("asked", "held"),
            F.struct(F.col("held").alias("asked"), F.col("asked").alias("held")),
        )
        scored = scored.select(F.inline(symmetric_pairs), "score").union(
            held.frame.select("content", "content", F.lit(1.0))
        )
    return scored.where(rule.accepts(F.col("score")))


def candidate_matches(
    queries: SizedFrame, corpus: SizedFrame, rule: MatchRule
) -> DataFrame:
    """Return unranked ``(query_id, match_id, score)`` rows for all pairs that could match under the rule."""
    corpus_vectors = _distinct_vectors(corpus)
    scored = _find_similar_vector_pairs(
        corpus_vectors if queries is corpus else _distinct_vectors(queries),
        corpus_vectors,
        rule,
    )

    # Ties are broken by ascending id, so only the lowest few ids of a duplicated vector can be matches.
    corpus_ids = corpus.frame.select(
        hash128("vector").alias("held"), F.col("id").alias("match_id")
    )
    if rule.limit is not None:
        corpus_ids = top_n_per_group(
            corpus_ids, ["held"], ["match_id"], rule.needed, "place"
        ).drop("place")
    matches = skew_aware_join(scored, corpus_ids, ["held"], costly=True).drop("held")
    if rule.limit is not None:
        matches = top_n_per_group(
            matches, ["asked"], rule.order(), rule.needed, "place"
        ).drop("place")

    query_ids = queries.spread().select(
        hash128("vector").alias("asked"), F.col("id").alias("query_id")
    )
    expanded = skew_aware_join(query_ids, matches, ["asked"]).select(
        "query_id", "match_id", "score"
    )
    return (
        expanded.where(F.col("query_id") != F.col("match_id"))
        if rule.exclude_self
        else expanded
    )
