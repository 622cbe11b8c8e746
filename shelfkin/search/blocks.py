"""Per-task search: score a batch of queries against one corpus block and emit only the matches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfkin.arrays import (
    to_contiguous_array,
    flatten,
    index_in,
    to_matrix,
    normalize_rows,
)
from shelfkin.runtime import pickle_module_by_value
from shelfkin.search.rules import MatchRule

pickle_module_by_value(__name__)

# Process roughly this many values per batch to bound working memory.
VALUES_PER_BATCH = 1 << 20
MIN_QUERIES_PER_BATCH = 64

Vectors = np.ndarray | pa.Array
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, pa.Array, np.ndarray]
CandidateGroup = tuple[np.ndarray, np.ndarray]
"""Query indices, and the indices of the block rows to compare them with."""


def squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(
    dots: np.ndarray, left_sq_norms: np.ndarray, right_sq_norms: np.ndarray
) -> np.ndarray:
    """Convert a matrix of inner products to squared distances in place."""
    dots *= -2
    dots += left_sq_norms[:, None]
    dots += right_sq_norms
    return np.maximum(dots, 0, out=dots)


def prepare(vectors: pa.Array | pa.ChunkedArray, rule: MatchRule) -> Vectors:
    """Convert dense vectors to a matrix, L2-normalized for the cosine metric. Sparse vectors stay in Arrow."""
    if pa.types.is_struct(vectors.type.value_type):
        return to_contiguous_array(vectors)
    matrix = to_matrix(vectors)
    if not np.isfinite(matrix).all():
        raise ValueError("Vectors must hold only finite values")
    return normalize_rows(matrix) if rule.metric == "cosine" else matrix


class CorpusBlock:
    """An in-memory block of corpus rows, sorted by id so that ties can be broken by position."""

    def __init__(
        self,
        ids: pa.Array | pa.ChunkedArray,
        vectors: pa.Array | pa.ChunkedArray,
        rule: MatchRule,
    ):
        order = pc.sort_indices(ids).to_numpy()
        prepared = prepare(vectors.take(order), rule)
        if isinstance(prepared, np.ndarray) and rule.limit is not None:
            keep_idx = _limit_duplicates(prepared, rule.needed)
            order = order[keep_idx]
            prepared = prepared[keep_idx]
        # Maps each block position to its row index in the input.
        self.rows = order
        self._ids = to_contiguous_array(ids.take(order))
        self._rule = rule
        self._scorer = (
            _DenseScorer if isinstance(prepared, np.ndarray) else _SparseScorer
        )(prepared, rule)

    def search(
        self, ids: pa.Array, queries: Vectors, min_scores: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's matches. Candidates with ``rule.sign * score`` below ``min_scores`` may be pruned."""
        for rows, match_ids, scores in self.matches(ids, queries, min_scores):
            yield _to_result_batch(ids, rows, match_ids, scores)

    def matches(
        self, ids: pa.Array, queries: Vectors, min_scores: np.ndarray | None = None
    ) -> Iterator[Matches]:
        """Like :meth:`search`, but yield tuples of query indices, match ids and scores."""
        if not len(self._ids):
            return
        min_scores = np.maximum(
            np.full(len(ids), -np.inf) if min_scores is None else min_scores,
            self._rule.floor,
        )
        batch_size = max(MIN_QUERIES_PER_BATCH, VALUES_PER_BATCH // self._scorer.width)
        for start in range(0, len(ids), batch_size):
            batch = slice(start, start + batch_size)
            rows, columns, scores = self._best(
                ids[batch], *self._scorer.candidates(queries[batch], min_scores[batch])
            )
            yield start + rows, self._ids.take(columns), scores

    def search_among(
        self,
        ids: pa.Array,
        queries: np.ndarray,
        min_scores: np.ndarray,
        groups: Iterable[CandidateGroup],
    ) -> Iterator[pa.RecordBatch]:
        """Like :meth:`search`, but compare dense vectors only within ``groups``. Each batch is ranked separately."""
        for candidates in self._scorer.candidates_among(
            queries, np.maximum(min_scores, self._rule.floor), groups
        ):
            rows, columns, scores = self._best(ids, *candidates)
            yield _to_result_batch(ids, rows, self._ids.take(columns), scores)

    def _best(
        self, ids: pa.Array, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> Candidates:
        """Return the candidates that satisfy the rule, sorted by query and then best score first."""
        rule = self._rule
        scores = _round_scores(scores, rule)
        is_accepted = rule.accepts(scores)
        if rule.exclude_self:
            is_accepted &= pc.not_equal(
                ids.take(rows), self._ids.take(columns)
            ).to_numpy(zero_copy_only=False)
        keep_idx = np.flatnonzero(is_accepted)
        keep_idx = keep_idx[
            np.lexsort(
                (columns[keep_idx], -rule.sign * scores[keep_idx], rows[keep_idx])
            )
        ]
        if rule.limit is not None:
            keep_idx = keep_idx[_ranks_within_groups(rows[keep_idx]) <= rule.limit]
        return rows[keep_idx], columns[keep_idx], scores[keep_idx]


def rows_per_chunk(corpus: pa.Table, rule: MatchRule) -> int:
    """Return the number of corpus rows to prepare at a time. Only dense top-k searches are chunked."""
    if (
        not len(corpus)
        or rule.limit is None
        or pa.types.is_struct(corpus["vector"].type.value_type)
    ):
        return len(corpus)
    return max(
        1,
        VALUES_PER_BATCH
        // max(len(corpus["vector"][0].as_py() or ()), MIN_QUERIES_PER_BATCH),
    )


def search_in_chunks(
    ids: pa.Array, queries: Vectors, corpus: pa.Table, rule: MatchRule
) -> pa.RecordBatch:
    """Search in chunks to bound memory use. The corpus must be sorted by id and the rule must have a limit."""
    top_k = (
        np.empty(0, np.int64),
        to_contiguous_array(corpus["id"][:1])[:0],
        np.empty(0),
    )
    min_scores = np.full(len(ids), -np.inf)
    chunk_size = rows_per_chunk(corpus, rule)
    for start in range(0, len(corpus), chunk_size):
        chunk = corpus.slice(start, chunk_size)
        rows, match_ids, scores = zip(
            top_k,
            *CorpusBlock(chunk["id"], chunk["vector"], rule).matches(
                ids, queries, min_scores
            ),
        )
        rows = np.concatenate(rows)
        match_ids = pa.concat_arrays(match_ids)
        scores = np.concatenate(scores)
        # The sort is stable, so ties resolve to the lower id, which comes from an earlier chunk.
        keep_idx = np.lexsort((-rule.sign * scores, rows))
        ranks = _ranks_within_groups(rows[keep_idx])
        keep_idx, kth_idx = keep_idx[ranks <= rule.limit], keep_idx[ranks == rule.limit]
        min_scores[rows[kth_idx]] = rule.sign * scores[kth_idx]
        top_k = rows[keep_idx], match_ids.take(keep_idx), scores[keep_idx]
    return _to_result_batch(ids, *top_k)


def _to_result_batch(
    ids: pa.Array, rows: np.ndarray, match_ids: pa.Array, scores: np.ndarray
) -> pa.RecordBatch:
    arrays = [
        ids.take(rows),
        _ranks_within_groups(rows).astype(np.int32),
        match_ids,
        scores,
    ]
    return pa.record_batch(
        arrays, names=["query_id", "match_rank", "match_id", "score"]
    )


def _ranks_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each element within its run of equal keys."""
    return np.arange(1, len(sorted_keys) + 1) - np.searchsorted(
        sorted_keys, sorted_keys
    )


def _limit_duplicates(matrix: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of each row's first ``max_copies`` occurrences. Later ones always lose the tie-break."""
    order = np.argsort(
        np.einsum("ij,j->i", matrix, np.sqrt(np.arange(2, matrix.shape[1] + 2))),
        kind="stable",
    )
    sorted_rows = matrix[order]
    run_ids = np.cumsum((sorted_rows != np.roll(sorted_rows, 1, axis=0)).any(axis=1))
    return np.sort(order[_ranks_within_groups(run_ids) <= max_copies])


def _round_scores(scores: np.ndarray, rule: MatchRule) -> np.ndarray:
    """Round half away from zero, as in SQL, without producing negative zero."""
    if rule.decimals is None:
        return scores
    scale = 10.0**rule.decimals
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def _select_candidates(
    signed_scores: np.ndarray,
    min_scores: np.ndarray,
    k: int | None,
    margin: float | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of a small superset of each row's top scores, allowing errors up to ``margin``."""
    n_rows, n_cols = signed_scores.shape
    if k is not None and n_cols >= k:
        # The k-th largest group maximum is a lower bound on the row's k-th largest score, and far cheaper to compute.
        n_groups = min(n_cols, max(64, 4 * k))
        maxima = (
            signed_scores[:, : n_cols - n_cols % n_groups]
            .reshape(n_rows, n_cols // n_groups, n_groups)
            .max(axis=1)
        )
        min_scores = np.maximum(min_scores, np.partition(maxima, -k, axis=1)[:, -k])
    return np.divmod(
        np.flatnonzero(
            signed_scores >= (min_scores - margin).astype(signed_scores.dtype)[:, None]
        ),
        n_cols,
    )


class _DenseScorer:
    """Prefilters with fast matrix products, then rescores the remaining candidates exactly.

    The prefilter score is the single-precision inner product or, for distance metrics, the negated squared distance.
    """

    def __init__(self, corpus: np.ndarray, rule: MatchRule):
        self._corpus, self._rule = corpus, rule
        sq_norms = squared_row_norms(corpus)
        self._largest_square = sq_norms.max(initial=0)
        ones = np.ones(len(corpus))
        self._screen = (
            corpus.astype(np.float32)
            if rule.is_similarity
            else np.c_[2 * corpus, -sq_norms, -ones]
        )
        self.width = len(corpus)

    def candidates(self, queries: np.ndarray, min_scores: np.ndarray) -> Candidates:
        query_matrix, min_scores, margins = self._screened(queries, min_scores)
        return self._scored(
            queries,
            *_select_candidates(
                query_matrix @ self._screen.T, min_scores, self._rule.needed, margins
            ),
        )

    def candidates_among(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        groups: Iterable[CandidateGroup],
    ) -> Iterator[Candidates]:
        query_matrix, min_scores, margins = self._screened(queries, min_scores)
        cutoffs = (min_scores - margins).astype(query_matrix.dtype)
        pairs = []
        n_pairs = 0
        for query_idx, corpus_idx in groups:
            scores = (
                self._screen.take(corpus_idx, axis=0)
                @ query_matrix.take(query_idx, axis=0).T
            )
            if len(passing := np.flatnonzero(scores.max(axis=0) >= cutoffs[query_idx])):
                query_idx = query_idx[passing]
                rows, columns = _select_candidates(
                    scores.T[passing],
                    min_scores[query_idx],
                    self._rule.needed,
                    margins[query_idx],
                )
                pairs.append(np.array([query_idx[rows], corpus_idx[columns]]))
                n_pairs += len(rows)
            if n_pairs >= VALUES_PER_BATCH // 8:
                yield self._scored(queries, *np.hstack(pairs))
                pairs, n_pairs = [], 0
        if n_pairs:
            yield self._scored(queries, *np.hstack(pairs))

    def _scored(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> Candidates:
        rule = self._rule
        scores = np.empty(len(rows))
        batch_size = VALUES_PER_BATCH // max(8 * queries.shape[1], 1) + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            left = queries[rows[batch]]
            right = self._corpus[columns[batch]]
            scores[batch] = (
                left * right if rule.is_similarity else np.square(left - right)
            ).sum(axis=1)
        return rows, columns, np.sqrt(scores) if rule.metric == "euclidean" else scores

    def _screened(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert the queries and minimum scores for the prefilter, and compute its per-query error margins."""
        rule = self._rule
        sq_norms = squared_row_norms(queries)
        dimension = self._corpus.shape[1]
        if queries.shape[1] != dimension:
            raise ValueError(
                f"Queries have {queries.shape[1]} dimensions, but the corpus has {dimension}"
            )
        query_matrix = (
            queries.astype(np.float32)
            if rule.is_similarity
            else np.c_[queries, np.ones(len(queries)), sq_norms]
        )
        # Twice the worst-case error of a floating-point inner product, plus the tie tolerance.
        magnitude = sq_norms + self._largest_square
        tie_tolerance = rule.resolution * (
            4 * np.sqrt(magnitude) + 1 if rule.metric == "euclidean" else 1
        )
        margins = (
            2
            * (query_matrix.shape[1] + 4)
            * np.finfo(query_matrix.dtype).eps
            * magnitude
            + tie_tolerance
        )
        min_scores = (
            min_scores * np.abs(min_scores)
            if rule.metric == "euclidean"
            else min_scores
        )
        return query_matrix, min_scores, margins


class _SparseScorer:
    """Scores sparse vectors with an inverted index, summing products over each query term's posting list."""

    def __init__(self, corpus: pa.Array, rule: MatchRule):
        self._rule, self.width = rule, len(corpus)
        rows, terms, weights, self._squares = self._entries(corpus)
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        order = np.argsort(term_ids, kind="stable")
        self._terms = encoded.dictionary
        self._rows = rows[order]
        self._weights = weights[order]
        self._starts = np.searchsorted(term_ids[order], np.arange(len(self._terms) + 1))

    def _entries(
        self, vectors: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        rows, entries = flatten(vectors)
        terms, weights = entries.flatten()
        weights = weights.to_numpy()
        sq_norms = np.bincount(rows, weights * weights, len(vectors))
        return (
            rows,
            terms,
            (
                weights / np.sqrt(sq_norms)[rows]
                if self._rule.metric == "cosine"
                else weights
            ),
            sq_norms,
        )

    def _dots(
        self,
        rows: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        n_queries: int,
    ) -> np.ndarray:
        corpus_size = self.width
        dots = np.zeros(n_queries * corpus_size)
        starts = self._starts[term_ids]
        lengths = self._starts[term_ids + 1] - self._starts[term_ids]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // VALUES_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(term_ids)), split_points):
            sizes = lengths[batch]
            postings = np.arange(sizes.sum()) + np.repeat(
                starts[batch] - (np.cumsum(sizes) - sizes), sizes
            )
            flat_idx = (
                np.repeat(rows[batch] * corpus_size, sizes) + self._rows[postings]
            )
            np.add.at(
                dots,
                flat_idx,
                np.repeat(weights[batch], sizes) * self._weights[postings],
            )
        return dots.reshape(n_queries, corpus_size)

    def candidates(self, queries: pa.Array, min_scores: np.ndarray) -> Candidates:
        rule = self._rule
        rows, terms, weights, sq_norms = self._entries(queries)
        terms = index_in(terms, self._terms)
        scores = self._dots(
            rows[terms >= 0], terms[terms >= 0], weights[terms >= 0], len(queries)
        )
        if not rule.is_similarity:
            scores = squared_distances(scores, sq_norms, self._squares)
            scores = np.sqrt(scores) if rule.metric == "euclidean" else scores
        rows, columns = _select_candidates(
            rule.sign * scores, min_scores, rule.needed, rule.resolution
        )
        if rule.limit is not None and len(rows) > 16 * rule.needed * len(queries):
            # Duplicates and pairs with no shared term tie. Favour low ids with an offset too small to reorder the rest.
            signed_scores = rule.sign * _round_scores(scores, rule) + np.linspace(
                rule.resolution / 2, 0, self.width
            )
            rows, columns = _select_candidates(
                signed_scores, min_scores, rule.needed, 0.0
            )
        return rows, columns, scores[rows, columns]
