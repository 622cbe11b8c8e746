"""Document quality scoring that combines a text classifier with a site-level prior."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import run_starts, to_matrix, to_vectors
from shelfkin.llm.batches import (
    hash_words,
    get_string_buffers,
    row_spans,
    sliced_arrow_udf,
)
from shelfkin.llm.documents import (
    document_key,
    restore_columns,
    with_working_columns,
    materialize_shared,
)
from shelfkin.llm.shrinkage import (
    hierarchy_path,
    fit_hierarchical_posteriors,
    posterior_mean,
)
from shelfkin.operators.joins import skew_aware_join, measured_join, selective_join
from shelfkin.operators.splits import sample_rows
from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, sentence punctuation,
# exclamation marks, other symbols and line feeds.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?",
    "!",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], np.float64
)
# Feature layout: six word statistics and the byte class frequencies, followed by the hashed word frequencies.
NUM_STATISTICS = 6 + len(_BYTE_CLASSES)
WORD_BINS = 256
# Cap on the site prior, so that strong evidence in a document can always override it.
MAX_SITE_PRIOR = 0.99


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, computed over the full text. Texts without words get all zeros."""
    texts = texts.fill_null("")
    (data, offsets), (rows, hashes) = get_string_buffers(texts), hash_words(texts)
    features = np.zeros((len(texts), NUM_STATISTICS + WORD_BINS), np.float32)
    for row, span in enumerate(row_spans(rows, len(texts))):
        word_hashes = hashes[span]
        content = data[offsets[row] : offsets[row + 1]]
        if num_words := len(word_hashes):
            term_counts = np.diff(run_starts(np.sort(word_hashes)), append=num_words)
            bigrams = np.sort(word_hashes[1:] + 31 * word_hashes[:-1])
            features[row, :6] = (
                math.log1p(num_words),
                math.log(len(content) / num_words),
                math.log1p(len(term_counts)) / math.log1p(num_words),
                (term_counts.max() - 1) / num_words,
                np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
                np.count_nonzero(bigrams[1:] == bigrams[:-1]) / num_words,
            )
            features[row, 6:NUM_STATISTICS] = np.sqrt(
                np.bincount(content, minlength=256) @ _BYTE_CLASS_MATRIX / len(content)
            )
            bin_counts = np.bincount(
                (word_hashes % WORD_BINS).astype(np.intp), minlength=WORD_BINS
            )
            features[row, NUM_STATISTICS:] = np.sqrt(bin_counts / num_words)
    return features


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model over the features from :func:`extract_text_features`."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float
    """The log odds of a good document in the training set."""

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of good versus bad quality, or null if the text has no words."""
        weights = self.weights
        offset = self.intercept - self.base_log_odds

        @sliced_arrow_udf("double")
        def quality_evidence(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            return pa.array(
                (features * weights).sum(axis=1) + offset, mask=~features.any(axis=1)
            )

        return quality_evidence(text)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = 20_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the classifier on a random sample of at most ``max_training_rows`` labelled documents.

    ``labels`` must have the ``key`` and ``label`` columns, with 1 for a good document and 0 for a bad one. Null IDs,
    null labels and texts without words are ignored. Multiple labels for an ID are averaged, and only one text per ID
    is used. Unless both classes are present, the classifier yields zero evidence.
    """
    valid_df = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("good")
    ).dropna()
    sample = sample_rows(
        materialize_shared(valid_df.groupBy("id").agg(F.avg("good").alias("good"))),
        "id",
        max_training_rows,
        seed,
    )
    labelled_df = measured_join(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text")), sample, ["id"]
    )

    @sliced_arrow_udf("array<float>")
    def quality_features(texts: pa.Array) -> pa.Array:
        return to_vectors(extract_text_features(texts))

    features_df = labelled_df.select(
        "id", "good", quality_features("text").alias("features")
    )
    examples = (
        features_df.where("features[0] > 0")
        .groupBy("id", "good")
        .agg(F.max("features").alias("features"))
    )
    examples = examples.toArrow().sort_by("id")
    targets = examples["good"].to_numpy()
    base_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    if len(np.unique(targets)) < 2:
        return QualityClassifier(
            np.zeros(NUM_STATISTICS + WORD_BINS), base_log_odds, base_log_odds
        )
    features = to_matrix(examples["features"], np.float32)
    return QualityClassifier(
        *_fit_logistic_regression(features, targets, penalty), base_log_odds
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by Newton's method. Statistics are standardised; word bins already have unit norm."""
    mean = features.mean(axis=0, dtype=np.float64)
    scale = np.ones(features.shape[1])
    scale[:NUM_STATISTICS] = np.maximum(features[:, :NUM_STATISTICS].std(axis=0), 0.05)
    weights = np.zeros(features.shape[1] + 1)
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for batch in np.array_split(np.arange(len(targets)), len(targets) // 1000 + 1):
            design = np.column_stack(
                [(features[batch] - mean) / scale, np.ones(len(batch))]
            )
            probabilities = 0.5 + 0.5 * np.tanh(design @ weights / 2)
            gradient += design.T @ (probabilities - targets[batch])
            hessian += (design.T * (probabilities * (1 - probabilities))) @ design
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))


def score_documents(
    docs: DataFrame,
    classifier: QualityClassifier,
    site: Sequence[Column | str],
    *,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(key, text_quality, site_quality, quality, kept)`` for every row, using hierarchical empirical Bayes.

    ``site`` lists the levels of the site hierarchy from coarsest to finest, such as host and path.
    ``text_quality`` is the classifier's probability that the document is good. These probabilities are aggregated
    into a posterior per host, shrunk towards the corpus, and a posterior per path, shrunk towards its host.
    ``site_quality`` is the path's leave-one-out posterior mean. This prior is updated with the classifier's
    evidence to give ``quality``, and ``kept`` is true when ``quality`` is at least ``threshold``.

    Null, empty or blank text gets quality 0 and does not affect its site's prior. A null host or path forms its own
    group. IDs may be null or duplicated: every row is scored and counts towards its site. Empty input returns an
    empty DataFrame.
    """
    scored_df = _with_quality_scores(docs, classifier, site, key, text)
    is_kept = (F.col("quality") >= threshold).alias("kept")
    return scored_df.select(
        F.col("document.id").alias(key),
        "text_quality",
        "site_quality",
        "quality",
        is_kept,
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    site: Sequence[Column | str],
    *,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as kept, preserving all columns regardless of name."""
    rejected_df = _with_quality_scores(docs, classifier, site, key, text).where(
        F.col("quality") < threshold
    )
    keyed_df = with_working_columns(
        docs, document=document_key(key, text), lineage=hierarchy_path(site)
    )
    join_keys = ["document", "lineage"]
    return restore_columns(
        selective_join(
            keyed_df,
            materialize_shared(rejected_df.select(join_keys)),
            join_keys,
            "left_anti",
        ),
        docs,
    )


def _with_quality_scores(
    docs: DataFrame,
    classifier: QualityClassifier,
    site: Sequence[Column | str],
    key: str,
    text: str,
) -> DataFrame:
    def posterior(prior_log_odds: Column | float) -> Column:
        """Return the posterior, rounded to nine decimals so floating-point error cannot decide threshold ties."""
        return F.coalesce(
            F.round(1 / (1 + F.exp(-F.col("evidence") - prior_log_odds)), 9), F.lit(0.0)
        )

    scored_df = docs.select(
        document_key(key, text), hierarchy_path(site), classifier.evidence(text)
    )
    scored_df = scored_df.toDF("document", "lineage", "evidence")
    scored_df = materialize_shared(
        scored_df.withColumn("text_quality", posterior(classifier.base_log_odds))
    ).frame
    outcome = F.when(F.isnotnull("evidence"), F.col("text_quality"))
    site_posteriors = fit_hierarchical_posteriors(
        scored_df.withColumn("outcome", outcome), len(site)
    )

    leave_one_out_mean = F.coalesce(
        F.col("others") - F.col("own_weight") * outcome, posterior_mean()
    )
    prior = F.least(
        F.greatest(leave_one_out_mean, F.lit(1 - MAX_SITE_PRIOR)), F.lit(MAX_SITE_PRIOR)
    )
    joined_df = skew_aware_join(scored_df, site_posteriors, ["lineage"])
    return joined_df.withColumns(
        {"site_quality": prior, "quality": posterior(F.log(prior / (1 - prior)))}
    )
