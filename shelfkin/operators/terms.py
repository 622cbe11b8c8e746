"""Vocabularies, bag-of-words vectors and TF-IDF.

A corpus is a DataFrame with one row per document and a ``terms`` column produced by :func:`count_terms`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.arrays import to_contiguous_array, flatten, index_in, to_list_array
from shelfkin.functions import text
from shelfkin.functions.binding import let, optimization_barrier
from shelfkin.functions.vectors import norm
from shelfkin.operators.joins import partial_broadcast_join, choose_shuffle_hint
from shelfkin.operators.ordering import with_row_number
from shelfkin.operators.packing import (
    rebatch_as_tables,
    serialize_table,
    split_by,
    unpack,
)
from shelfkin.runtime import (
    TASK_BYTES,
    TASK_ROWS,
    SizedFrame,
    arrow_batch_udf,
    materialize,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)


def count_terms(tokens: Column | str, ngram_range: tuple[int, int] = (1, 1)) -> Column:
    """Count the n-grams in a token list, returning an array of ``(term, count)``."""
    return text.tally(text.ngrams(text.extract_terms(tokens), *ngram_range))


def word_counts(df: DataFrame, tokens_col: str, min_count: int = 1) -> DataFrame:
    """Return ``(word, occurrences)`` for tokens that occur at least ``min_count`` times, including repeats in a row."""
    # With a plain explode, Spark would infer a filter on the array size that tokenizes every document a second time.
    words = df.select(F.explode_outer(tokens_col).alias("word"))
    counts = words.groupBy("word").agg(F.count("word").alias("occurrences"))
    return counts.where(F.col("occurrences") >= max(min_count, 1))


def build_vocabulary(corpus: SizedFrame, min_doc_freq: int = 1) -> DataFrame:
    """Return ``(term, doc_freq, idf)`` for terms that appear in at least ``min_doc_freq`` documents.

    The smoothed ``idf`` is ``ln((1 + num_docs) / (1 + doc_freq)) + 1``; ``num_docs`` includes documents with no terms.
    """
    terms = corpus.frame.select(F.explode("terms.term").alias("term"))
    if corpus.broadcastable:
        doc_freqs = terms.groupBy("term").agg(F.count("*").alias("doc_freq"))
    else:
        doc_freqs = _count_terms_in_batches(terms, corpus.bytes)
    idf = F.ln((1.0 + corpus.rows) / (1 + F.col("doc_freq"))) + 1
    return doc_freqs.where(F.col("doc_freq") >= min_doc_freq).withColumn("idf", idf)


def _count_terms_in_batches(terms: DataFrame, corpus_bytes: int) -> DataFrame:
    """Compute ``(term, doc_freq)`` from a DataFrame with one ``term`` per row.

    Most n-grams are rare, so a plain aggregation barely reduces the data, and spills and shuffles it row by row.
    Instead, this counts one bounded batch at a time and shuffles the partial counts as sorted, compressed blocks.
    """
    spark = terms.sparkSession
    num_partitions = max(
        math.ceil(corpus_bytes / (2 * TASK_BYTES)),
        spark.sparkContext.defaultParallelism,
    )
    batch_size = 4 * TASK_ROWS.of(spark)

    def serialize_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_as_tables(batches, batch_size):
            counts = batch.group_by(["part", "term"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            for partition_id, partition_counts in split_by(counts, "part"):
                block = pa.array(
                    [serialize_table(partition_counts.sort_by("term"), "zstd")]
                )
                yield pa.record_batch(
                    {"part": pa.array([partition_id], pa.int32()), "parcel": block}
                )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        counts = pa.concat_tables(map(unpack, blocks["parcel"])).group_by(
            "term", use_threads=False
        )
        return counts.aggregate([("count_all", "sum")]).rename_columns(
            {"count_all_sum": "doc_freq"}
        )

    partials = terms.withColumn(
        "part", F.pmod(F.hash("term"), num_partitions)
    ).mapInArrow(serialize_partial_counts, "part int, parcel binary")
    return (
        partials.repartitionById(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(merge_counts, "term string, doc_freq bigint")
    )


def term_matrix(
    corpus: DataFrame, key: str, min_doc_freq: int = 1, indexed: bool = False
) -> DataFrame:
    """Build the document-term matrix as ``(key, term, count, doc_freq, idf)`` rows.

    With ``indexed``, also add ``term_index``, the term's zero-based index in the sorted vocabulary.
    """
    documents = materialize(corpus.select(key, "terms"))
    vocabulary = build_vocabulary(documents, min_doc_freq)
    entries = documents.frame.select(key, F.inline("terms")).withColumn(
        "count", F.col("count").cast("bigint")
    )
    return _join_vocabulary(
        entries,
        (
            with_row_number(vocabulary, ["term"], "term_index")
            if indexed
            else materialize(vocabulary)
        ),
    )


def tfidf_matrix(corpus: DataFrame, key: str, min_doc_freq: int = 1) -> DataFrame:
    """Build the TF-IDF matrix as ``(key, term, weight)`` rows, L2-normalized per document."""
    documents = materialize(corpus.select(key, "terms"))
    vocabulary = materialize(build_vocabulary(documents, min_doc_freq))
    if vocabulary.broadcastable:
        return documents.frame.select(
            key, F.inline(_vectorize_with_lookup("terms", vocabulary, use_idf=True))
        )
    entries = _join_vocabulary(
        documents.frame.select(key, F.inline("terms")), vocabulary
    )
    unnormalized = entries.select(
        key, "term", (F.col("count") * F.col("idf")).alias("weight")
    )
    weight = F.col("weight")
    # Compute the norms with map-side aggregation and join them back. A window would shuffle and sort every entry.
    norms = materialize(
        unnormalized.groupBy(F.col(key).alias("_text")).agg(
            F.sqrt(F.sum(weight * weight)).alias("_length")
        )
    )
    hinted_norms = norms.frame.hint(
        "broadcast" if norms.broadcastable else choose_shuffle_hint(norms)
    )
    with_norms = unnormalized.join(hinted_norms, F.col(key).eqNullSafe(F.col("_text")))
    return with_norms.select(key, "term", (weight / F.col("_length")).alias("weight"))


def count_vector(terms: Column | str) -> Column:
    """Convert term counts to a sparse vector without a vocabulary. Longer terms come first, as they tend to be rarer."""
    by_length = F.sort_array(
        F.transform(
            terms,
            lambda entry: F.struct(-F.length(entry["term"]), entry.alias("entry")),
        )
    )
    return F.transform(
        by_length["entry"],
        lambda entry: _term_weight_struct(entry["term"], entry["count"].cast("double")),
    )


def vectorize_terms(
    corpus: DataFrame, key: str, vocabulary: SizedFrame, use_idf: bool = True
) -> DataFrame:
    """Replace ``terms`` with a sparse ``vector`` over ``vocabulary``, with the rarest terms first.

    With ``use_idf``, the weights are L2-normalized TF-IDF; otherwise they are raw counts.
    """
    passthrough_cols = [name for name in corpus.columns if name not in (key, "terms")]
    if vocabulary.broadcastable:
        vector = _vectorize_with_lookup("terms", vocabulary, use_idf).alias("vector")
        return corpus.withColumn("terms", optimization_barrier("terms")).select(
            key, *passthrough_cols, vector
        )

    exploded = corpus.select(
        key, *passthrough_cols, F.posexplode_outer("terms").alias("_at", "_entry")
    )
    # Passthrough columns may be large, so shuffle them only with each document's first entry.
    payload = F.when(F.coalesce("_at", F.lit(0)) == 0, F.struct(key, *passthrough_cols))
    entries = _join_vocabulary(
        exploded.select(key, payload.alias("_row"), "_entry.*"), vocabulary, "left"
    )

    weight = F.col("count") * (F.col("idf") if use_idf else 1.0)
    entry = F.when(
        F.isnotnull("doc_freq"), F.struct("doc_freq", "term", weight.alias("weight"))
    )
    documents = entries.groupBy(key).agg(
        F.collect_list("_row")[0].alias("_row"), F.collect_list(entry).alias("_entries")
    )

    def normalize(sorted_entries: Column) -> Column:
        vector_norm = norm(sorted_entries["weight"]) if use_idf else F.lit(1.0)
        return let(
            vector_norm,
            lambda divisor: F.transform(
                sorted_entries,
                lambda x: _term_weight_struct(x["term"], x["weight"] / divisor),
            ),
        )

    return documents.select(
        "_row.*", let(F.sort_array("_entries"), normalize).alias("vector")
    )


def _term_weight_struct(term: Column, weight: Column) -> Column:
    return F.struct(term.alias("term"), weight.alias("weight"))


def _vectorize_with_lookup(
    terms_col: str, vocabulary: SizedFrame, use_idf: bool
) -> Column:
    """Build sparse vectors from a broadcastable vocabulary. Unlike a join, this avoids regrouping by document."""
    sorted_vocab = vocabulary.frame.toArrow().sort_by(
        [("doc_freq", "ascending"), ("term", "ascending")]
    )
    sc = vocabulary.frame.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(
        (to_contiguous_array(sorted_vocab["term"]), sorted_vocab["idf"].to_numpy())
    )

    @arrow_batch_udf("array<struct<term: string, weight: double>>")
    def vectorize(term_lists: pa.Array) -> pa.Array:
        vocab_terms, idf = broadcast_vocab.value
        row_ids, entries = flatten(term_lists)
        batch_terms, counts = entries.flatten()
        term_ids = index_in(batch_terms, vocab_terms)
        matched_indices = np.flatnonzero(term_ids >= 0)
        matched_indices = matched_indices[
            np.argsort(
                row_ids[matched_indices] * len(vocab_terms) + term_ids[matched_indices]
            )
        ]
        row_ids = row_ids[matched_indices]
        weights = counts.to_numpy()[matched_indices].astype(np.float64)
        if use_idf:
            weights *= idf[term_ids[matched_indices]]
            weights /= np.sqrt(np.bincount(row_ids, weights * weights))[row_ids]
        weighted_terms = pa.StructArray.from_arrays(
            [batch_terms.take(matched_indices), weights], ["term", "weight"]
        )
        return to_list_array(
            weighted_terms, np.bincount(row_ids, minlength=len(term_lists))
        )

    return vectorize(terms_col)


def _join_vocabulary(
    entries: DataFrame, vocabulary: SizedFrame, how: str = "inner"
) -> DataFrame:
    return partial_broadcast_join(entries, vocabulary, "term", "doc_freq", how)
