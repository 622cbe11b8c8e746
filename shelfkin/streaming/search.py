"""Streaming jobs for indexing texts and answering search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfkin.runtime import materialize
from shelfkin.search.index import SearchIndex
from shelfkin.search.representations import Representation
from shelfkin.sources.tables import Table
from shelfkin.streaming.runner import Batch, StreamRun, without_resent


def index_text_stream(
    texts_df: DataFrame,
    index: SearchIndex,
    representation: Representation,
    run: StreamRun,
    metric: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of ``(id, text)`` rows to an index, which stays searchable throughout."""

    def append_batch(batch: Batch) -> None:
        if not batch.is_in(index.table):
            index.append(batch.rows, representation, metric, properties=batch.receipt)

    return run.start(texts_df, append_batch)


def answer_query_stream(
    queries_df: DataFrame,
    index: SearchIndex,
    table: Table,
    run: StreamRun,
    limit: int | None = 3,
    threshold: float | None = 0.8,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Append ``(query_id, asked_at, match_rank, id, score)`` for rows of ``(query_id, asked_at, query_text)``.

    Queries are deduplicated by ``query_id``. By default every id stays in state; ``max_lateness`` lets old ids expire.
    """
    deduped_df = without_resent(
        queries_df.where(F.isnotnull("query_text")),
        ["query_id"],
        "asked_at",
        max_lateness,
    )

    def answer_batch(batch: Batch) -> None:
        # Materialize replayed batches too: their ids only reach the state store when the batch is consumed.
        batch_queries = materialize(
            batch.rows.select(
                F.struct("query_id", "asked_at").alias("id"),
                F.col("query_text").alias("text"),
            )
        )
        if not batch.is_in(table):
            matches_df = index.search(
                batch_queries.frame, limit, threshold, columns=["id"]
            )
            table.append(
                matches_df.select("query_id.*", "match_rank", "id", "score"),
                batch.receipt,
            )

    return run.start(deduped_df, answer_batch)
