"""Text matching jobs that read from and write to warehouse tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.runtime import measure, spread
from shelfkin.search.representations import Representation
from shelfkin.search.rules import MatchRule
from shelfkin.search.texts import (
    pair_scores,
    join_text_pairs,
    top_matches,
    with_matched_text,
)
from shelfkin.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextTable:
    """A table name or path, with the names of its unique key column and its text column."""

    name: str
    key: str
    text: str

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.name).select(self.key, self.text).toDF("id", "text")


def match_tables(
    warehouse: Warehouse,
    left: TextTable,
    right: TextTable | None,
    output_table: str,
    method: Representation,
    rule: MatchRule = MatchRule(),
    output_format: str = "parquet",
) -> Table:
    """Overwrite the output table with the top matches in ``right`` for each text in ``left``.

    The output schema is ``(query_id, match_rank, match_id, text, score)``. If ``right`` is None, ``left`` is matched
    against itself, excluding self-matches. Null texts are dropped. An unmatched text gets one row with rank 0.
    """
    table = warehouse.table(output_table)
    queries = left.read(warehouse).dropna()
    corpus = right.read(warehouse).dropna() if right else queries
    matches = top_matches(
        spread(queries), spread(corpus) if right else None, method, rule
    )
    query_ids = queries.select(F.col("id").alias("query_id"))
    result_df = query_ids.join(
        with_matched_text(matches, measure(corpus)).hint("merge"), "query_id", "left"
    )
    table.replace(result_df.fillna({"match_rank": 0}), file_format=output_format)
    log.info("Replaced table %s", table.name)
    return table


def score_aligned_tables(
    warehouse: Warehouse,
    left: TextTable,
    right: TextTable,
    output_table: str,
    method: Representation,
    metric: str = "cosine",
    output_format: str = "parquet",
) -> Table:
    """Join two tables by key, score each text pair, and overwrite the output table with ``(id, score)``.

    Both tables must contain the same keys.
    """
    table = warehouse.table(output_table)
    pairs = join_text_pairs(left.read(warehouse), right.read(warehouse))
    table.replace(pair_scores(pairs, method, metric), file_format=output_format)
    log.info("Replaced table %s", table.name)
    return table
