"""Job for refreshing a feature table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from shelfkin.features.definition import FeatureDefinition
from shelfkin.features.store import upsert
from shelfkin.functions.times import TimestampLike
from shelfkin.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def write_features(
    warehouse: Warehouse,
    input_path: str,
    output_table: str,
    definition: FeatureDefinition,
    *,
    keys: Sequence[str] | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    input_format: str = "parquet",
) -> Table:
    """Compute features for a date range, or for all input, and upsert them into a table.

    The definition provides the time column and the default key columns; ``keys`` overrides the latter. The database
    and the table are created if they do not exist. The job is idempotent.
    """
    table, key = warehouse.table(output_table), definition.key
    if keys:
        key = replace(key, columns=tuple(name for name in keys if name != key.time))
    upsert(
        table,
        definition.over(warehouse.read(input_path, input_format), start, end),
        key,
    )
    log.info("Merged features into %s", table.name)
    return table
