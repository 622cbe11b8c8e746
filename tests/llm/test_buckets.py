"""Test hash bucket collision detection against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from shelfkin.llm.buckets import LARGE_BUCKET_THRESHOLD, find_bucket_collisions
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows

ITEMS_SCHEMA = "label bigint, keys array<int>"


def compute_expected_buckets(items):
    labels_by_bucket = defaultdict(list)
    for label, keys in items:
        for table_index, key in enumerate(keys or []):
            labels_by_bucket[key ^ table_index << 32].append(label)
    collisions = (
        (bucket, labels)
        for bucket, labels in labels_by_bucket.items()
        if len(labels) > 1
    )
    return sorted(
        (bucket, label, min(labels), len(labels))
        for bucket, labels in collisions
        for label in labels
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_returns_all_members_of_small_and_large_buckets(spark, either_size, partitions):
    items = [
        (
            100 - n,
            [
                -n,
                n // 2,
                n // LARGE_BUCKET_THRESHOLD,
                n // (LARGE_BUCKET_THRESHOLD + 1),
                n % 3 and n,
                -1,
            ],
        )
        for n in range(7 * LARGE_BUCKET_THRESHOLD + 3)
    ]
    items += [(500, []), (501, None)]
    result_df = find_bucket_collisions(
        create_local_dataframe(spark, items, ITEMS_SCHEMA).repartition(partitions),
        len(items),
    )
    assert collect_sorted_rows(result_df) == compute_expected_buckets(items)


@pytest.mark.parametrize(
    "items",
    [[], [(1, [1, 2]), (2, [2, 1])]],
    ids=["no items", "equal keys in other tables"],
)
def test_returns_no_rows_without_collisions(spark, items):
    assert (
        collect_sorted_rows(
            find_bucket_collisions(
                create_local_dataframe(spark, items, ITEMS_SCHEMA), len(items)
            )
        )
        == []
    )
