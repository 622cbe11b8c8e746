import numpy as np
import pytest

from shelfkin.operators.pooling import mean_item_vectors
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.conftest import NO_COALESCE_CONF, session_settings


def test_vectors_are_not_shuffled_per_purchase(spark, as_if_large, shuffled_bytes):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 100))
    baskets = rng.integers(200, size=(400, 45))
    items_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "item bigint, vector array<double>"
    )
    purchases = [
        (key, item) for key, basket in enumerate(baskets.tolist()) for item in basket
    ]
    expected = vectors[baskets].mean(axis=1)
    with session_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "24"}
    ):
        means_df = mean_item_vectors(
            create_local_dataframe(spark, purchases, "key bigint, item bigint"),
            ["key"],
            "item",
            items_df,
        )
        assert np.array(
            [row[-1] for row in collect_sorted_rows(means_df)]
        ) == pytest.approx(expected, abs=1e-12)
    assert shuffled_bytes() < 10 * expected.nbytes


def test_handles_nulls_unknown_items_and_duplicate_item_keys(spark, either_size):
    item_vectors = [
        ("a", [2.0, None]),
        ("b", [0.0, 4.0]),
        ("b", [4.0, 4.0]),
        ("c", None),
        (None, [9.0, 9.0]),
    ]
    purchases = [
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (1, None),
        (1, "z"),
        (2, "a"),
        (2, "z"),
    ]
    items_df = create_local_dataframe(
        spark, item_vectors, "item string, vector array<double>"
    )
    means_df = mean_item_vectors(
        create_local_dataframe(spark, purchases, "key int, item string"),
        ["key"],
        "item",
        items_df,
    )
    expected = {None: (4, 4, [2.0, 2.0]), 1: (3, 0, None), 2: (2, 1, [2.0, 0.0])}
    assert {row[0]: row[1:] for row in means_df.collect()} == expected
