import re

import numpy as np
from shelfkin.jobs.products import explode_matches, store_similar_products
from shelfkin.search.recommend import (
    SIMILAR_ITEMS,
    candidates,
    recommend,
    refresh_similar_items,
)
from tests.comparison import collect_sorted_rows
from tests.test_neighbours import brute_force_search, dense


def test_incremental_refresh_detects_changed_products_without_shuffling_vectors(
    spark, warehouse, shuffled_bytes, monkeypatch, capsys
):
    points = np.random.default_rng(0).normal(size=(200, 1000))
    table = warehouse.table("similar")

    def store_and_measure_shuffle():
        products_df = dense(spark, points).repartition(
            spark.sparkContext.defaultParallelism
        )
        products_df = products_df.toDF("stock_code", "prediction").localCheckpoint()
        bytes_before = shuffled_bytes()
        store_similar_products(table, products_df, incremental=True)
        return shuffled_bytes() - bytes_before

    def explain_and_refresh(old_matches, items, changed, rule):
        changed.explain("formatted")
        return refresh_similar_items(old_matches, items, changed, rule)

    monkeypatch.setattr(
        "shelfkin.jobs.products.refresh_similar_items", explain_and_refresh
    )
    store_and_measure_shuffle()
    points[7, -1] += 30
    refresh_bytes = store_and_measure_shuffle()
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not re.search(
        "vector#|prediction#", "".join(exchange_inputs)
    )
    assert refresh_bytes < points.nbytes / 2
    assert collect_sorted_rows(explode_matches(table.read())) == brute_force_search(
        points, points, SIMILAR_ITEMS
    )
