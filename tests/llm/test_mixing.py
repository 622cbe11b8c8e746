import math
import random
from collections import Counter

import pytest

from shelfkin.llm.documents import word_count
from shelfkin.llm.mixing import cyclic_weights, mix_sources, replicate_documents
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    PYTHON_STAGE_PATTERN,
    assert_clashing_columns_survive,
    make_documents_df,
    with_clashing_columns,
)


def make_doc_sizes_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, source string, size bigint"
    )


def make_weights_df(spark, weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def compute_capped_targets(sizes, weights):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if weights[source] * scale > 3 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: weights[source] * scale for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def make_skewed_rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 2000
        + ["mid"] * 500
        + [None] * 330
        + ["small"] * 120
        + ["tiny"] * 3
        + ["unwanted"] * 20
    )
    return [
        (doc_id, source, int(rng.lognormvariate(5, 1)) + 1)
        for doc_id, source in enumerate(sources)
    ]


def test_assigns_weights_to_sources_in_code_point_order(spark):
    docs_df = make_doc_sizes_df(
        spark,
        [
            (0, source, 1)
            for source in ("b", None, "B", "src10", "src2", "b", "😀", "\uffee")
        ],
    )
    expected = {"B": 1, "b": 2, "src10": 3, "src2": 1, "\uffee": 2, "😀": 3, None: 1}
    assert dict(collect_sorted_rows(cyclic_weights(docs_df, (1, 2, 3)))) == expected


def test_exponentially_tilted_rates_and_copies_meet_capped_targets(spark, either_size):
    weights = {"hot": 0.2, "mid": 2, None: 2, "small": 1, "tiny": 3}
    mixed_rows = mix_sources(
        make_doc_sizes_df(spark, make_skewed_rows()),
        make_weights_df(spark, weights),
        "size",
    ).collect()
    rows_by_source = {
        source: [row for row in mixed_rows if row.source == source]
        for source in (*weights, "unwanted")
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(
        sizes, weights | {"unwanted": 0}
    ).items():
        rows = rows_by_source[source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-6, abs=0.5
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-300 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert sum(row.copies for row in mixed_rows) == pytest.approx(
        sum(row.rate for row in mixed_rows), rel=0.03
    )


def test_mixing_is_deterministic_and_uses_no_python_udfs(spark, plans_of):
    docs_df = make_doc_sizes_df(spark, make_skewed_rows())
    weights_df = cyclic_weights(docs_df, (1, 2, 3))
    first_df, second_df = (
        mix_sources(df, weights_df, "size") for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted_rows(
        first_df.select("doc_id", "copies")
    ) == collect_sorted_rows(second_df.select("doc_id", "copies"))
    assert not PYTHON_STAGE_PATTERN.search(plans_of(first_df))


def test_replication_handles_edge_case_rows_and_preserves_schema(spark):
    short_rows = [(None, "a b", None), (1, "c", None), (1, "c", None)]
    empty_text_rows = [(2, None, "long"), (3, "", "empty")]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [*short_rows, *empty_text_rows, (4, "w " * 500_000, "long")],
            "source string",
        )
    )
    docs_df = docs_df.selectExpr("*", "'theirs' AS copies")
    mixed_df = replicate_documents(
        docs_df, cyclic_weights(docs_df, [1]), word_count("text")
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        None: 3,
        1: 6,
        2: 1,
        3: 1,
        4: 1,
    }
    assert mixed_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_clashing_columns_survive(mixed_df)


def test_caps_at_max_copies_when_budget_exceeds_capacity(spark):
    docs_df = make_doc_sizes_df(
        spark, [(1, "a", 5), (2, "b", 7), (3, "b", None), (4, "b", -2)]
    )
    mixed_df = mix_sources(
        docs_df,
        make_weights_df(spark, {"a": 1, "b": 1}),
        "size",
        budget=9,
        max_copies=5,
    )
    assert collect_sorted_rows(mixed_df.select("doc_id", "target", "copies")) == [
        (1, 25, 5),
        (2, 35, 5),
        (3, 35, 1),
        (4, 35, 1),
    ]


def test_handles_empty_input(spark):
    docs_df = make_doc_sizes_df(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, (1, 2)), "size").collect() == []
