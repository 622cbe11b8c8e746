import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfkin.llm import queries
from shelfkin.llm.batches import random_uint64
from shelfkin.llm.pieces import decode, encode, sample_segmentations
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents_df,
    prose,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "\n\t\r\x00",
    "a\u2581b \u2581",
    "<s></s><unk><0x41>",
    "é e\u0301 你好 🕯 \ufffd",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.piece_vocabulary()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )


def sample(vocabulary, texts, alpha=0.5):
    seeds = random_uint64(0, len(texts))
    return sample_segmentations(
        vocabulary, pa.array(texts, pa.string()), seeds, alpha
    ).to_pylist()


def enumerate_segmentations(model, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if not model.is_unknown(piece_id := model.piece_to_id(text[:length])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(model, text[length:])
            )


@pytest.mark.parametrize("alpha", [0, 0.1, 0.5])
def test_sampled_segmentations_match_exact_probabilities(vocabulary, model, alpha):
    paths = list(enumerate_segmentations(model, "▁then▁é"))
    weights = np.array(
        [
            math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
            for path in paths
        ]
    )
    counts = Counter(map(tuple, sample(vocabulary, ["then é"] * 40_000, alpha)))
    assert counts.keys() <= set(paths) and len(paths) > 20
    assert [counts[path] / 40_000 for path in paths] == pytest.approx(
        weights / weights.sum(), abs=0.008
    )


def test_repeated_words_are_sampled_independently(vocabulary, model):
    (ids,) = sample(vocabulary, ["information " * 200], alpha=0.1)
    assert len(set("|".join(map(model.id_to_piece, ids)).split("▁"))) > 20


@given(
    st.lists(
        st.text() | st.text("ab \n\u2581") | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=5,
    )
)
@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
def test_any_text_round_trips_through_sentencepiece_decoder(vocabulary, model, texts):
    assert [model.decode(ids) for ids in sample(vocabulary, texts)] == texts


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [None, *EDGE_CASE_TEXTS, prose(random.Random(0), 400_000), "a" * 20_000]
    rows = [*enumerate(texts), (None, "no id"), (2, " ")]
    encoded_df = encode(
        with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
            "*", "0 AS Piece_Ids"
        ),
        vocabulary,
    )
    actual = collect_sorted_rows(
        encoded_df.select(
            "doc_id", decode("piece_ids", vocabulary), "lossless", "piece_ids"
        )
    )
    assert Counter(row[:3] for row in actual) == Counter((*row, True) for row in rows)
    assert [row[3] for row in actual[1:3]] == [None, []]
    assert_clashing_columns_survive(encoded_df)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    text = prose(random.Random(1), 200)
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (2, text), (3, "other words before and after")]
    )

    def collect_piece_ids(df, seed=0):
        return [
            ids
            for _, ids in collect_sorted_rows(
                encode(df, vocabulary, seed=seed).select("doc_id", "piece_ids")
            )
        ]

    first, duplicate, second, _ = baseline = collect_piece_ids(docs_df.coalesce(1))
    assert first == duplicate != second
    assert (
        collect_piece_ids(docs_df.repartition(4))
        == baseline
        != collect_piece_ids(docs_df, seed=1)
    )


def test_decode_skips_non_text_ids_and_replaces_invalid_utf8(spark, vocabulary, model):
    ids = [
        model.bos_id(),
        *model.encode("ok"),
        None,
        -1,
        10**6,
        model.piece_to_id("<0xFF>"),
    ]
    assert collect_sorted_rows(
        create_local_dataframe(spark, [(ids,)], "ids array<int>").select(
            decode("ids", vocabulary)
        )
    ) == [("ok\ufffd",)]


def test_encode_handles_empty_input_and_does_not_shuffle(spark, vocabulary, plans_of):
    assert encode(make_documents_df(spark, []), vocabulary).collect() == []
    assert "Exchange" not in plans_of(
        encode(make_documents_df(spark, [(1, "a")]), vocabulary)
    )
