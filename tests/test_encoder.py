"""Compare batched encoding with running the same model on one window at a time."""

from dataclasses import replace
from itertools import batched

import numpy as np
import onnxruntime
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfkin.plans.embeddings import encode_texts
from shelfkin.plans.inputs import Inputs
from shelfkin.plans.matching import encoder_pair_similarity
from shelfkin.runtime import create_local_dataframe
from shelfkin.search.index import SearchIndex
from shelfkin.search.representations import representation
from tests.comparison import collect_sorted_rows

TEXTS = ["red mug with a white metal lid, and a glass lantern", "", "mug", "mug"]


@pytest.fixture(scope="module")
def encoder(spark, tiny_dir):
    return replace(Inputs(spark, tiny_dir).encoder, max_tokens=6)


@pytest.fixture(scope="module")
def windows(encoder):
    """Return the tokens and hidden states of each window, grouped by text."""
    onnx_session = onnxruntime.InferenceSession(encoder.model)
    tokenizer = Tokenizer.from_buffer(encoder.tokenizer)

    def encode_window(window_tokens):
        tokens = ["[CLS]", *window_tokens, "[SEP]"]
        ids = np.array([list(map(tokenizer.token_to_id, tokens))])
        return (
            tokens,
            onnx_session.run(
                None, {"input_ids": ids, "attention_mask": np.ones_like(ids)}
            )[0][0],
        )

    return [
        list(
            map(
                encode_window,
                list(batched(tokenizer.encode(text).tokens[1:-1], 4)) or [()],
            )
        )
        for text in TEXTS
    ]


@pytest.fixture
def texts(spark):
    return create_local_dataframe(
        spark, enumerate([*TEXTS, None]), "id bigint, text string"
    ).coalesce(1)


def test_long_texts_are_encoded_in_windows_without_truncation(encoder, windows, texts):
    rows = collect_sorted_rows(encoder.token_states(texts, "id", F.col("text")))
    for text_id, text_windows in enumerate(windows):
        _, positions, tokens, states = zip(*(row for row in rows if row[0] == text_id))
        assert list(zip(positions, tokens)) == list(
            enumerate(
                token for window_tokens, _ in text_windows for token in window_tokens
            )
        )
        assert np.array(states) == pytest.approx(
            np.concatenate([window_states for _, window_states in text_windows]),
            abs=1e-4,
        )


@pytest.mark.parametrize(
    ("pooling", "part"), [("first", slice(1)), ("mean", slice(None))]
)
def test_pooling_covers_every_window(encoder, windows, texts, pooling, part):
    *vectors, null_text_vector = (
        row[2]
        for row in collect_sorted_rows(
            replace(encoder, pooling=pooling).embed(texts, F.col("text"))
        )
    )
    expected = [
        np.concatenate([states[part] for _, states in text_windows]).mean(axis=0)
        for text_windows in windows
    ]
    assert (
        np.array(vectors) == pytest.approx(np.array(expected), abs=1e-4)
        and null_text_vector is None
    )


def test_encoder_index_can_be_reopened(warehouse, encoder, texts):
    SearchIndex(warehouse.table("texts")).append(
        texts, representation("encoder", encoder=encoder)
    )
    matches_df = SearchIndex(warehouse.table("texts")).search(
        texts.withColumn("text", F.upper("text")), 1, columns=["id"]
    )
    assert collect_sorted_rows(matches_df) == [
        (0, 1, 0, 1),
        (1, 1, 1, 1),
        (2, 1, 2, 1),
        (3, 1, 2, 1),
    ]


def test_every_listing_is_encoded(spark, tiny_dir):
    rows = encode_texts(spark, tiny_dir).collect()
    assert len(rows) == Inputs(spark, tiny_dir).listings().count()
    assert all(
        row.token_count >= 2 and np.isfinite([row.first_vector, row.mean_vector]).all()
        for row in rows
    )


def test_pair_score_is_null_only_when_either_text_is_null(spark, tiny_dir):
    pairs_df = Inputs(spark, tiny_dir).table("text_pairs")
    rows = pairs_df.join(encoder_pair_similarity(spark, tiny_dir), "pair_id").collect()
    assert len(rows) == pairs_df.count()
    assert all(
        (row.score is None) == (None in (row.left_text, row.right_text)) for row in rows
    )
    assert {
        round(row.score, 6)
        for row in rows
        if row.left_text and row.left_text == row.right_text
    } == {1}
