"""Tests for text cleaning and tokenization. The malformed markup, URLs and email addresses are synthetic test data."""

import time
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from shelfkin.functions import text
from shelfkin.plans import inputs_sql
from shelfkin.runtime import create_local_dataframe
from shelfkin.sources.stop_words import (
    DEFAULT_STOP_WORDS,
    MAX_INLINE_WORDS,
    spark_stop_words,
    build_stop_list,
    tokenized,
)

FRAGMENTS = [
    *"ab.Z9<>&;-_/@?^+()' \t\n\r\x1c\x85\xa0　​é你٣İK😀",
    "&quot",
    "&nbsp",
    "http://",
    ".com",
]
MESSY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=40,
    max_size=60,
)


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("raw", "tokens"),
    [
        ("WHITE HANGING T-LIGHT HOLDER ", ["white", "hanging", "light", "holder"]),
        ("red\nmug", ["redmug"]),
        ("red mug.\nBlue cup", ["red", "cup"]),
        ("mail nobody@shop.example today", ["mail", "today"]),
        ("M.O.P 2.55 (new)?", ["m.o.p", "2.55", "(new)?"]),
        ("red&nbsp;mug", ["red", "mug"]),
        ("<script>var x</script> 100源 ¥你好!", ["var", "100源", "你好"]),
        ("café mug", ["caf", "mug"]),
        ("red\tmug", ["red\tmug"]),
        ("red red mug", ["red", "red", "mug"]),
        ("!!!", [""]),
        ("The A", []),
        (None, None),
    ],
)
def test_tokenize(spark, raw, tokens):
    assert evaluate_expression(
        spark, text.tokenize("value", DEFAULT_STOP_WORDS), [raw]
    ) == [tokens]


@pytest.mark.parametrize("keep_spaces", [True, False])
@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(MESSY_TEXTS)
def test_clean_text_matches_reference_sql(spark, keep_spaces, texts):
    expected = (
        duckdb.from_arrow(pa.table({"raw": texts}))
        .select(inputs_sql.normalize_text("raw", keep_spaces))
        .fetchall()
    )
    assert evaluate_expression(spark, text.clean_text("value", keep_spaces), texts) == [
        row[0] for row in expected
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(MESSY_TEXTS)
def test_extract_ascii_words_matches_mllib_tokenizer(spark, texts):
    tokenizer = RegexTokenizer(
        inputCol="value", outputCol="words", gaps=False, pattern=r"\w+"
    )
    tokenized_df = tokenizer.transform(
        create_local_dataframe(spark, [(value,) for value in texts], "value string")
    )
    assert tokenized_df.where(
        F.col("words") != text.extract_ascii_words("value")
    ).isEmpty()


def test_clean_text_runs_in_linear_time_on_pathological_input(spark):
    start_time = time.monotonic()
    lengths = evaluate_expression(
        spark,
        F.length(text.clean_text("value")),
        ["a" * 10**6, "<" * 10**6, "1." * 10**6, " " * 10**6 + "x"],
    )
    assert lengths == [10**6, 0, 2 * 10**6, 1]
    assert time.monotonic() - start_time < 60


def test_ngrams_handles_arrays_shorter_than_n(spark):
    token_lists = [[], ["a"], ["a", "b", "c"], None]
    assert evaluate_expression(
        spark, text.ngrams("value", 2, 3), token_lists, "array<string>"
    ) == [[], [], ["a b", "b c", "a b c"], None]
    with pytest.raises(ValueError, match="n-gram"):
        text.ngrams("value", 2, 1)


def test_tally_counts_token_occurrences_per_row(spark):
    token_lists = [[], [""], ["b", "a", "b", "", "b", "你"]]
    token_counts = evaluate_expression(
        spark, text.tally("value"), token_lists, "array<string>"
    )
    assert [[tuple(entry) for entry in row] for row in token_counts] == [
        sorted(Counter(tokens).items()) for tokens in token_lists
    ]


def test_builds_and_applies_stop_word_lists(spark):
    stop_words_df = create_local_dataframe(
        spark, [("a",), ("a",), (None,), ("B ",)], "stopword string"
    )
    assert build_stop_list(stop_words_df, ["extra"]) == {"a", "B ", "extra"}
    assert len(DEFAULT_STOP_WORDS) == 149
    assert spark_stop_words() == set(inputs_sql.SPARK_STOP_WORDS)
    large_stop_list = build_stop_list(
        spark.range(MAX_INLINE_WORDS.default + 1).selectExpr("string(id) AS stopword"),
        ["extra"],
    )
    df = create_local_dataframe(
        spark, [("mug 7 extra 20000 mug 20001",)], "body string"
    )
    assert tokenized(df, "tokens", "body", large_stop_list).first().tokens == [
        "mug",
        "mug",
        "20001",
    ]
