import random

import pytest

from shelfkin.llm.exact_dedup import split_into_chunks, flag_exact_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    PYTHON_STAGE_PATTERN,
    assert_clashing_columns_survive,
    make_documents_df,
    prose,
    with_clashing_columns,
)


def test_chunking_is_lossless_and_stable_after_insertion(spark):
    text = prose(random.Random(0), 5000)
    texts = [text, f"inserted {text}", "x" * 5000, "..\n\n🕯.\r", "", None]
    actual = [
        chunks
        for _, chunks in collect_sorted_rows(
            make_documents_df(spark, enumerate(texts)).select(
                "doc_id", split_into_chunks("text")
            )
        )
    ]
    assert ["".join(chunks) for chunks in actual] == [text or "" for text in texts]
    assert len(actual[0]) > 15 and len(set(actual[0]) - set(actual[1])) <= 2


@pytest.mark.parametrize(
    "digest_bits", [64, 1], ids=["distinct digests", "colliding digests"]
)
def test_duplicate_groups_match_full_text_comparison(spark, either_size, digest_bits):
    rng = random.Random(1)
    long_text = prose(rng, 60_000)
    texts = [
        "".join(rng.choices(["One.", "Two.", "one.", "\n"], k=rng.randint(1, 4)))
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        " ",
        "é",
        "e\u0301",
        long_text,
        long_text,
        f"{long_text}!",
        *["copied"] * 100,
    ]
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(groups)
    ]
    flagged_df = flag_exact_duplicates(
        make_documents_df(spark, enumerate(texts)),
        sentences_per_chunk=2,
        digest_bits=digest_bits,
    )
    assert collect_sorted_rows(flagged_df.drop("text")) == expected


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark, plans_of):
    rows = [(None, "a"), (None, "b"), (1, "a"), (1, "a"), (1, "c")]
    flagged_df = flag_exact_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
            "*", "'theirs' AS kept"
        )
    )
    expected = [
        (None, 1, 3, False),
        (None, None, 1, True),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (1, 1, 1, True),
    ]
    actual = collect_sorted_rows(
        flagged_df.select("doc_id", "text", "keep_id", "group_size", "kept")
    )
    assert [(row[0], *row[2:]) for row in actual] == expected
    assert_clashing_columns_survive(flagged_df)
    assert not PYTHON_STAGE_PATTERN.search(plans_of(flagged_df))


def test_handles_empty_input(spark):
    assert flag_exact_duplicates(make_documents_df(spark, [])).collect() == []
