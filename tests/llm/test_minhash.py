import random
from fractions import Fraction

import numpy as np
import pytest

from shelfkin.llm import linking
from shelfkin.llm.batches import random_uint64
from shelfkin.llm.linking import BLOCK_ITEMS
from shelfkin.llm.minhash import (
    NearDuplicateRule,
    circulant_signatures,
    drop_near_duplicates,
    flag_near_duplicates,
)
from tests.comparison import collect_sorted_rows
from tests.conftest import LARGE_INPUT_CONF, session_settings
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents_df,
    replace_random_words,
    brute_force_components,
    prose,
    with_clashing_columns,
    tokenize,
)


def brute_force_deduplicate(texts, rule):
    def get_shingles(text):
        words = [word.encode().lower() for word in tokenize(text)]
        starts = range(max(len(words) - rule.shingle_words + 1, 1))
        return {
            tuple(words[start : start + rule.shingle_words]) for start in starts
        } - {()}

    sets = [get_shingles(text) for text in texts]
    threshold = Fraction(str(rule.threshold))
    roots = brute_force_components(
        list(range(len(texts))),
        lambda a, b: sets[a]
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]),
    )
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_texts(rng):
    """Generate variants of one text, an edit chain with dissimilar ends, exact copies, and texts sharing a prefix."""
    base_text = prose(rng, 150)
    shared_prefix = prose(rng, 90)
    chain = [prose(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(90)]
        + chain
        + [prose(rng, 40)] * 70
    )
    texts += [f"{shared_prefix} {prose(rng, rng.randint(3, 30))}" for _ in range(40)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("rule", "settings"),
    [
        pytest.param(NearDuplicateRule(), {}, id="one tile per pool"),
        pytest.param(
            NearDuplicateRule(3, 0.85), {BLOCK_ITEMS.key: "6"}, id="crowded pools"
        ),
        pytest.param(
            NearDuplicateRule(),
            {BLOCK_ITEMS.key: "4", **LARGE_INPUT_CONF},
            id="nothing broadcast",
        ),
    ],
)
def test_components_match_brute_force(spark, rule, settings):
    texts = make_near_duplicate_texts(random.Random(0))
    with session_settings(spark, settings):
        assert collect_sorted_rows(
            flag_near_duplicates(make_documents_df(spark, enumerate(texts)), rule)
        ) == brute_force_deduplicate(texts, rule)


def test_skips_pairwise_block_comparison_for_texts_sharing_only_a_prefix(
    spark, monkeypatch
):
    rng = random.Random(2)
    calls = []
    original_fn = linking._confirmed_links
    shared_prefix = prose(rng, 100)
    texts = [f"{shared_prefix} {prose(rng, 30)}" for _ in range(150)]
    monkeypatch.setattr(
        linking,
        "_confirmed_links",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    with session_settings(spark, {BLOCK_ITEMS.key: "4"}):
        assert all(
            row.kept
            for row in flag_near_duplicates(
                make_documents_df(spark, enumerate(texts))
            ).collect()
        )
    assert len(calls) == 1


def test_handles_edge_case_texts_and_similarity_equal_to_threshold(spark):
    rng = random.Random(1)
    rule = NearDuplicateRule(3, 0.85)
    long_text = prose(rng, 200_000)
    shared_prefix = prose(rng, 20_000)
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(22)] for prefix in "ab"
    )
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:19],
            below_threshold,
            below_threshold[:18],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one\x0btwo",
        " ONE  two ",
        "one\xa0two",
    ]
    texts += ["É", "é", "x x x x", "x x x"]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        f"{shared_prefix} {prose(rng, 9000)}",
        f"{shared_prefix} {prose(rng, 9000)}",
    ]
    actual = collect_sorted_rows(
        flag_near_duplicates(make_documents_df(spark, enumerate(texts)), rule)
    )
    assert actual == brute_force_deduplicate(texts, rule)
    assert [row[2] for row in actual[:4]] == [0, 0, 2, 3]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (8, "A b"),
        (8, "other"),
        (None, "alone"),
        (9, None),
        (10, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, "alone"),
        (7, "a b"),
        (8, "other"),
        (9, None),
        (10, None),
    ]
    assert deduped_df.columns == docs_df.columns
    assert_clashing_columns_survive(deduped_df)


def test_handles_empty_input(spark):
    assert flag_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("union", [20, 2000])
def test_circulant_signatures_match_independent_minhash_statistics(union):
    elements = random_uint64(1, 600 * union).reshape(600, union)
    subsets = elements[:, union // 10 :], elements[:, : -union // 10]
    left, right = (circulant_signatures(subset, 120, seed=0) for subset in subsets)
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert jaccard_estimates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 120), rel=0.15)
    assert (left == right).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.015
    )


def test_band_count_is_derived_from_false_negative_rate():
    assert (NearDuplicateRule().bands, NearDuplicateRule(threshold=1).bands) == (35, 1)
    with pytest.raises(ValueError):
        NearDuplicateRule(threshold=0)
