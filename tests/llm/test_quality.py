import random

import pytest
from pyspark.sql import functions as F

from shelfkin.llm import queries
from shelfkin.llm.quality import fit_classifier, filter_by_quality, score_documents
from shelfkin.plans.inputs import Inputs
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    make_documents_df,
    prose,
    with_clashing_columns,
)

SITE = ("host", "path")
SITE_COLUMNS = "host string, path string"


def shouting(rng, length):
    """Generate synthetic low-quality text: uppercase prose with exclamation marks."""
    return prose(rng, length).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


class StubClassifier:
    """Classifier stub that casts the text column to a double and uses it as the evidence score."""

    base_log_odds = 0.0

    def evidence(self, text_col):
        return F.col(text_col).cast("double")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, (prose if doc_id % 3 else shouting)(rng, rng.randint(20, 400)))
        for doc_id in range(90)
    ]
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(92)),
        (1, 1),
        (None, 0),
        (2, None),
    ]
    return fit_classifier(
        make_documents_df(spark, [*docs, docs[0], (90, None), (91, "")]),
        make_labels_df(spark, labels),
    )


def test_held_out_documents_are_classified_correctly(spark, small_dir):
    docs_df, labels_df = map(Inputs(spark, small_dir).table, ("documents", "labels"))
    model = fit_classifier(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_training_rows=150
    )
    holdout_df = labels_df.where("doc_id % 2 = 1").select(
        "doc_id", F.col("quality").alias("label")
    )
    scored_df = score_documents(docs_df, model, queries.DOCUMENT_SITE).join(
        holdout_df, "doc_id"
    )
    keep_rate_by_label = dict(
        collect_sorted_rows(
            scored_df.groupBy("label").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_site_prior_decides_only_borderline_documents(spark, either_size):
    evidence_by_site = {("good", path): "4" for path in ("/a", "/b", "/c")} | {
        ("good", "/spam"): "-4",
        ("bad", "/"): "-4",
    }
    rows = [
        (None, evidence, *site)
        for site, evidence in evidence_by_site.items()
        for _ in range(60)
    ]
    rows += [
        (1, "0", "good", "/a"),
        (2, "0", "good", "/new"),
        (3, "0", "new", "/"),
        (4, "0", "bad", "/new"),
    ]
    rows += [(5, "0", "good", "/spam"), (6, "8", "bad", "/"), (7, "-8", "good", "/a")]
    scored_rows = (
        score_documents(
            make_documents_df(spark, rows, SITE_COLUMNS), StubClassifier(), SITE
        )
        .dropna()
        .collect()
    )
    priors = {row.doc_id: row.site_quality for row in scored_rows}
    assert priors[1] > 0.95 > priors[2] > priors[3] > 0.1 > priors[4]
    assert (priors[2], priors[3]) == pytest.approx((0.74, 0.6), abs=0.03)
    assert {row.doc_id for row in scored_rows if row.kept} == {1, 2, 3, 6}


def test_filter_handles_edge_case_rows(spark, classifier):
    rng = random.Random(1)
    good_text = prose(rng, 80)
    junk_text = shouting(rng, 80)
    accepted_rows = [
        (None, good_text, None, None),
        (1, good_text, "a", "/"),
        (1, good_text, "a", "/"),
        (2, prose(rng, 500_000), "a", None),
    ]
    rejected_rows = [
        (None, junk_text, None, None),
        (1, junk_text, "a", "/"),
        (3, None, "a", "/"),
        (4, "", "b", "/"),
    ]
    rejected_rows += [
        (5, " \n", "a", "/"),
        (6, f"{good_text} {shouting(rng, 50_000)}", "a", "/"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, accepted_rows + rejected_rows, SITE_COLUMNS)
    )
    result_df = filter_by_quality(docs_df, classifier, SITE)
    assert (
        result_df.columns == docs_df.columns
        and collect_sorted_rows(result_df.select("doc_id", "text", *SITE))
        == accepted_rows
    )
    assert_clashing_columns_survive(result_df)


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(1, 1)], True), ([(1, 0), (2, 0)], False)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, kept):
    docs_df = make_documents_df(
        spark, [(1, "one text", "a", "/"), (2, "another", "a", "/")], SITE_COLUMNS
    )
    scored_df = score_documents(
        docs_df, fit_classifier(docs_df, make_labels_df(spark, labels)), SITE
    )
    assert [row.kept for row in scored_df.collect()] == [kept, kept]


def test_empty_input(spark, classifier):
    assert (
        score_documents(
            make_documents_df(spark, [], SITE_COLUMNS), classifier, SITE
        ).collect()
        == []
    )
