"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from shelfkin.llm.queries import URL_RULES
from shelfkin.llm.shrinkage import fit_hierarchical_posteriors
from shelfkin.llm.url_filter import UrlRule, classify_urls
from shelfkin.runtime import create_local_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    PYTHON_STAGE_PATTERN,
    assert_clashing_columns_survive,
    with_clashing_columns,
)


def make_pages_df(spark, rows):
    return create_local_dataframe(spark, rows, "url string, good boolean")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, plans_of):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://M.Example.COM/en/a?b#c": (
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x?y://É.net/fr/\n://other#z": ("É.net", "/fr/\n://other", "net/fr/", "block"),
        "://net/es/" + "a" * 10**6: ("net", "/es/" + "a" * 10**6, "net/es/", "block"),
    }
    pages_df = with_clashing_columns(
        make_pages_df(spark, [(url, None) for url in cases] * 2)
    ).selectExpr("*", "1 AS host")
    classified_df = classify_urls(pages_df, URL_RULES)
    actual = collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    )
    assert (
        len(actual) == 2 * len(cases) and {row[0]: row[1:] for row in actual} == cases
    )
    assert_clashing_columns_survive(classified_df)
    assert not PYTHON_STAGE_PATTERN.search(plans_of(classified_df))


def test_reputation_propagates_from_suffix_to_domain_to_host(spark, either_size):
    def make_labelled_rows(host, num_good, num_bad):
        return [(f"https://{host}/", i < num_good) for i in range(num_good + num_bad)]

    rows = [
        row
        for i in range(12)
        for row in make_labelled_rows(f"h{i % 2}.fine{i // 2}.co.uk", 19, 1)
    ]
    rows += (
        make_labelled_rows("a.spam.co.uk", 1, 40)
        + make_labelled_rows("b.spam.co.uk", 2, 40)
        + make_labelled_rows("unlucky.fine0.co.uk", 0, 1)
    )
    rows += [
        row for i in range(4) for row in make_labelled_rows(f"site{i}.test", 0, 30)
    ]
    rows += make_labelled_rows("192.0.2.1", 0, 30)
    expected = {
        "https://unlucky.fine0.co.uk/": "allow",
        "https://new.spam.co.uk/": "block",
        "https://someone@a.spam.co.uk.:8080/": "block",
        "https://a.spam.co.uk/pardoned": "allow",
        "https://h0.fine1.co.uk/tied": "block",
        "https://new.co.uk/": "allow",
        "https://new.test/": "block",
        "https://192.0.2.1/": "block",
    }
    rules = [
        UrlRule("allow", "spam.co.uk", "/pardoned"),
        *(UrlRule(action, "uk", "/tied") for action in ("allow", "block")),
    ]
    classified_rows = classify_urls(
        make_pages_df(spark, rows + [(url, None) for url in expected]), rules
    ).collect()
    assert {
        row.url: row.verdict for row in classified_rows if row.url in expected
    } == expected
    assert all(0 < row.reputation < row.reputation_bound < 1 for row in classified_rows)


def test_fit_recovers_beta_prior_parameters(spark):
    rng = random.Random(0)
    rates = [rng.betavariate(6, 2) for _ in range(400)]
    rows = [
        ([str(host)], float(rng.random() < rate))
        for host, rate in enumerate(rates)
        for _ in range(5 + host % 40)
    ]
    observations_df = create_local_dataframe(
        spark, [*rows, (["unseen"], None)], "lineage array<string>, outcome double"
    )
    unseen_posterior = (
        fit_hierarchical_posteriors(observations_df, depth=1)
        .frame.where("lineage[0] = 'unseen'")
        .first()
    )
    assert (unseen_posterior.alpha, unseen_posterior.beta) == pytest.approx(
        (6, 2), rel=0.2
    )


def test_empty_input_and_invalid_rule(spark):
    assert classify_urls(make_pages_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        UrlRule("maybe", "com")
