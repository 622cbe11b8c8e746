"""URL filtering with allow/block rules and learned host reputation, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.text import lower_ascii
from shelfkin.functions.vectors import array_literal
from shelfkin.llm.documents import restore_columns, with_working_columns
from shelfkin.llm.shrinkage import (
    hierarchy_path,
    fit_hierarchical_posteriors,
    posterior_mean,
)
from shelfkin.operators.joins import skew_aware_join

# Captures the host and path after the first "://".
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Common two-label public suffixes. For all other hosts, the last label is treated as the suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    outcome: str = "good",
    min_good_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and ``reputation_bound`` to every row.

    The ``outcome`` column is true or 1 for pages labelled good, false or 0 for bad, and null for unlabelled pages.
    ``reputation`` is the posterior mean of the host's good-page rate, under hierarchical beta priors that shrink
    the host towards its registered domain, the domain towards its suffix and the suffix towards the global rate.
    ``reputation_bound`` is the one-sided upper bound on that rate at the given confidence. The longest matching rule
    sets the verdict, and block rules win ties. If no rule matches, the page is blocked when the upper bound is below
    ``min_good_rate``.

    Null URLs and URLs without ``://`` get an empty host, whose reputation is learned like any other. If there are no
    labels, only rules can block a page. Duplicate rows count as separate observations and get the same result. Input
    columns that share a name with an output column are overwritten. Empty input produces empty output.
    """
    df = with_working_columns(
        pages,
        host=url_host(url),
        path=url_path(url),
        outcome=F.col(outcome).cast("double"),
    )
    # Strip credentials, the port and any trailing dot so that variants of a host share one reputation.
    df = df.withColumn(
        "name",
        F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", ""),
    )
    df = df.withColumn("lineage", _domain_hierarchy(F.col("name"), compound_suffixes))
    df = skew_aware_join(df, fit_hierarchical_posteriors(df, depth=3), ["lineage"])

    df = df.withColumns(
        {"rule": _first_matching_rule(rules), "bound": _wilson_upper_bound(confidence)}
    )
    reputation_verdict = F.when(F.col("bound") < min_good_rate, "block").otherwise(
        "allow"
    )
    return restore_columns(
        df,
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.concat("rule.host", "rule.path"),
        verdict=F.coalesce("rule.verdict", reputation_verdict),
        reputation=posterior_mean(),
        reputation_bound=F.col("bound"),
    )


def _domain_hierarchy(host: Column, compound_suffixes: Collection[str]) -> Column:
    """Build the (suffix, registered domain, host) hierarchy. An IP address is its own domain, with a null suffix."""
    tails = {
        num_labels: F.substring_index(host, ".", -num_labels)
        for num_labels in (1, 2, 3)
    }
    is_ip = host.rlike(r"^(\[|[\d.]+\z)")
    is_compound = tails[2].isin(list(compound_suffixes))
    suffix = F.when(is_compound, tails[2]).when(~is_ip, tails[1])
    return hierarchy_path(
        [
            suffix,
            F.when(is_ip, host).when(is_compound, tails[3]).otherwise(tails[2]),
            host,
        ]
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rules_array = array_literal(
        map(vars, sorted_rules), "struct<verdict: string, host: string, path: string>"
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.col("path").startswith(rule.path)

    return F.get(F.filter(rules_array, matches_url), 0)


def _wilson_upper_bound(confidence: float) -> Column:
    """Approximate a quantile of the beta posterior with the closed-form Wilson score upper bound."""
    z = NormalDist().inv_cdf(confidence)
    count = F.col("alpha") + F.col("beta")
    margin = z * F.sqrt(F.col("alpha") * F.col("beta") / count + z * z / 4)
    return (F.col("alpha") + z * z / 2 + margin) / (count + z * z)
