"""Empirical-Bayes success rates for nested groups, such as the hosts of a domain or the paths of a host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.documents import materialize_shared
from shelfkin.operators.joins import skew_aware_join
from shelfkin.runtime import SizedFrame

# Bounds on the prior strength, in pseudo-observations. The upper bound lets a group with enough evidence deviate
# from its prior even when all other groups are alike.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 100.0
# Fallback prior strength for a level where no group has a sibling to compare against.
DEFAULT_PRIOR_STRENGTH = 10.0


def hierarchy_path(levels: Sequence[Column | str]) -> Column:
    """Return a row's group keys as a string array, from coarsest to finest. Null keys form their own group."""
    return F.array(
        *(
            (F.col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        )
    )


def fit_hierarchical_posteriors(observations: DataFrame, depth: int) -> SizedFrame:
    """Return ``(lineage, alpha, beta, others, own_weight)``, the beta posterior of each leaf group's success rate.

    ``observations`` must have a ``lineage`` of ``depth`` keys and an ``outcome`` in [0, 1], or null if unknown.
    Each group's prior is centred on its parent's posterior mean, or on the global rate at the top level. Prior
    strength is estimated per level from the variance between siblings. Groups with few outcomes are therefore shrunk
    towards their parent, and groups with none inherit its mean.

    A group's leave-one-out mean, with one outcome excluded at every level, is ``others - own_weight * outcome``.
    """
    aggregates = F.coalesce(F.sum("outcome"), F.lit(0.0)).alias("successes"), F.count(
        "outcome"
    ).alias("trials")
    leaves_df = materialize_shared(
        observations.groupBy("lineage").agg(*aggregates)
    ).frame
    uniform_prior = {
        "parent_mean": F.lit(0.5),
        "others": F.lit(0.5),
        "own_weight": F.lit(0.0),
    }
    groups_df = _with_posterior(
        _aggregate_level(leaves_df, 0).withColumns(uniform_prior), strength=2.0
    )
    for level in range(1, depth + 1):
        parents_df = groups_df.select(
            F.col("lineage").alias("parent"),
            posterior_mean().alias("parent_mean"),
            F.try_divide("successes", "trials").alias("parent_rate"),
            F.col("trials").alias("parent_trials"),
            "others",
            "own_weight",
        )
        children_df = _aggregate_level(leaves_df, level).withColumn(
            "parent", F.slice("lineage", 1, level - 1)
        )
        joined_df = materialize_shared(
            skew_aware_join(children_df, materialize_shared(parents_df), ["parent"])
        ).frame
        groups_df = _with_posterior(joined_df, _estimate_prior_strength(joined_df))
    return materialize_shared(
        groups_df.select("lineage", "alpha", "beta", "others", "own_weight")
    )


def posterior_mean() -> Column:
    return F.col("alpha") / (F.col("alpha") + F.col("beta"))


def _aggregate_level(leaves_df: DataFrame, level: int) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("successes", "trials"))
    return leaves_df.groupBy(F.slice("lineage", 1, level).alias("lineage")).agg(*sums)


def _with_posterior(groups_df: DataFrame, strength: float) -> DataFrame:
    successes = F.col("successes")
    failures = F.col("trials") - F.col("successes")
    prior = F.col("parent_mean")
    leave_one_out_total = strength + F.greatest(F.col("trials") - 1, F.lit(0))
    return groups_df.withColumns(
        {
            "alpha": strength * prior + successes,
            "beta": strength * (1 - prior) + failures,
            "others": (strength * F.col("others") + successes) / leave_one_out_total,
            "own_weight": (strength * F.col("own_weight") + 1) / leave_one_out_total,
        }
    )


def _estimate_prior_strength(df: DataFrame) -> float:
    """Estimate prior strength by the method of moments: overdispersion among siblings is ``1 / (strength + 1)``."""
    trials = F.col("trials")
    variance = F.col("parent_mean") * (1 - F.col("parent_mean"))
    expected = variance * (1 - trials / F.col("parent_trials"))
    observed = trials * (F.col("successes") / trials - F.col("parent_rate")) ** 2
    excess, max_excess = (
        df.where(trials > 0)
        .agg(F.sum(observed - expected), F.sum(expected * (trials - 1)))
        .first()
    )
    if not max_excess:
        return DEFAULT_PRIOR_STRENGTH
    return (
        min(max(max_excess / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if excess > 0
        else STRONGEST_PRIOR
    )
