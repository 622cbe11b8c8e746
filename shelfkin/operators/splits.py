"""Deterministic splits and samples that depend only on the seed and the keys, not on row order or task retries."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.operators.joins import measured_join
from shelfkin.operators.ordering import with_row_number
from shelfkin.runtime import SizedFrame

# Number of sampling table slots for a candidate of average weight. Every candidate gets at least one.
SAMPLING_SLOTS_PER_CHOICE = 8


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash a key to a deterministic value uniformly distributed on [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def random_split(
    key: Column | str, probabilities: Mapping[str, float], seed: int
) -> Column:
    """Assign each key a split name according to the given probabilities."""
    if min(probabilities.values()) < 0 or not math.isclose(
        sum(probabilities.values()), 1
    ):
        raise ValueError(
            f"Chances must not be negative and must add up to 1: {dict(probabilities)}"
        )
    *names, last_split = probabilities
    random_value = uniform_hash(key, seed)
    cases = (
        F.when(random_value < bound, name)
        for name, bound in zip(names, accumulate(probabilities.values()))
    )
    return F.coalesce(*cases, F.lit(last_split))


def sample_rows(
    sized_df: SizedFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample about ``sample_size`` rows, and never more, in random order.

    Keys must be unique. Rows are filtered locally, so only the sample is transferred between tasks.
    """
    random_value = uniform_hash(key, seed)
    return (
        sized_df.frame.where(random_value < 2 * sample_size / max(sized_df.rows, 1))
        .orderBy(random_value)
        .limit(sample_size)
    )


def sample_weighted(
    df: DataFrame,
    candidates: SizedFrame,
    weight: Column | str,
    num_samples: int,
    seed: int,
) -> DataFrame:
    """Repeat each row ``num_samples`` times, adding ``other``: a candidate ``id`` sampled by weight with replacement.

    Weights must be positive. Candidates fill the slots of a sampling table in proportion to their weight, and each
    draw joins on a slot derived from the row's ``id``.
    """
    weighted = candidates.frame.select(F.col("id").alias("other"), weight).toDF(
        "other", "weight"
    )
    num_slots = F.ceil(
        F.col("weight")
        * (SAMPLING_SLOTS_PER_CHOICE / weighted.agg(F.avg("weight")).first()[0])
        - 1e-6
    )
    replicated = weighted.select(
        "other",
        F.explode(F.sequence(F.lit(1), F.greatest(num_slots, F.lit(1)))).alias("copy"),
    )
    sampling_table = with_row_number(replicated, ["other", "copy"], "_slot")
    draws = df.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(num_samples))))
    sampled_slots = draws.withColumn(
        "_slot",
        F.floor(uniform_hash(F.struct("id", "_turn"), seed + 1) * sampling_table.rows),
    )
    return measured_join(
        sampled_slots, sampling_table.select("_slot", "other"), ["_slot"]
    ).drop("_slot", "_turn")


def exact_holdout_split(
    df: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Hold out exactly ``ceil(fraction * n)`` of ``n`` rows with unique keys.

    Adds ``split``, which is ``validation`` or ``train``, and ``validation_size``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {fraction}")
    shuffled = with_row_number(df, [uniform_hash(key, seed), key], "_place")
    validation_size = math.ceil(Fraction(str(fraction)) * shuffled.rows)
    split = F.when(F.col("_place") < validation_size, "validation").otherwise("train")
    return shuffled.frame.withColumns(
        {"split": split, "validation_size": F.lit(validation_size).cast("bigint")}
    ).drop("_place")
