"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's token target and respect the per-document copy limit, those with the
lowest KL divergence from sampling every document once are ``min(max_copies, exp(tilt * size))``, with one exponential
tilt per source. The tilts minimize the convex dual of that problem. Longer documents therefore get rates further
from 1, in either direction, and as few documents as possible are upsampled or downsampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfkin.functions.vectors import array_literal
from shelfkin.llm.documents import (
    null_safe_key,
    restore_columns,
    with_working_columns,
    materialize_shared,
)
from shelfkin.operators.joins import skew_aware_join, measured_join
from shelfkin.operators.ordering import with_row_number
from shelfkin.operators.splits import uniform_hash
from shelfkin.runtime import SizedFrame

# Newton's method stops once every source's expected tokens are within this fraction of its target, or half a token.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    names = materialize_shared(
        docs.select(F.col(source).alias("name")).distinct()
    ).frame
    numbered = with_row_number(names, [F.asc_nulls_last("name")], "place").frame
    weight = array_literal(map(float, cycle))[(F.col("place") % len(cycle)).cast("int")]
    return numbered.select(F.col("name").alias(source), weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    *,
    key: Column | str = "doc_id",
    source: str = "source",
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Annotate every row with its source's ``source_size`` and ``target``, its sampling ``rate`` and its ``copies``.

    ``size`` is a document's token count, and ``weights`` has ``source`` and ``weight`` columns. ``budget`` times the
    total token count is allocated to the sources by weight. Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed by weight. Rates are rounded up or down using a hash of ``key`` and the seed,
    so that each source misses its target by at most half of one document.

    A null source is treated like any other, and a source without a weight gets a target of 0. A null or negative size
    counts as 0, and such a row is sampled once. Rows with the same key and size, including null keys, are rounded as
    one document. Input columns with the same names as the output columns are replaced. Empty input produces empty
    output.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            f"The budget must not be negative and a copy must be allowed, not {budget} and {max_copies}"
        )
    df = with_working_columns(
        docs, source=null_safe_key(source), size=size, luck=uniform_hash(key, seed)
    )
    df = df.withColumn("size", F.greatest(F.col("size").cast("bigint"), F.lit(0)))
    doc_sizes = materialize_shared(df.select("source", "size", "luck")).frame
    histogram = materialize_shared(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )

    weights = weights.groupBy(null_safe_key(source).alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = _fit_tilts(
        histogram,
        _with_targets(histogram.frame, weights, budget, max_copies),
        max_copies,
    )
    cutoffs = _compute_priority_cutoffs(
        _with_sampling_rates(
            skew_aware_join(doc_sizes, sources, ["source"]), max_copies
        )
    )
    sampling_plan = materialize_shared(
        measured_join(sources.frame, materialize_shared(cutoffs), ["source"], "left")
    )

    with_rates = _with_sampling_rates(
        skew_aware_join(df, sampling_plan, ["source"]), max_copies
    )
    rounds_up = F.coalesce(
        (F.col("bin") < F.col("last_bin")) | (F.col("priority") <= F.col("cutoff")),
        F.lit(False),
    )
    output_columns = {name: F.col(name) for name in ("source_size", "target", "rate")}
    return restore_columns(
        with_rates,
        docs,
        **output_columns,
        copies=F.floor("rate").cast("int") + rounds_up.cast("int"),
    )


def replicate_documents(
    docs: DataFrame, weights: DataFrame, size: Column | str, **options
) -> DataFrame:
    """Repeat each row by its ``copies`` from :func:`mix_sources`, preserving all columns regardless of name."""
    inputs = {
        "size": size,
        "key": options.pop("key", "doc_id"),
        "source": options.pop("source", "source"),
    }
    weights = weights.select(F.col(inputs["source"]).alias("source"), "weight")
    mixed = mix_sources(
        with_working_columns(docs, **inputs), weights, "size", key="key", **options
    )
    return restore_columns(
        mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies"))), docs
    )


def _with_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"),
        F.sum("documents").alias("source_documents"),
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = max_copies * F.col("source_size")
    sources = materialize_shared(
        measured_join(sizes, materialize_shared(weights), ["source"], "left")
    ).frame
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining_tokens = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(capacity, weight * level)).drop(
                "weight"
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return F.when(exponent < math.log(max_copies), F.exp(exponent)).otherwise(
        float(max_copies)
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals, so the result is independent of task completion order and reruns match exactly."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")


def _fit_tilts(
    histogram: SizedFrame, sources: DataFrame, max_copies: int
) -> SizedFrame:
    """Add ``tilt`` by Newton's method on the dual, whose Hessian is diagonal. Each step is one grouped aggregation.

    The cap makes the dual flat in places, so a step that would leave the solution's bracket falls back to bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    size = F.col("size").cast("double")
    # At these bounds, even a one-token document has a rate of 0 or max_copies, respectively.
    min_tilt = F.lit(-800.0)
    max_tilt = F.lit(math.log(max_copies))
    equal_size_tilt = (
        F.log(target / F.col("source_size"))
        * F.col("source_documents")
        / F.col("source_size")
    )
    initial_tilt = (
        F.when(target >= max_copies * F.col("source_size"), max_tilt)
        .when(target <= 0, min_tilt)
        .otherwise(equal_size_tilt)
    )
    state = materialize_shared(
        sources.withColumns({"tilt": initial_tilt, "low": min_tilt, "high": max_tilt})
    )

    expected_tokens = F.col("documents") * size * _sampling_rate(max_copies)
    gradient = (_deterministic_sum(expected_tokens) - target).alias("gradient")
    curvature = _deterministic_sum(
        F.when(_sampling_rate(max_copies) < max_copies, expected_tokens * size)
    ).alias("curvature")
    converged = F.abs("gradient") <= F.greatest(TOLERANCE * target, F.lit(0.5))
    exceeds_target = F.col("gradient") > 0
    low = F.when(exceeds_target, F.col("low")).otherwise(tilt)
    high = F.when(exceeds_target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide("gradient", "curvature")
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        evaluated = (
            skew_aware_join(histogram, state, ["source"])
            .groupBy(*state.frame.columns)
            .agg(gradient, curvature)
        )
        evaluated = materialize_shared(evaluated)
        if evaluated.frame.where(~converged).isEmpty():
            return evaluated.select(*sources.columns, "tilt")
        state = evaluated.select(
            *sources.columns,
            next_tilt.alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )
    raise RuntimeError(f"The source tilts did not converge in {MAX_NEWTON_STEPS} steps")


def _with_sampling_rates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and the Pareto sampling ``priority`` (Rosen, 1997). Lower priority values are rounded up first.

    Priorities are binned so that a source of ``n`` documents has about ``sqrt(n)`` bins of ``sqrt(n)`` documents each.
    """

    def log_odds(probability: Column) -> Column:
        return F.log(probability / (1 - probability))

    with_rates = df.withColumn("rate", _sampling_rate(max_copies))
    with_priorities = with_rates.withColumn(
        "priority", log_odds(F.col("luck")) - log_odds(F.col("rate") - F.floor("rate"))
    )
    return with_priorities.withColumn(
        "bin", F.floor(F.col("priority") * F.sqrt("source_documents") / 4)
    )


def _compute_priority_cutoffs(with_rates: DataFrame) -> DataFrame:
    """Return ``(source, last_bin, cutoff)``: the round-up threshold that brings each source closest to its target."""
    bins = with_rates.groupBy("source", "target", "bin").agg(
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
        F.sum("size").alias("optional"),
    )
    bin_window = Window.partitionBy("source").orderBy(F.asc_nulls_last("bin"))
    tokens_before = (
        F.sum("certain").over(Window.partitionBy("source"))
        + F.sum("optional").over(bin_window)
        - F.col("optional")
    )
    eligible_bins = bins.withColumn("missing", F.col("target") - tokens_before).where(
        "missing > 0 AND bin IS NOT NULL"
    )
    last_bins = eligible_bins.groupBy("source").agg(
        F.max("bin").alias("bin"), F.min("missing").alias("missing")
    )

    last_bin_docs = skew_aware_join(
        with_rates.select("source", "bin", "priority", "size"),
        materialize_shared(last_bins),
        ["source", "bin"],
    )
    sizes_by_priority = last_bin_docs.groupBy(
        "source", "bin", "missing", "priority"
    ).agg(F.sum("size").alias("size"))
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("priority"))
        - F.col("size") / 2
    )
    selected = sizes_by_priority.withColumn(
        "taken", F.when(midpoint <= F.col("missing"), F.col("priority"))
    )
    return selected.groupBy("source").agg(
        F.max("bin").alias("last_bin"), F.max("taken").alias("cutoff")
    )
