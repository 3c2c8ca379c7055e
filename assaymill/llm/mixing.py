"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among the sampling rates that
give each source its target word count, the mix uses those closest in relative entropy to sampling
every document once. They have the form min(max_rate, exp(tilt * size)), with one tilt per source,
solved by Newton's method on the convex dual. Rates are then rounded to integer copy counts.

Per-source state stays in DataFrames, so there is no limit on the number of sources. Only single-row
aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from assaymill.llm.corpus import join_doc_results, deduplicate_by_id
from assaymill.llm.expressions import WHITESPACE_TOKEN_PATTERN, find_all
from assaymill.operators.joins import Lookup, join_null_safe, estimate_row_bytes
from assaymill.operators.numbering import sort_and_number
from assaymill.operators.running import with_running_aggregate
from assaymill.sources.scratch import (
    keeping_last_table,
    materialize,
    materialize_with_metrics,
)

_SOURCE_KEYS = ["source"]
# A source has converged once its expected word count is within this relative error of the target.
_TOLERANCE = 1e-6
# Fall back to bisection if Newton's method has not converged after this many steps.
_NEWTON_STEPS = 25
# Each rounding pass uses smaller documents to fill the gap left by the previous pass.
_ROUNDING_PASSES = 3


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources, sorted by code point, nulls last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    numbered, _ = sort_and_number(sources, ["is_null", "source"], "number")
    index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in cycle])[index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_rate: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A document's ``size`` is its word count when split on ASCII whitespace, or 0 for null text.
    ``budget`` times the total word count is allocated to sources by their ``weight`` in
    ``weights``. Each ``target`` is capped at ``max_rate`` times its ``source_size``, and the excess
    is redistributed to the other sources by weight. Null is treated as a regular source, and a
    source without a positive weight gets no allocation.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies``
    (the rate rounded down or up) and ``taken`` (copies times size). A source's sampled word count
    differs from its target by at most half its longest document, and usually by a few words. The
    result is deterministic for a given ``seed`` and input rows. Null and duplicate ids are handled
    by :func:`~assaymill.llm.corpus.deduplicate_by_id`, and other columns are ignored.
    """
    deduped = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text", "source")
    )
    size = (
        F.size(find_all(col("text"), WHITESPACE_TOKEN_PATTERN))
        .cast("long")
        .alias("size")
    )
    with keeping_last_table(docs.sparkSession):
        sizes = materialize(deduped.select("doc_id", "source", size), "sizes")
        histogram = materialize(sizes.groupBy("source", "size").count(), "size-counts")
        tilts = _solve_tilts(
            histogram, _allocate_budget(histogram, weights, budget, max_rate), max_rate
        )
        doc_rates = tilts.attach(sizes, _SOURCE_KEYS, "doc_id").select(
            *sizes.columns,
            "source_size",
            "target",
            _sampling_rate(max_rate).alias("rate")
        )
        plan = _round_rates(doc_rates, seed).withColumn(
            "taken", col("copies") * col("size")
        )
        return materialize(plan, "mix")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_rate: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from :func:`plan_mix`, keeping all columns."""
    docs = deduplicate_by_id(docs)
    plan = plan_mix(docs, weights, budget, max_rate, seed)
    sampled = join_doc_results(
        docs, Lookup.of(plan.filter("copies > 0").select("doc_id", "copies")), "inner"
    )
    return sampled.select(inline(array_repeat("row", col("copies"))))


def _allocate_budget(
    histogram: DataFrame, weights: DataFrame, budget: float, max_rate: int
) -> DataFrame:
    """Return each source's ``source_size``, ``shortest`` nonzero document size and ``target``."""
    size, weight = col("size"), col("weight")
    totals = histogram.groupBy("source").agg(
        F.sum(size * col("count")).alias("source_size"),
        F.min(when(size > 0, size)).alias("shortest"),
    )
    source_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    weighted = join_null_safe(
        totals, source_weights.hint("merge"), _SOURCE_KEYS, "left"
    ).fillna({"weight": 0})
    sources = materialize(weighted, "sources")

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    cap = col("source_size").cast("double") * max_rate
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _sampling_rate(max_rate: int) -> Column:
    """Return a document's sampling rate. Infinite tilts give 0 or ``max_rate``, even at size 0."""
    exponent = nanvl(col("tilt") * col("size"), col("tilt"))
    return least(exp(exponent), lit(float(max_rate)))


def _solve_tilts(histogram: DataFrame, sources: DataFrame, max_rate: int) -> Lookup:
    """Add the ``tilt`` at which each source's expected word count equals its target.

    The dual is separable by source. Its gradient is the expected word count minus the target, and
    its second derivative is the sum of size * size * rate over documents below ``max_rate``. One
    aggregation computes both for all sources. The rate cap makes the gradient non-smooth, so each
    step is kept within the interval from ``low`` to ``high`` that brackets the root.
    """
    size, target, tilt, excess = map(col, ("size", "target", "tilt", "excess"))
    mean_rate = try_divide(target, "source_size")
    initial = (
        when(target == 0, -math.inf)
        .when(mean_rate >= max_rate, math.inf)
        .otherwise(0.0)
    )
    # At this tilt, even the shortest document is sampled at the mean rate.
    bound = log(mean_rate) / col("shortest")
    bracket = {"low": least(bound, lit(0.0)), "high": greatest(bound, lit(0.0))}
    state = Lookup.of(
        sources.withColumns({"tilt": initial, **bracket}).drop("shortest")
    )

    expected_words = col("count") * size * _sampling_rate(max_rate)
    curvature = F.sum(when(_sampling_rate(max_rate) < max_rate, expected_words * size))
    low = when(excess < 0, tilt).otherwise(col("low"))
    high = when(excess > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(excess, "curvature")
    unconverged = F.abs(excess) > _TOLERANCE * target
    columns = state.rows.columns
    for step in count():
        use_newton = (
            (newton_tilt > low) & (newton_tilt < high) & lit(step < _NEWTON_STEPS)
        )
        next_tilt = (
            when(~unconverged, tilt)
            .when(use_newton, newton_tilt)
            .otherwise((low + high) / 2)
        )
        updated = (
            state.attach(histogram, _SOURCE_KEYS, "size")
            .groupBy(columns)
            .agg(
                (F.sum(expected_words) - target).alias("excess"),
                curvature.alias("curvature"),
            )
            .withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "is_open": unconverged}
            )
            .select(*columns, "is_open")
        )
        materialized, metrics = materialize_with_metrics(
            updated,
            "tilts",
            n_bytes=F.sum(estimate_row_bytes(updated)),
            n_open=count_if("is_open"),
        )
        state = Lookup(materialized, metrics["n_bytes"])
        if not metrics["n_open"]:
            return state


def _round_rates(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, rounding rates up in a random order that favours large fractional parts.

    The order follows Rosén's Pareto sampling. Rounding up stops at each source's target, which
    avoids the variance in totals that an independent Bernoulli trial per document would cause.
    """
    rate, copies, size, gap = map(col, ("rate", "copies", "size", "gap"))
    fraction = rate - floor(rate)
    uniform = (shiftrightunsigned(xxhash64(lit(str(seed)), "doc_id"), 12) + 0.5) / 2**52
    odds = fraction / (1 - fraction) * (1 - uniform) / uniform
    plan = materialize(
        doc_rates.withColumn("copies", floor(rate).cast("int")), "copies"
    )
    columns = plan.columns

    for passes_left in reversed(range(_ROUNDING_PASSES)):
        shortfall = (F.max("target") - F.sum(copies * size)).alias("gap")
        plan = Lookup.of(plan.groupBy("source").agg(shortfall)).attach(
            plan, _SOURCE_KEYS, "doc_id"
        )
        # The last pass may overshoot the target if that is closer than skipping the document.
        required_gap = size if passes_left else size / 2
        is_eligible = (copies < rate) & (required_gap <= gap)
        candidates = with_running_aggregate(
            plan.filter(is_eligible).withColumn("odds", odds),
            _SOURCE_KEYS,
            "odds",
            "size",
            F.sum,
        )
        is_selected = coalesce("higher", lit(0)) + required_gap <= gap
        rounded = candidates.withColumn("copies", copies + is_selected.cast("int"))
        plan = rounded.select(columns).union(plan.filter(~is_eligible).select(columns))
        if passes_left:
            plan = materialize(plan, "copies")
    return plan
