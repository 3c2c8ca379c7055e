"""Tests for entropy balancing: hand-computed targets, optimal sampling rates and rounding."""

import random

import numpy as np
import pytest

from assaymill.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.compare import assert_same_rows
from tests.llm.texts import documents, with_clashing_columns
from tests.tables import make_df

WEIGHT_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source):
    entries = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [(n, "w\n" * size, None, source) for n, (source, size) in enumerate(entries)],
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "～", "\U0001f600", None]
    weights = assign_round_robin_weights(
        make_sized_documents(spark, dict.fromkeys(sources, [1, 1])), (3, 1, 2)
    )
    assert_same_rows(weights, zip(sources, [3.0, 1.0, 2.0] * 3))


def test_redistributes_excess_budget_from_capped_sources(any_scale):
    docs = make_sized_documents(
        any_scale, {"a": [4, 6], "b": [20, 0], "c": [1] * 70, "d": [0], None: [2] * 50}
    )
    weights = make_df(
        any_scale,
        WEIGHT_SCHEMA,
        [("a", 6.0), ("b", 1.0), ("c", 1.0), ("d", 1.0), (None, 2.0)],
    )

    plan = (
        plan_mix(docs, weights).groupBy("source", "source_size", "target").sum("taken")
    )

    # With a 300-word budget, a hits its cap immediately and b does after receiving a's excess.
    # The remaining 240 words are split between c and null.
    expected = [
        ("a", 10, 20),
        ("b", 20, 40),
        ("c", 70, 80),
        ("d", 0, 0),
        (None, 100, 160),
    ]
    assert_same_rows(
        plan,
        [(source, size, float(n_words), n_words) for source, size, n_words in expected],
    )


def test_sampling_rates_are_exponential_in_size_and_copies_meet_targets(spark):
    rng = random.Random(3)
    sizes_by_source = {
        source: [int(rng.lognormvariate(4, 1)) for _ in range(300)] for source in "abc"
    }
    docs = make_sized_documents(
        spark, sizes_by_source | {"c": [*sizes_by_source["c"], 9000]}
    )
    weights = make_df(spark, WEIGHT_SCHEMA, [("a", 0.2), ("b", 1.9), ("c", 1.7)])

    plan = plan_mix(docs, weights, budget=1.1)

    for _, source_plan in plan.toPandas().groupby("source"):
        uncapped = source_plan[(source_plan.rate < 2) & (source_plan["size"] > 0)]
        assert np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-9
        assert source_plan.rate @ source_plan["size"] == pytest.approx(
            source_plan.target.max(), rel=1e-5
        )
        assert (abs(source_plan.copies - source_plan.rate) < 1).all()
        assert source_plan.taken.sum() == pytest.approx(
            source_plan.target.max(), rel=0.002
        )
    assert_same_rows(
        plan_mix(docs.repartition(7), weights, budget=1.1), plan, tolerance=1e-8
    )


def test_handles_edge_case_rows_and_infeasible_budget(spark):
    rows = [
        (1, "x y", None, "a"),
        (1, "x y", None, "a"),
        (2, None, None, "a"),
        (None, "z", None, "a"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (3, "u v w", None, "unweighted")])
    )
    weights = make_df(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("unweighted", None), ("absent", 5.0)]
    )
    selected_df = docs.where("doc_id < 3").distinct()
    assert_same_rows(mix_sources(docs, weights), selected_df.union(selected_df))
