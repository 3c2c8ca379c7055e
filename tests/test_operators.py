"""Tests for the generic operators against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, isnull, spark_partition_id

from assaymill.errors import VerificationError
from assaymill.operators.columns import standardize_columns
from assaymill.operators.components import connected_components
from assaymill.operators.constraints import Constraints
from assaymill.operators.dedupe import first_per_key, last_per_key, prefilter_groups
from assaymill.operators.key_set import KeySet
from assaymill.operators.neighbours import find_nearest_neighbours
from assaymill.operators.numbering import (
    RowNumbers,
    sort_and_number,
    with_adjacent_values,
)
from assaymill.operators.ranking import (
    pareto_front,
    top_per_group,
    with_mean_ranks,
    with_ranks,
)
from assaymill.operators.sampling import sample_strata
from assaymill.plans.cleaning import clean
from assaymill.schemas import CLEANED_COMPOUNDS, RAW_COMPOUNDS
from tests.compare import assert_same_rows, collect_tuples
from tests.tables import INF, make_df, raw_row

rng = random.Random(5)
LEVELS = [None, -1e9, -1.0, -0.0, 0.0, 1e-9, 7.0, 7.00001, 7.00002, 8.5, 1e300]
POINTS = [
    (
        row_id,
        rng.choice(["a", "a", "b", None]),
        rng.choice(LEVELS),
        float(rng.randrange(12)),
    )
    for row_id in range(200)
] + [(200, "alone", 1.0, 1.0)]
POINT_SCHEMA = "id long, grp string, x double, y double"


def rank(x, values):
    """Return the descending rank of ``x`` among ``values``, with nulls first."""
    current, *others = (INF if value is None else value for value in (x, *values))
    return 1 + sum(other > current for other in others)


def get_group_values(group):
    return [x for _, row_group, x, _ in POINTS if row_group == group]


def test_column_names_are_standardized_unless_they_collide(spark):
    df = spark.range(1).select("id", "id")
    assert standardize_columns(df.toDF("pIC50", " Lot No")).columns == [
        "pic50",
        "_lot_no",
    ]
    with pytest.raises(ValueError, match="'A b', 'a_b'"):
        standardize_columns(df.toDF("A b", "a_b"))


def test_clean_accepts_mixed_case_column_names(spark):
    raw_df = make_df(spark, RAW_COMPOUNDS, [raw_row(1, "a")])
    cleaned = clean(
        raw_df.withColumnsRenamed({"row_id": "Row ID", "pic50": "pIC50"}), ["row_id"]
    )
    assert cleaned.rows().columns == CLEANED_COMPOUNDS.names


@pytest.mark.parametrize("kind", ["double", "string"])
def test_deduplication_preserves_nulls_in_selected_row(spark, kind):
    rows = [
        (3, "a", 1.0),
        (1, "a", None),
        (2, "a", 2.0),
        (5, None, None),
        (4, None, 3.0),
    ]
    df = make_df(spark, "id long, key string, x double", rows)
    df = df.withColumn("x", col("x").cast(kind))

    def select_result(deduped_df):
        return deduped_df.select("id", "key", isnull("x"), "n")

    first_df = first_per_key(df, ["key"], ["id"], n=count("*"))
    assert_same_rows(select_result(first_df), [(1, "a", True, 3), (4, None, False, 2)])
    last_df = last_per_key(df, ["key"], ["id"], n=count("*"))
    assert_same_rows(select_result(last_df), [(3, "a", False, 3), (5, None, True, 2)])


def test_prefilter_keeps_all_rows_of_matching_groups(any_scale):
    filtered_df = prefilter_groups(
        make_df(any_scale, POINT_SCHEMA, POINTS), "grp", count("*") > 1, "id"
    )
    assert_same_rows(filtered_df, POINTS[:-1])


def test_row_numbers_are_consecutive_across_range_partitions(any_scale):
    df = any_scale.range(500).select(col("id").cast("string"))
    numbered = sort_and_number(df, ["id"], "n")
    assert numbered.n_rows == 500
    sorted_ids = sorted(map(str, range(500)))
    assert_same_rows(numbered.rows.select("n", "id"), enumerate(sorted_ids, start=1))


def test_filtered_rows_are_numbered_without_gaps(any_scale):
    lines = [-(2**63), *range(-65, 200), 10**15, 2**63 - 1]
    keys = [(file, line) for file in (-1, 4, 9) for line in lines]
    df = make_df(any_scale, "file long, line long", rng.sample(keys, len(keys)))

    row_numbers = RowNumbers(df, ["file", "line"], expr("file != 4 AND line % 7 != 3"))

    filtered = [
        (file, line) for file, line in keys if file != 4 and (line < 0 or line % 7 != 3)
    ]
    expected = [(*key, n) for n, key in enumerate(filtered, start=1)]
    assert_same_rows(row_numbers.attach(df, "n"), expected)
    assert any_scale.range(1).select(row_numbers.n_rows()).first()[0] == len(keys)


def test_ties_share_a_rank_and_null_ranks_first(any_scale):
    df = make_df(any_scale, POINT_SCHEMA, POINTS)
    all_values = [x for _, _, x, _ in POINTS]
    assert_same_rows(
        with_ranks(df, "x", {"overall": [], "own": ["grp"]}, "id").select(
            "id", "overall", "own"
        ),
        [
            (row_id, rank(x, all_values), rank(x, get_group_values(group)))
            for row_id, group, x, _ in POINTS
        ],
    )


def test_mean_ranks_assign_average_rank_to_ties(any_scale):
    ranked_df = with_mean_ranks(
        make_df(any_scale, POINT_SCHEMA, POINTS), ["x", "y"], "id"
    )
    _, _, xs, ys = zip(*POINTS)
    assert_same_rows(
        ranked_df.select("id", "x_rank", "y_rank"),
        [
            (
                row_id,
                rank(x, xs) + (xs.count(x) - 1) / 2,
                rank(y, ys) + (ys.count(y) - 1) / 2,
            )
            for row_id, _, x, y in POINTS
        ],
    )


def test_top_per_group_includes_all_ties(any_scale):
    top_df = top_per_group(
        make_df(any_scale, POINT_SCHEMA, POINTS), ["grp"], "x", 9, "rank", "id"
    )
    ranks = [
        (row_id, rank(x, get_group_values(group))) for row_id, group, x, _ in POINTS
    ]
    assert_same_rows(
        top_df.select("id", "rank"), [entry for entry in ranks if entry[1] <= 9]
    )


def test_pareto_front_returns_non_dominated_points(any_scale):
    points = [point for point in POINTS if point[2] is not None]
    non_dominated = [
        (row_id, group, x, y)
        for row_id, group, x, y in points
        if not any(
            g == group and a >= x and b >= y and (a, b) != (x, y)
            for _, g, a, b in points
        )
    ]
    df = make_df(any_scale, POINT_SCHEMA, points)
    assert_same_rows(pareto_front(df, ["grp"], "x", "y", "id"), non_dominated)


def test_connected_components_on_chain_star_and_cycle_graphs(any_scale):
    chain = range(300)
    star = range(1000, 1100)
    cycle = range(-5, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((1050, leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], -5]),
    ]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]

    edges_df = make_df(any_scale, "a long, b long", edges)
    components = defaultdict(list)
    for node, component in collect_tuples(connected_components(edges_df).rows):
        components[component].append(node)

    expected = [list(cycle), list(chain), list(star), [2000, 2001]]
    assert sorted(map(sorted, components.values())) == expected


def test_adjacent_values_cross_window_boundaries(spark):
    for offset in (-1, 1):
        actual_df = with_adjacent_values(
            spark.range(1, 9001), "id", offset, other=col("id")
        )
        expected = [
            (n, n + offset if 1 <= n + offset <= 9000 else None) for n in range(1, 9001)
        ]
        assert sorted(collect_tuples(actual_df)) == expected


def test_nearest_neighbours_match_brute_force_search(any_scale):
    gauss = random.Random(4).gauss
    sizes = {"large": 900, "just over a leaf": 34, "few": 4, "no points": 1}
    rows = [
        (
            f"{group} {n:03d}",
            group,
            n % 2 == 1,
            round(gauss(0, 2), n % 3),
            round(gauss(0, 9), 0),
        )
        for group, size in sizes.items()
        for n in range(size)
    ]
    rows += [(f"copy {n:02d}", "large", n > 0, 0.0, 0.0) for n in range(60)]
    expected = []
    for key, group, _, *coords in (row for row in rows if not row[2]):
        points = (row for row in rows if row[2] and row[1] == group)
        nearest = sorted(
            (round(math.dist(coords, point[3:]), 6), point[0]) for point in points
        )[:3]
        expected += [
            (key, group, n, neighbour, dist)
            for n, (dist, neighbour) in enumerate(nearest, 1)
        ]

    df = make_df(
        any_scale, "id string, grp string, stored boolean, x double, y double", rows
    )
    assert_same_rows(
        find_nearest_neighbours(df, "grp", "id", ["x", "y"], col("stored"), 3, 6),
        expected,
    )


def get_filter_row_counts(plan) -> list[int]:
    """Return each Filter's output row count on an executed plan's leftmost branch, root first."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_filter_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_filter_row_counts(plan.plan())
    counts = (
        [plan.metrics().apply("numOutputRows").value()]
        if plan.nodeName() == "Filter"
        else []
    )
    return counts + (
        get_filter_row_counts(plan.children().head()) if plan.children().size() else []
    )


def test_neighbour_queries_outside_large_group_are_pruned_and_parallelized(spark):
    n_queries, columns = 300, list("uvwxyz")
    points = np.random.default_rng(6).normal(size=(20_000, len(columns)))
    points[:, 0] = -abs(points[:, 0])
    points[:n_queries, 0] = 1 - points[:n_queries, 0]
    expected = []
    for key, point in enumerate(points[:n_queries]):
        distances = np.linalg.norm(points[n_queries:] - point, axis=1).round(6)
        nearest = enumerate(distances.argsort(kind="stable")[:3].tolist(), 1)
        expected += [
            (key, "one", n, n_queries + idx, float(distances[idx]))
            for n, idx in nearest
        ]
    rows = [(key, "one", *point) for key, point in enumerate(points.tolist())]
    df = make_df(
        spark, "id long, grp string, " + ", ".join(f"{c} double" for c in columns), rows
    )

    actual_df = find_nearest_neighbours(
        df, "grp", "id", columns, col("id") >= n_queries, 3, 6
    )
    actual_df = actual_df.withColumn("task", spark_partition_id())
    results = actual_df.collect()

    assert sorted(row[:-1] for row in results) == expected
    _, n_ranked, *_ = get_filter_row_counts(
        actual_df._jdf.queryExecution().executedPlan()
    )
    assert 3 * n_queries <= n_ranked < 30 * n_queries
    assert len({row.task for row in results}) >= min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_key_set_lookup_prunes_buckets(spark, tmp_path):
    key_set = KeySet.store(spark.range(1000), "id", str(tmp_path), bucket_rows=50)
    probe_df = make_df(spark, "id long", [(7,), (7,), (5000,)])
    assert collect_tuples(key_set.among(probe_df).rows) == [(7,)]
    assert key_set.buckets_for(probe_df).count() < 150
    assert key_set.among(probe_df.limit(0)).rows.isEmpty()


def test_stratified_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(3000).withColumn("kind", expr("if(id < 40, 'few', 'many')"))

    def collect_sample(input_df):
        return sorted(
            collect_tuples(
                sample_strata(input_df, "kind", ["few", "many", "none"], "id", 50)
            )
        )

    sample = collect_sample(df)
    assert Counter(row[1:] for row in sample) == {
        ("few", 1.0): 40,
        ("many", 2960 / 50): 50,
    }
    assert sample == collect_sample(df.repartition(5))


def test_constraints_report_all_violations_per_row(spark):
    constraints = Constraints("id", ("id", "name"), {"name": 2, "note": 1})
    multibyte_name = "\N{TEST TUBE}" * 2
    rows = [
        ("1", multibyte_name, None),
        ("2", "", ""),
        (None, "ab ", "xy"),
        ("4", None, None),
    ]
    df = make_df(spark, "id string, name string, note string", rows)

    assert_same_rows(df.filter(constraints.are_met()), rows[:2])
    assert_same_rows(
        constraints.rejects(df).select("id", "reason"),
        [(None, "id:not_null,name:too_long,note:too_long"), ("4", "name:not_null")],
    )


@pytest.mark.parametrize("ids", [["a", "b", "a"], ["a", None]])
def test_duplicate_or_null_primary_key_raises(spark, ids):
    constraints = Constraints("id", (), {})
    constraints.check_primary_key(make_df(spark, "id string", [("a",), ("A",), ("",)]))
    with pytest.raises(VerificationError):
        constraints.check_primary_key(
            make_df(spark, "id string", [(value,) for value in ids])
        )


def test_primary_key_check_returns_row_count_or_reports_lowest_invalid_key(spark):
    def check_keys(*ids):
        df = make_df(spark, "id string", [(value,) for value in ids])
        return Constraints("id", (), {}).check_primary_key(df)

    assert (check_keys(), check_keys("a", "A", "")) == (0, 3)
    with pytest.raises(VerificationError, match="id 'b' occurs in 3"):
        check_keys("c", "c", "a", "b", "b", "b")
    with pytest.raises(VerificationError, match="id None occurs in 1"):
        check_keys("a", "a", None)
