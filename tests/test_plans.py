"""Tests for query result ordering and physical plan scalability."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_first,
    rank,
    spark_partition_id,
)

from assaymill.functions.numeric import round_to
from assaymill.operators.joins import MAX_BROADCAST_BYTES_CONF
from assaymill.operators.ranking import with_mean_ranks
from assaymill.plans.cleaning import clean
from assaymill.plans.reports import (
    RANKING_VIEW,
    with_derived_fields,
    run_standard_report,
    evaluate_view,
)
from assaymill.queries.catalog import QUERIES
from assaymill.queries.inputs import raw_compounds
from assaymill.schemas import COMPOUND_REGISTRY
from tests.compare import get_physical_plan, collect_tuples
from tests.tables import INF, NAN, make_df, record

# Query name -> (sort columns, descending). Null sorts as the highest value.
SORT_ORDERS = {
    "compound_summary": (["n_compounds"], True),
    "target_statistics": (["avg_potency"], True),
    "druglike_candidates": (["pic50"], True),
    "top_candidates": (["pic50"], True),
    "solubility_chart": (["n_compounds"], True),
    "class_distribution": (["property", "n_compounds"], True),
    "top_three_per_target": (["target", "potency_rank"], False),
    "cross_target_comparison": (["target", "potency_rank"], False),
    "solubility_profile": (["avg_logp"], False),
    "outlier_report": (["name"], False),
    "target_potency_chart": (["avg_pic50"], False),
}


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_query_results_are_sorted(spark, small_data, name):
    columns, descending = SORT_ORDERS[name]
    result = QUERIES[name](spark, small_data).toArrow()
    keys = [
        [(value is None, value) for value in row]
        for row in collect_tuples(result.select(columns))
    ]
    assert len(keys) > 1 and keys == sorted(keys, reverse=descending)


@pytest.mark.parametrize(
    "name",
    [
        "first_row_per_name",
        "assign_record_ids",
        "dropped_rows",
        "batch_quality",
        "shared_structures",
        "feed_registry_diff",
        "potency_ranking",
        "cross_target_comparison",
        "candidate_tradeoffs",
        "target_class_summary",
        "file_intake_report",
    ],
)
def test_plans_avoid_single_partition_cross_joins_and_python_udfs(
    at_scale, small_data, name
):
    plan = get_physical_plan(QUERIES[name](at_scale, small_data))
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|InPandas", plan
    )


def test_ranking_view_avoids_partition_skew_when_half_the_rows_tie(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    compounds_df = session.range(600_000).selectExpr(
        "string(id) AS record_id",
        "'K1' AS target",
        "if(id % 2 = 0, 7.5D, id % 1000 / 100) AS pic50",
        "'validated' AS data_quality",
        *(
            f"0 AS {column}"
            for column in ("name", "logp", "logs", "lipinski_compliant")
        ),
    )

    ranked_df = evaluate_view(compounds_df, RANKING_VIEW)

    sizes = [
        row["count"]
        for row in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 600_000 and max(sizes) < 0.3 * sum(sizes)
    window_rank = rank().over(Window.partitionBy("target").orderBy(desc("pic50")))
    assert (
        ranked_df.withColumn("expected", window_rank)
        .where("potency_rank != expected")
        .isEmpty()
    )


def test_cross_target_comparison_shuffles_and_sorts_compounds_once(
    at_scale, small_data
):
    plan = get_physical_plan(QUERIES["cross_target_comparison"](at_scale, small_data))
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort)\nInput .*\bname#", plan, re.MULTILINE
    )
    assert operators == ["Exchange", "Sort"]


def test_cross_target_comparison_ranks_and_sorts_large_ties_with_close_values(at_scale):
    tied_values = "array(7.5D, 7.500001D, NULL)[id % 4]"
    other_values = (
        "array(9D, 7.5000011D, 7.5000005D, 7.500000000000001D, 7.4999999D)[id % 5]"
    )
    compounds_df = at_scale.range(90_000).selectExpr(
        "string(id) AS record_id",
        "if(id % 101 = 0, 'K1', NULL) AS target",
        f"if(id % 4 < 3, {tied_values}, {other_values}) AS pic50",
        "'validated' AS data_quality",
        *(
            f"0 AS {column}"
            for column in ("name", "logp", "logs", "lipinski_compliant")
        ),
    )
    target_window = Window.partitionBy("target")
    mean = avg("pic50").over(target_window)
    expected_df = compounds_df.select(
        *("name", "target", "pic50", "logp"),
        round_to(mean, 3),
        round_to(col("pic50") - mean, 3),
        rank().over(target_window.orderBy(desc_nulls_first("pic50"))).alias("rank"),
    ).orderBy(asc_nulls_last("target"), "rank")

    assert collect_tuples(
        run_standard_report(compounds_df, "cross_target_comparison")
    ) == collect_tuples(expected_df)


def test_cross_target_comparison_handles_edge_cases_and_duplicates(any_scale):
    records = [
        record(1, target=None, pic50=6.0),
        record(1, target=None, pic50=6.0),
        record(2, target=None, pic50=NAN),
        record(3, target="", pic50=INF),
        record(4, pic50=-3.0),
        record(5, pic50=-0.0),
        record(6, pic50=0.0),
        record(7, pic50=None, record_id=None, name=None),
        record(8, data_quality=None),
    ]
    compounds_df = with_derived_fields(make_df(any_scale, COMPOUND_REGISTRY, records))

    assert collect_tuples(
        run_standard_report(compounds_df, "cross_target_comparison")
    ) == [
        ("c3", "", None, 2.0, None, None, 1),
        (None, "K1", None, 2.0, -1.0, None, 1),
        ("c5", "K1", 0.0, 2.0, -1.0, 1.0, 2),
        ("c6", "K1", 0.0, 2.0, -1.0, 1.0, 2),
        ("c4", "K1", -3.0, 2.0, -1.0, -2.0, 4),
        ("c2", None, None, 2.0, 6.0, None, 1),
        ("c1", None, 6.0, 2.0, 6.0, 0.0, 2),
        ("c1", None, 6.0, 2.0, 6.0, 0.0, 2),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(QUERIES["solubility_chart"](spark, small_data))
    assert "EqualTo(data_quality,validated)" in plan
    assert "ReadSchema: struct<logs:double,data_quality:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "quality_metrics",
        "missing_profile",
        "class_distribution",
        "property_scatter_points",
    ],
)
def test_multi_row_reports_scan_input_once(spark, small_data, name):
    assert get_physical_plan(QUERIES[name](spark, small_data)).count("ReadSchema") == 1


@pytest.mark.parametrize("name", ["top_candidates", "druglike_candidates"])
def test_potency_filter_is_pushed_down(spark, small_data, name):
    assert "GreaterThan(pic50,8.0)" in get_physical_plan(
        QUERIES[name](spark, small_data)
    )


def test_only_small_rank_lookups_are_broadcast(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_CONF, "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    df = session.range(1000).selectExpr(
        "id", "id / 2 AS a", "id % 2 / 1 AS few", "-id / 2 AS b"
    )

    ranked_df = with_mean_ranks(df, ["a", "few", "b"], "id")

    joins = re.findall(
        r"^\(\d+\) (\w+Join)", get_physical_plan(ranked_df), re.MULTILINE
    )
    assert joins.count("BroadcastHashJoin") == 1 and len(joins) == 3
    assert collect_tuples(
        ranked_df.where("id = 1").select("a_rank", "few_rank", "b_rank")
    ) == [(999, 250.5, 2)]


def test_clean_avoids_shuffle_when_index_is_broadcast(spark, small_data):
    plan = get_physical_plan(clean(raw_compounds(spark, small_data), ["row_id"]).rows())
    assert not re.findall(r"\bExchange\b|\bSort\b", plan)


def test_reports_do_not_overwrite_user_temp_view(spark, small_data):
    session = spark.newSession()
    session.range(3).createOrReplaceTempView("compounds")
    for name in ("potency_ranking", "cross_target_comparison"):
        QUERIES[name](session, small_data)
    assert session.table("compounds").columns == ["id"]
    assert "potency_rank" in session.table("potency_ranking").columns
