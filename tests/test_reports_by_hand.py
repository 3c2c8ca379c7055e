"""Test warehouse views, reports and charts against hand-computed results on data with infinities.

The compounds are synthetic. Q1 and Q3 are 7 and 9 for pic50, -5 and -3 for logs, both 2 for logp
and both 400 for mw. The outliers are therefore the infinities, a logp of 6 and an mw of 520.
"""

import uuid

import pytest

from assaymill.errors import VerificationError
from assaymill.jobs.analyse import analyse
from assaymill.jobs.clean import clean_table, read_quality_report
from assaymill.jobs.reconcile import reconcile
from assaymill.jobs.warehouse import Warehouse
from assaymill.plans.reports import RANKING_VIEW, STANDING_REPORTS, SUMMARY_VIEW
from assaymill.plans.scripts import split_script
from assaymill.schemas import RAW_COMPOUNDS
from tests.compare import assert_same_rows, collect_tuples
from tests.tables import INF, make_df, raw_row

RAW_ROWS = [
    raw_row(1, "up", pic50=INF, logs=-3.0),
    raw_row(2, "down", pic50=-INF, logs=-5.0),
    raw_row(3, "best", pic50=9.0, logs=INF),
    raw_row(4, "edge", pic50=8.0, logs=-INF),
    raw_row(5, "weak", pic50=7.0, logs=-3.0),
    raw_row(6, "heavy", pic50=9.0, logs=-5.0, mw=520.0, target="K2"),
    raw_row(7, "good", pic50=8.5, logs=-1.5, target="K2"),
    raw_row(8, "greasy", pic50=6.5, logs=-5.0, logp=6.0, target="K2"),
    raw_row(9, None, pic50=8.5, logs=-3.0),
]
DATABASE = f"test_{uuid.uuid4().hex}"

EXPECTED_REPORTS = {
    "target_statistics": [
        ("K1", 5, 8.0, 1.0, 7.0, 9.0, 2.0, 400.0),
        ("K2", 3, 8.0, 1.323, 6.5, 9.0, 3.333, 440.0),
    ],
    "druglike_candidates": [
        ("best", "K1", 9.0, 2.0, None, 400.0, 80.0, 0, None, "High"),
        ("good", "K2", 8.5, 2.0, -1.5, 400.0, 80.0, 0, "Soluble", "High"),
    ],
    "cross_target_comparison": [
        ("up", "K1", None, 2.0, 8.0, None, 1),
        ("down", "K1", None, 2.0, 8.0, None, 1),
        ("best", "K1", 9.0, 2.0, 8.0, 1.0, 3),
        ("edge", "K1", 8.0, 2.0, 8.0, 0.0, 4),
        ("weak", "K1", 7.0, 2.0, 8.0, -1.0, 5),
        ("heavy", "K2", 9.0, 2.0, 8.0, 1.0, 1),
        ("good", "K2", 8.5, 2.0, 8.0, 0.5, 2),
        ("greasy", "K2", 6.5, 6.0, 8.0, -1.5, 3),
    ],
    "solubility_profile": [
        (None, 2, 2.0, 8.5, 400.0, 2),
        ("Moderately Soluble", 2, 2.0, 7.0, 400.0, 2),
        ("Soluble", 1, 2.0, 8.5, 400.0, 1),
        ("Poorly Soluble", 3, 3.333, 7.75, 440.0, 1),
    ],
    "outlier_report": [
        ("best", "K1", 9.0, 2.0, None, 400.0, "", "", "YES", ""),
        ("down", "K1", None, 2.0, -5.0, 400.0, "YES", "", "", ""),
        ("edge", "K1", 8.0, 2.0, None, 400.0, "", "", "YES", ""),
        ("greasy", "K2", 6.5, 6.0, -5.0, 400.0, "", "YES", "", ""),
        ("heavy", "K2", 9.0, 2.0, -5.0, 520.0, "", "", "", "YES"),
        ("up", "K1", None, 2.0, -3.0, 400.0, "YES", "", "", ""),
    ],
    "quality_metrics": [
        ("Total Compounds", "8"),
        ("Validated Records", "8"),
        ("Lipinski Compliant", "6"),
        ("High Potency (>8.0)", "3"),
        ("Outliers Flagged", "6"),
        ("Unique Targets", "2"),
    ],
}


@pytest.fixture(scope="module")
def cleaned_zone(spark, tmp_path_factory):
    zone_dir = str(tmp_path_factory.mktemp("cleaned"))
    clean_table(make_df(spark, RAW_COMPOUNDS, RAW_ROWS), zone_dir)
    return zone_dir


@pytest.fixture(scope="module")
def warehouse(spark, cleaned_zone, tmp_path_factory):
    test_warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), DATABASE
    )
    test_warehouse.load(cleaned_zone, "parquet")
    return test_warehouse


def test_cleaning_typed_rows_publishes_quality_report(spark, cleaned_zone):
    report = {
        row[:2]: row[2]
        for row in collect_tuples(read_quality_report(spark, cleaned_zone))
    }
    assert (report["totals", "records"], report["totals", "outliers_flagged"]) == (9, 6)
    assert (
        report["potency", "High"],
        report["pic50", "count"],
        report["pic50", "max"],
    ) == (5, 7, 9)


def test_summary_and_ranking_views_match_expected_rows(warehouse):
    assert_same_rows(
        warehouse.table(SUMMARY_VIEW),
        [
            ("K1", 5, 8.0, 2.0, -3.667, 400.0, 5, 100.0),
            ("K2", 3, 8.0, 3.333, -3.833, 440.0, 1, 33.3),
        ],
    )
    assert_same_rows(
        warehouse.table(RANKING_VIEW)
        .filter("target = 'K1'")
        .select("name", "logs", "potency_rank"),
        [
            ("up", -3.0, 1),
            ("down", -5.0, 1),
            ("best", None, 3),
            ("edge", None, 4),
            ("weak", -3.0, 5),
        ],
    )


@pytest.mark.parametrize(
    "statement", split_script(STANDING_REPORTS), ids=lambda stmt: stmt.name
)
def test_standard_report_matches_expected_rows_in_new_session(
    spark, warehouse, statement
):
    session = spark.newSession()
    session.catalog.setCurrentDatabase(DATABASE)
    assert (
        collect_tuples(session.sql(statement.sql)) == EXPECTED_REPORTS[statement.name]
    )


def test_analysis_returns_expected_charts_candidates_and_metrics(warehouse, tmp_path):
    analysis = analyse(warehouse.table(), str(tmp_path))

    assert_same_rows(
        analysis.target_potency_chart, [("K1", 8.0, "8.00"), ("K2", 8.0, "8.00")]
    )
    assert_same_rows(
        analysis.solubility_chart,
        [
            ("Poorly Soluble", 3, "3"),
            ("Moderately Soluble", 2, "2"),
            ("Soluble", 1, "1"),
        ],
    )
    assert_same_rows(
        analysis.property_scatter_points.filter("panel = 'mw'").select("x", "pic50"),
        [
            (400.0, 9.0),
            (400.0, 8.0),
            (400.0, 7.0),
            (520.0, 9.0),
            (400.0, 8.5),
            (400.0, 6.5),
        ],
    )
    candidates_df = analysis.top_candidates.select("name", "solubility_class")
    assert_same_rows(candidates_df, [("best", None), ("good", "Soluble")])
    assert dict(collect_tuples(analysis.metrics))["High Potency (>8.0)"] == "3"


def test_reconciliation_explains_all_quality_report_differences(
    warehouse, cleaned_zone, tmp_path
):
    assert_same_rows(
        reconcile(cleaned_zone, warehouse, str(tmp_path)),
        [
            ("records", 9, 1, 0, 8),
            ("lipinski_compliant", 7, 1, 0, 6),
            ("outliers_flagged", 6, 0, 0, 6),
            ("High", 5, 1, 1, 3),
            ("Insoluble", 0, 0, 0, 0),
            ("Poorly Soluble", 3, 0, 0, 3),
            ("Moderately Soluble", 3, 1, 0, 2),
            ("Soluble", 2, 0, 1, 1),
        ],
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        *EXPECTED_REPORTS,
        "reconciliation",
    }


def test_reconciliation_fails_against_different_cleaned_zone(
    spark, warehouse, tmp_path
):
    clean_table(make_df(spark, RAW_COMPOUNDS, RAW_ROWS[1:]), str(tmp_path / "other"))
    with pytest.raises(VerificationError, match="do not balance"):
        reconcile(str(tmp_path / "other"), warehouse, str(tmp_path / "reports"))
