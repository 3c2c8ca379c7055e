"""Test warehouse loading, validation, refresh and analysis."""

import uuid

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnotnull, lit

from assaymill.errors import MissingInputError, VerificationError
from assaymill.jobs.analyse import analyse, run_script
from assaymill.jobs.clean import clean_table, read_cleaned
from assaymill.jobs.refresh import RefreshPipeline
from assaymill.jobs.tables import open_table
from assaymill.jobs.warehouse import Warehouse
from assaymill.plans import reports
from assaymill.plans.loading import find_view_mismatches
from assaymill.plans.reports import SUMMARY_VIEW
from assaymill.plans.scripts import split_script
from assaymill.queries import reports_sql, warehouse_sql
from assaymill.queries.inputs import registry
from assaymill.queries.warehouse import load_warehouse
from assaymill.schemas import RAW_COMPOUNDS, WAREHOUSE_COMPOUNDS
from assaymill.sources.published import publish
from assaymill.sources.tables import table_location
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_read,
    collect_tuples,
)
from tests.tables import make_df, raw_row, record

RAW_ROWS = [
    raw_row(1, "a", hba=6, pic50=9.0),
    raw_row(2, None, hba=None),
    raw_row(3, "b", hba=7),
    raw_row(4, "c", hba=None, target="t" * 51),
    raw_row(5, "d", hba=None, target=None),
    raw_row(6, "a"),
]


def unique_database_name():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def cleaned_zone(spark, tmp_path_factory):
    zone_dir = str(tmp_path_factory.mktemp("cleaned"))
    clean_table(make_df(spark, RAW_COMPOUNDS, RAW_ROWS), zone_dir)
    return zone_dir


@pytest.fixture(scope="module")
def warehouse(spark, cleaned_zone, tmp_path_factory):
    test_warehouse = Warehouse(
        spark,
        str(tmp_path_factory.mktemp("the lab's warehouse")),
        unique_database_name(),
    )
    test_warehouse.load(cleaned_zone, "parquet")
    return test_warehouse


@pytest.mark.parametrize("tables", ["small_data", "odd_data", "empty_data"])
def test_loaded_table_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded_df = load_warehouse(spark, data_dir)
    assert loaded_df.schema.simpleString() == WAREHOUSE_COMPOUNDS.simpleString()
    assert (
        loaded_df.schema["load_timestamp"].metadata["CURRENT_DEFAULT"]
        == "current_timestamp()"
    )
    actual = loaded_df.toArrow()
    assert (
        actual["load_timestamp"].null_count == 0
        and len(actual["load_timestamp"].unique()) <= 1
    )
    sql = warehouse_sql.LOADED_ROWS_WITHOUT_TIMESTAMP
    assert_matches_sql(actual.drop_columns("load_timestamp"), sql, data_dir)


def test_constraint_violations_are_quarantined_and_leave_id_gaps(warehouse):
    assert_same_rows(
        warehouse.table().select("record_id", "hba"),
        [("MOL_0001", 6), ("MOL_0003", 7), ("MOL_0005", 7)],
    )
    assert_same_rows(
        warehouse.quarantine().select("record_id", "reason"),
        [("MOL_0002", "name:not_null"), ("MOL_0004", "target:too_long")],
    )


def test_reload_changes_only_load_timestamp(warehouse, cleaned_zone):
    before = collect_tuples(warehouse.table())
    after = collect_tuples(warehouse.load(cleaned_zone, "parquet"))
    assert_same_rows([row[:-1] for row in after], [row[:-1] for row in before])
    assert after[0][-1] > before[0][-1]


def test_load_counts_rows_and_validates_keys_in_one_scan(spark, tmp_path):
    rows = [raw_row(row_id, f"c{row_id}") for row_id in range(200)]
    zone_dir = str(tmp_path / "cleaned")
    clean_table(make_df(spark, RAW_COMPOUNDS, rows), zone_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), unique_database_name())

    # Expect one scan to load, one to validate keys and four to check the views against the table.
    assert (
        len(rows)
        < count_rows_read(spark, lambda: warehouse.load(zone_dir, "parquet"))
        < 6.5 * len(rows)
    )


def test_failed_load_leaves_warehouse_unchanged(
    spark, warehouse, cleaned_zone, tmp_path
):
    cleaned_df = read_cleaned(spark, cleaned_zone, "parquet")
    publish(cleaned_df.union(cleaned_df), str(tmp_path / "compounds_parquet"))
    table_before = collect_tuples(warehouse.table())
    quarantine_before = collect_tuples(warehouse.quarantine())

    with pytest.raises(VerificationError, match="record_id 'MOL_0001' occurs in 2"):
        warehouse.load(str(tmp_path), "parquet")
    with pytest.raises(MissingInputError, match="cleaned zone"):
        warehouse.load(str(tmp_path), "csv")

    assert_same_rows(warehouse.table(), table_before)
    assert_same_rows(warehouse.quarantine(), quarantine_before)


def test_failed_view_validation_preserves_previous_load(
    warehouse, cleaned_zone, monkeypatch
):
    table_before = collect_tuples(warehouse.table())
    summarize = reports.summarize
    monkeypatch.setattr(
        reports, "summarize", lambda df: summarize(df.where("name != 'b'"))
    )

    with pytest.raises(VerificationError, match="the views disagree"):
        warehouse.load(cleaned_zone, "parquet")

    assert_same_rows(warehouse.table(), table_before)
    assert_same_rows(warehouse.stored_rows(), table_before)


def test_unaccounted_raw_row_fails_reconciliation(spark, warehouse):
    warehouse.account_for(make_df(spark, RAW_COMPOUNDS, RAW_ROWS))
    with pytest.raises(VerificationError, match="does not balance"):
        warehouse.account_for(
            make_df(spark, RAW_COMPOUNDS, [*RAW_ROWS, raw_row(7, "unloaded")])
        )


def test_view_mismatches_are_detected(warehouse):
    compounds_df = warehouse.table()
    summary_df = warehouse.table(SUMMARY_VIEW)
    top_df = warehouse.top_three()

    def get_mismatched_targets(*views):
        return [
            row.target for row in find_view_mismatches(compounds_df, *views).collect()
        ]

    assert get_mismatched_targets(summary_df.where(isnotnull("target")), top_df) == [
        None
    ]
    assert get_mismatched_targets(summary_df, top_df.where("potency_rank = 1")) == [
        "K1"
    ]
    assert get_mismatched_targets(
        summary_df, top_df.withColumn("potency_rank", lit(1))
    ) == ["K1"]


def test_refresh_resumes_after_interrupted_load(spark, odd_data, tmp_path, monkeypatch):
    def make_pipeline():
        return RefreshPipeline(
            spark,
            table_location(odd_data, "raw_files"),
            str(tmp_path),
            unique_database_name(),
        )

    def get_completed_stage_mtimes():
        paths = [*tmp_path.glob("landing/**/*"), *tmp_path.glob("cleaned/**/*")]
        return {path: path.stat().st_mtime_ns for path in paths}

    def raise_interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "register", raise_interrupt)
        make_pipeline().start()
    with pytest.raises(MissingInputError, match="stage load is not finished"):
        make_pipeline().run_stage("analyse")
    mtimes_before = get_completed_stage_mtimes()

    assert [row.reused for row in make_pipeline().resume().collect()] == [
        True,
        True,
        False,
        False,
    ]

    assert get_completed_stage_mtimes() == mtimes_before
    pipeline = make_pipeline()
    assert [row.reused for row in pipeline.resume().collect()] == [True] * 4
    summary_df = pipeline.warehouse.table(SUMMARY_VIEW)
    assert_matches_sql(summary_df.toArrow(), warehouse_sql.FULL_REFRESH, odd_data)
    pipeline.start(stop_after="land")
    with pytest.raises(MissingInputError, match="stage clean is not finished"):
        pipeline.run_stage("load")


def test_analysis_overwrites_all_previous_outputs(
    spark, small_data, odd_data, tmp_path
):
    analyse(registry(spark, small_data), str(tmp_path))
    analysis = analyse(registry(spark, odd_data), str(tmp_path))

    statements = (
        reports_sql.COMPOUND_SUMMARY,
        reports_sql.TARGET_POTENCY_CHART,
        reports_sql.PROPERTY_SCATTER_POINTS,
        reports_sql.SOLUBILITY_CHART,
        reports_sql.TOP_CANDIDATES,
        reports_sql.RUN_ANALYSIS,
    )
    for name, sql in zip(analysis._fields, statements, strict=True):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)).toArrow(), sql, odd_data
        )
    assert pd.read_parquet(
        tmp_path / "target_summary"
    ).avg_pic50.is_monotonic_decreasing


def test_saved_standard_reports_match_reference_sql(spark, odd_data, tmp_path):
    for row in run_script(registry(spark, odd_data), str(tmp_path)).collect():
        saved_report = spark.read.parquet(str(tmp_path / row.report)).toArrow()
        assert_matches_sql(
            saved_report, getattr(reports_sql, row.report.upper()), odd_data
        )


@pytest.mark.parametrize("name", ["druglike_candidates", "outlier_report"])
def test_sorted_report_scans_once_and_preserves_duplicates_and_nulls(
    any_scale, tmp_path, name
):
    overrides = {"pic50": 9.0, "lipinski_compliant": 1, "pic50_outlier": 1}
    null_key_row = record(3, record_id=None, name=None, **overrides)
    rows = [
        record(2, **overrides),
        record(1, **overrides),
        record(1, **overrides),
        null_key_row,
    ]
    compounds_df = publish(make_df(any_scale, WAREHOUSE_COMPOUNDS, rows), str(tmp_path))
    report_df = reports.run_standard_report(compounds_df, name)
    actual = []

    assert count_rows_read(
        any_scale, lambda: actual.extend(report_df.collect())
    ) == len(rows)
    assert [row.name for row in actual] == [None, "c1", "c1", "c2"]


def test_custom_script_runs_against_table_and_views(warehouse, tmp_path):
    script = """
        -- report: leaders
        SELECT name AS Name, 'a;b' AS NOTE FROM potency_ranking WHERE potency_rank = 1;;
        /* nothing; here */ ;
        CREATE OR REPLACE TEMPORARY VIEW no_rows AS SELECT * FROM compound_summary WHERE false;
        SELECT * FROM no_rows -- the end; really
    """
    assert [
        row[:3]
        for row in collect_tuples(run_script(warehouse.table(), str(tmp_path), script))
    ] == [
        (1, "leaders", 2),
        (2, "statement_2", 0),
        (3, "statement_3", 0),
    ]
    assert list(pd.read_parquet(tmp_path / "leaders").columns) == ["name", "note"]


def test_invalid_last_statement_fails_before_writing_output(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        run_script(
            warehouse.table(), str(tmp_path), "SELECT 1; SELECT typo FROM compounds"
        )
    assert not list(tmp_path.iterdir())


def test_duplicate_statement_names_are_rejected():
    with pytest.raises(ValueError, match="two statements are named same"):
        split_script("-- report: same\nSELECT 1;\n-- report: same\nSELECT 2")


@pytest.mark.parametrize(
    "table", ["no_such_table", "no/such/warehouse", "no_such.parquet"]
)
def test_missing_table_error_includes_table_name(spark, table):
    with pytest.raises(MissingInputError, match=table):
        open_table(spark, table)
