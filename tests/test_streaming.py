"""Test that streaming results are independent of arrival order, batching, restarts and replays."""

import os
import random
import time

import pytest

from assaymill.jobs.registry import Registry
from assaymill.plans import intake
from assaymill.plans.loading import ENFORCED_CONSTRAINTS
from assaymill.queries import streams_sql
from assaymill.queries.inputs import raw_files, registry, revisions
from assaymill.sources.tables import INPUT_TABLES, stream_parquet
from assaymill.streaming.arrivals import ArrivalScreening, FileIngestion
from assaymill.streaming.dashboards import DailyQuality, Leaderboard, LiveSummary
from assaymill.streaming.tables import FirstRows, RevisionFeed
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import build_edge_case_tables, raw_row, write_part


def backdate(path):
    """Set a file's timestamps to one year ago, as if it had been restored from an archive."""
    os.utime(path, (time.time() - 365 * 86_400,) * 2)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that streams an edge-case table through a job and returns the job.

    Rows are shuffled and split into three micro-batches. The second batch's checkpoint commit is
    deleted to simulate a crash just before committing, so Spark replays that batch on restart.
    The last file is backdated to be much older than the others.
    """

    def run(job_factory, table):
        rows = build_edge_case_tables()[table]
        random.Random(1).shuffle(rows)
        source_dir = tmp_path / "arrivals"
        job_dir = tmp_path / "job"

        def write_parts_and_run(*parts):
            for part in parts:
                write_part(source_dir / f"{part}.parquet", table, rows[part::3])
                if part == 2:
                    backdate(source_dir / f"{part}.parquet")
            job = job_factory(str(job_dir))
            job.catch_up(
                stream_parquet(spark, str(source_dir), INPUT_TABLES[table], table, 1)
            )
            return job

        write_parts_and_run(0, 1)
        for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        return write_parts_and_run(2)

    return run


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (FirstRows, "raw_compounds", streams_sql.STREAM_FIRST_ROW_PER_NAME),
        (DailyQuality, "raw_compounds", streams_sql.STREAM_DAILY_QUALITY),
        (LiveSummary, "compound_registry", streams_sql.STREAM_COMPOUND_SUMMARY),
        (Leaderboard, "compound_registry", streams_sql.STREAM_TOP_THREE_PER_TARGET),
    ],
    ids=["first rows", "daily quality", "summary", "leaderboard"],
)
def test_streaming_table_matches_reference_sql(spark, feed, odd_data, kind, table, sql):
    job = feed(lambda job_dir: kind(spark, job_dir), table)
    assert_matches_sql(job.read().toArrow(), sql, odd_data)


def test_backdated_file_is_processed_with_default_batch_limit(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    table = "raw_compounds"

    def run_stream():
        stream_df = stream_parquet(spark, str(source_dir), INPUT_TABLES[table], table)
        return (
            FirstRows(spark, str(tmp_path / "job"))
            .catch_up(stream_df)
            .select("row_id", "name")
        )

    write_part(source_dir / "new.parquet", table, [raw_row(5, "x")])
    assert_same_rows(run_stream(), [(5, "x")])
    write_part(source_dir / "old.parquet", table, [raw_row(1, "x"), raw_row(2, "y")])
    backdate(source_dir / "old.parquet")
    assert_same_rows(run_stream(), [(1, "x"), (2, "y")])


def test_ingested_and_quarantined_rows_are_written_exactly_once(spark, feed, odd_data):
    job = feed(lambda job_dir: FileIngestion(spark, job_dir), "raw_files")
    assert_matches_sql(job.read().toArrow(), streams_sql.STREAM_INGEST_FILES, odd_data)
    validated_df = intake.validate_lines(
        intake.split_into_lines(raw_files(spark, odd_data))
    )
    assert_same_rows(
        job.ingested().quarantine, intake.select_quarantine_entries(validated_df)
    )


def test_alerts_are_emitted_exactly_once(spark, feed, odd_data):
    job = feed(
        lambda job_dir: ArrivalScreening(registry(spark, odd_data), job_dir),
        "raw_compounds",
    )
    assert_matches_sql(
        job.read().toArrow(), streams_sql.STREAM_SCREEN_ARRIVALS, odd_data
    )


def test_revisions_are_upserted_or_rejected_exactly_once(spark, feed, odd_data):
    initial_df = registry(spark, odd_data)
    job = feed(
        lambda job_dir: RevisionFeed(Registry(initial_df, job_dir)),
        "compound_revisions",
    )

    merged_df = job.read().drop("load_timestamp", "revised_at")
    assert_matches_sql(
        merged_df.toArrow(), streams_sql.STREAM_UPSERT_REVISIONS, odd_data
    )
    rejected_df = Registry(initial_df, job.folder).rejected_revisions.read()
    assert_same_rows(
        rejected_df.select("revision_id", "reason"),
        ENFORCED_CONSTRAINTS.rejects(revisions(spark, odd_data))
        .select("revision_id", "reason")
        .distinct(),
    )
