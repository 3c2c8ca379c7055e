"""Test output publishing, versioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from assaymill.errors import (
    AssaymillError,
    MissingInputError,
    OutputConflictError,
    VerificationError,
)
from assaymill.session import run_concurrently
from assaymill.operators.merging import MergeRule, MergingTable
from assaymill.sources.published import publish, read_published
from assaymill.sources.scratch import (
    CHECKPOINT_SETTING,
    keeping_last_table,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from assaymill.sources.versioned import VersionedTable


def ids(df):
    return sorted(row.id for row in df.collect())


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_publish_overwrites_previous_output(spark, tmp_path):
    publish(spark.range(5), str(tmp_path))
    assert ids(publish(spark.range(2), str(tmp_path))) == [0, 1]


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(OutputConflictError):
        publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_partial_output_is_unreadable_but_can_be_overwritten(spark, tmp_path):
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "part-00000.parquet").write_bytes(b"PAR1")
    with pytest.raises(MissingInputError, match="not written completely"):
        read_published(spark, str(tmp_path), spark.range(1).schema, "output")
    assert ids(publish(spark.range(1), str(tmp_path))) == [0]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), spark.range(1).schema)


def test_read_returns_latest_snapshot_and_later_appends(spark, open_table):
    assert ids(open_table().read()) == []
    open_table().append(spark.range(9, 10))
    open_table().replace(spark.range(2), batch_id=4)
    open_table().append(spark.range(5, 6))
    assert ids(open_table().read()) == [0, 1, 5]
    assert open_table().has_batch(4) and not open_table().has_batch(5)


def test_compaction_preserves_rows_and_latest_batch_id(spark, open_table):
    for batch_id in range(3):
        open_table().append(spark.range(1), batch_id)
        open_table().compact_if_scattered(max_additions=2)
    assert len(open_table().commits()) == 1
    assert ids(open_table().read()) == [0, 0, 0] and open_table().has_batch(2)


def test_small_merges_do_not_rewrite_large_snapshot(spark, open_table):
    versioned_table = open_table()
    versioned_table.replace(spark.range(200_000))
    (base_commit,) = versioned_table.commits()
    table = MergingTable(versioned_table, MergeRule("id", lambda df: df.distinct()))

    for batch_id in range(60):
        table.merge(spark.range(199_999, 200_001 + batch_id, 1 + batch_id, 1), batch_id)

    assert (
        versioned_table.commits()[0] == base_commit
        and len(versioned_table.commits()) <= 16
    )
    assert table.read().count() == 200_060 and versioned_table.has_batch(59)


def test_keeping_last_table_deletes_intermediate_tables(spark):
    with scratch_scope():
        with keeping_last_table(spark):
            first_dir, last_dir = (
                to_local_path(create_scratch_folder(spark, label))
                for label in ("first", "last")
            )
        assert not first_dir.exists() and last_dir.exists()
    assert not last_dir.exists()


def test_failed_write_or_validation_leaves_table_unchanged(spark, open_table):
    open_table().replace(spark.range(2))
    with pytest.raises(VerificationError), open_table().staged(
        spark.range(3)
    ) as staged_df:
        assert (ids(staged_df), ids(open_table().read())) == ([0, 1, 2], [0, 1])
        raise VerificationError("refused")
    with pytest.raises(PySparkException):
        open_table().append(
            spark.range(50).filter(assert_true(col("id") < 49).isNull())
        )
    assert ids(open_table().read()) == [0, 1]


def test_data_without_commit_marker_is_ignored(spark, open_table, tmp_path):
    open_table().replace(spark.range(2))
    spark.range(7).write.parquet(str(tmp_path / "0000000001_snapshot_-1_stopped"))
    open_table().append(spark.range(2, 3))
    assert ids(open_table().read()) == [0, 1, 2]


def test_writer_deletes_only_its_own_outdated_versions(spark, open_table, tmp_path):
    open_table().replace(spark.range(1))
    table = open_table()
    for size in range(4):
        table.replace(spark.range(size))
    assert sorted(int(path.name[:10]) for path in tmp_path.glob("0*")) == [0, 3, 4]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_dir = to_local_path(create_scratch_folder(spark, "lasting"))
    with scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "brief")
        )
        scoped_dir = to_local_path(materialized_df.inputFiles()[0]).parent
        assert ids(materialized_df) == [0, 1, 2]
    assert (
        outer_dir.parent
        == scoped_dir.parent
        == to_local_path(get_checkpoint_dir(spark))
    )
    assert outer_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(make_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(AssaymillError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_cluster_session())
