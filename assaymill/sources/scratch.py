"""Materialize intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from assaymill.errors import AssaymillError
from assaymill.sources.files import NewFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 4

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")
_folders_in_scope: ContextVar[list[NewFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If unset, fall back to a temp directory in local mode only, as cluster nodes do not share one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise AssaymillError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assaymill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when its scope or the application exits."""
    folder = NewFolder(
        spark, join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    )
    _register_for_cleanup(folder)
    return folder.location


def _register_for_cleanup(folder: NewFolder) -> None:
    scope = _folders_in_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)


@contextmanager
def scratch_scope() -> Iterator[list[NewFolder]]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Use this for work that writes out all of its results, such as a job or a micro-batch.
    """
    folders: list[NewFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield folders
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def keeping_last_table(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables written in the block except the last one.

    Shuffle files are deleted as soon as each step is written instead of at garbage collection,
    so peak shuffle disk usage is that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope() as folders:
            yield
            result_folder = folders.pop()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    _register_for_cleanup(result_folder)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to a scratch table.

    Unlike a checkpoint, Parquet supports column pruning on later reads and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    location = create_scratch_folder(spark, prefix)
    rows.write.parquet(location, mode="append")
    return spark.read.schema(rows.schema).parquet(location)


def materialize_partitioned(
    rows: DataFrame, prefix: str, partition_by: str
) -> DataFrame:
    """Like :func:`materialize`, but partitioned by the low-cardinality column ``partition_by``.

    Later reads that filter on this column benefit from partition pruning.
    """
    spark = rows.sparkSession
    location = create_scratch_folder(spark, prefix)
    # Without a concurrent writer per output partition, each task sorts by the partition column.
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        rows.write.parquet(location, mode="append", partitionBy=partition_by)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """:func:`materialize` the rows and collect ``metrics`` in the same pass; null metrics become 0.

    Metrics are observed in the write tasks, which Spark counts only once even if they are retried.
    """
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs), prefix)
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }
