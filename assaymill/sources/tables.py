"""Readers for input tables, each a ``<name>.parquet`` file or folder in one data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaymill import schemas
from assaymill.sources.files import join_path, require_exists

INPUT_TABLES = {
    "raw_compounds": schemas.RAW_COMPOUNDS,
    "raw_files": schemas.RAW_FILES,
    "compound_registry": schemas.COMPOUND_REGISTRY,
    "compound_revisions": schemas.COMPOUND_REVISIONS,
    "kinase_targets": schemas.KINASE_TARGETS,
    "kinase_panel": schemas.KINASE_PANEL,
    "lab_readings": schemas.LAB_READINGS,
}
# Split a large backlog into micro-batches so an interruption loses at most one batch of work.
_DEFAULT_BATCH_OPTIONS = {"maxBytesPerTrigger": 2**39}
# By default Spark ignores files over a week older than the newest, which could skip moved files.
_MAX_FILE_AGE = "365000d"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return join_path(data_dir, f"{name}.parquet")


def is_parquet(location: str) -> bool:
    """Return whether ``location`` has a ``.parquet`` extension."""
    return location.rstrip("/").endswith(".parquet")


def read_parquet(
    spark: SparkSession, location: str, schema: StructType, description: str
) -> DataFrame:
    """Read Parquet with an explicit schema; ``description`` is used in the missing-input error."""
    require_exists(spark, location, description)
    return spark.read.schema(schema).parquet(location)


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    description: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a folder, as a stream.

    Files are processed regardless of age, so the source tracks the name of every file it has read.
    """
    require_exists(spark, location, description)
    batch_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else _DEFAULT_BATCH_OPTIONS
    )
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, **batch_options
    )
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``."""
    return read_parquet(
        spark, table_location(data_dir, name), INPUT_TABLES[name], f"table {name}"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` as a stream."""
    location = table_location(data_dir, name)
    return stream_parquet(spark, location, INPUT_TABLES[name], f"table {name}")
