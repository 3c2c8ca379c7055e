"""Land submissions unmodified in the raw zone before any parsing."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.jobs.csv_folder import CsvFolder
from assaymill.schemas import RAW_FILES
from assaymill.sources.raw_zone import RawZone
from assaymill.sources.scratch import scratch_scope
from assaymill.sources.tables import is_parquet, read_parquet


@scratch_scope()
def land(spark: SparkSession, source: str, raw_zone: str) -> DataFrame:
    """Store the submissions at ``source`` in the raw zone and return the zone's file listing.

    A ``source`` ending in ``.parquet`` is read as a table with one row per file. Any other path is
    read as a file or directory, and every file is landed regardless of name or size.
    """
    if is_parquet(source):
        files_df = read_parquet(spark, source, RAW_FILES, "table of submitted files")
    else:
        files_df = CsvFolder(spark, source).whole_files()
    zone = RawZone(spark, raw_zone)
    zone.store(files_df)
    return zone.listing()
