"""Job output folders that are fully overwritten on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaymill.errors import MissingInputError, OutputConflictError
from assaymill.sources.files import join_path, exists, list_names, require_exists

_SUCCESS_MARKER = "_SUCCESS"

# Use RFC 4180 quoting and disable whitespace trimming so values round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Overwrite all partitions and write a success marker, regardless of the session config.
_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_WRITE_OPTIONS = {
    "parquet": {},
    # Multiline CSV files are not splittable, so keep each file small.
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": "1000000"},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"},
}
FILE_FORMATS = tuple(_WRITE_OPTIONS)


def publish(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return a DataFrame that reads the written output."""
    spark = df.sparkSession
    _check_safe_to_overwrite(spark, folder, partition_by)
    df.write.options(**_COMMIT_OPTIONS, **_WRITE_OPTIONS[file_format]).save(
        folder, format=file_format, mode="overwrite", partitionBy=partition_by
    )
    return read_published(spark, folder, df.schema, "output", file_format)


def read_published(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    description: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the output of :func:`publish`, raising an error if it is missing or incomplete."""
    if not exists(spark, join_path(folder, _SUCCESS_MARKER)):
        require_exists(spark, folder, description)
        raise MissingInputError(f"{description} at {folder} was not written completely")
    return spark.read.load(folder, file_format, schema, **_READ_OPTIONS[file_format])


def _check_safe_to_overwrite(
    spark: SparkSession, folder: str, partition_by: str | None
) -> None:
    """Guard against mistyped paths: raise if ``folder`` has unrelated files and no ``_SUCCESS``."""
    if exists(spark, join_path(folder, _SUCCESS_MARKER)):
        return
    output_prefixes = ("_temporary", "part-", f"{partition_by}=")
    unexpected_names = [
        name
        for name in list_names(spark, folder)
        if not name.startswith(output_prefixes)
    ]
    if unexpected_names:
        raise OutputConflictError(
            f"{folder} holds {unexpected_names[0]}, which no earlier run wrote"
        )
