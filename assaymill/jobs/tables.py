"""Read a compound table from any supported source."""

from pyspark.sql import DataFrame, SparkSession

from assaymill.errors import MissingInputError
from assaymill.jobs.registry import open_records_table
from assaymill.jobs.warehouse import Warehouse
from assaymill.schemas import COMPOUND_REGISTRY
from assaymill.sources.files import exists
from assaymill.sources.tables import is_parquet, read_parquet


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the records in ``table``.

    ``table`` can be a ``*.parquet`` registry path, the directory of a warehouse or a registry
    working copy, or a catalog table name.
    """
    if is_parquet(table):
        return read_parquet(spark, table, COMPOUND_REGISTRY, "compound table")
    if "/" in table or exists(spark, table):
        working_copy = open_records_table(spark, table)
        return (
            working_copy.read()
            if working_copy.versions.exists()
            else Warehouse(spark, table).stored_rows()
        )
    if not spark.catalog.tableExists(table):
        raise MissingInputError(f"compound table {table} is not in the catalog")
    return spark.table(table)
