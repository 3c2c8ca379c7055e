"""Export the registry as CSV for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaymill.functions.cells import missing_as_null
from assaymill.operators.columns import columns_of_type, nan_as_null
from assaymill.schemas import COMPOUND_REGISTRY
from assaymill.sources.files import join_path
from assaymill.sources.published import publish


def export_csv(registry_df: DataFrame, output: str) -> DataFrame:
    """Write ``registry_df`` as CSV files with headers and return the data read back from them.

    NaN is written as an empty cell, and markers such as ``NA`` are read as null. All other values
    round-trip exactly. ``record_id`` is never null, so it is read literally.
    """
    export_df = nan_as_null(registry_df.select(COMPOUND_REGISTRY.names))
    published_df = publish(export_df, join_path(output, "registry_csv"), "csv")
    string_cols = [
        name for name in columns_of_type(published_df, "string") if name != "record_id"
    ]
    return published_df.fillna({"record_id": ""}).withColumns(
        {name: missing_as_null(col(name)) for name in string_cols}
    )
