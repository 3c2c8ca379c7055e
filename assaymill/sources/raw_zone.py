"""Raw zone storage for unmodified submitted files, each with a unique object key.

Submissions are a few kilobytes each. Listing and opening billions of small files would be too
slow, so the zone packs them into Parquet with one row per file, containing its key, size and
binary content. Listing the zone is then a parallel scan of three narrow columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, octet_length

from assaymill.schemas import RAW_OBJECTS
from assaymill.sources.files import join_path
from assaymill.sources.published import publish, read_published

_PREFIX = "raw"


class RawZone:
    """Reads and writes the raw zone under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._location = join_path(folder, _PREFIX)

    def store(self, files_df: DataFrame) -> None:
        """Overwrite the zone with ``files_df`` (file_id, file_name, modified_at, body)."""
        objects_df = files_df.select(
            "file_id",
            concat_ws("/", lit(_PREFIX), "file_id", "file_name").alias("object_key"),
            octet_length("body").cast("long").alias("size_bytes"),
            "file_name",
            "modified_at",
            col("body").cast("binary").alias("content"),
        )
        publish(objects_df, self._location)

    def objects(self) -> DataFrame:
        """Return every stored file with its object key and binary content."""
        return read_published(self._spark, self._location, RAW_OBJECTS, "raw zone")

    def listing(self) -> DataFrame:
        """Return the ID, object key and size of every stored file."""
        return self.objects().select("file_id", "object_key", "size_bytes")

    def files(self) -> DataFrame:
        """Return the stored files in the input schema of :meth:`store`, plus ``size_bytes``."""
        body = col("content").cast("string").alias("body")
        return self.objects().select(
            "file_id", "file_name", "modified_at", body, "size_bytes"
        )
