"""Read CSV submissions from a single file or recursively from a directory.

File IDs are assigned in path order, which determines the row kept when deduplicating by name.
Files are never skipped by name or size; non-CSV content is quarantined during parsing.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    timestamp_millis,
)

from assaymill.operators.columns import constant_table, union_tables
from assaymill.operators.joins import Lookup
from assaymill.operators.numbering import sort_and_number
from assaymill.plans.intake import with_layout
from assaymill.schemas import LONG, RAW_FILES, TEXT, layout
from assaymill.sources.files import (
    join_path,
    copy_file,
    count_files,
    qualify_path,
    require_exists,
    walk,
)
from assaymill.sources.scratch import materialize, create_scratch_folder

# Upper bound on the broadcast size of one file's ID and layout, both of which are fixed-size.
_LAYOUT_BYTES = 256
# File and directory names that Spark's readers skip as hidden or still being written.
_HIDDEN = re.compile(r"\..*|_(?!(common_)?metadata)[^=]*|.*\._COPYING_", re.DOTALL)
_SKIPPED_FILES_SCHEMA = layout(original=TEXT, path=TEXT, modified=LONG)


class CsvFolder:
    """A snapshot of the files at ``location``. Files added later are ignored.

    In ``listing``, ``file_path`` is the path the content is read from, or null for an empty file.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        require_exists(spark, location, "submitted files")
        self._spark = spark
        self._locations = [qualify_path(spark, location)]
        files_df = self._readable_files()
        if files_df.count() != count_files(spark, location):
            skipped_df = self._expose_passed_over()
            all_files_df = self._readable_files().join(skipped_df, "path", "full")
            files_df = all_files_df.select(
                coalesce("original", "path").alias("path"),
                "file_path",
                coalesce(timestamp_millis("modified"), "modified_at").alias(
                    "modified_at"
                ),
            )
        named_files_df = files_df.withColumn(
            "file_name", substring_index("path", "/", -1)
        )
        self.listing, self._n_files = sort_and_number(
            named_files_df, ["path"], "file_id"
        )
        self._empty_files = self.listing.filter(isnull("file_path"))

    def whole_files(self) -> DataFrame:
        """Return one row (file_id, file_name, modified_at, body) per file.

        Each file must fit in a single task's memory.
        """
        body = col("content").cast("string").alias("body")
        contents_df = self._read("binaryFile").select("_metadata.file_path", body)
        files_df = union_tables(
            contents_df.join(self.listing, "file_path"), self._empty_files
        )
        return files_df.fillna({"body": ""}).select(RAW_FILES.names)

    def lines(self) -> DataFrame:
        """Return every line (file_id, layout, line_no, line), splitting big files across tasks."""
        empty_headers_df = self._empty_files.select("file_id", lit(1), lit(""))
        lines_df = self._numbered_lines().union(empty_headers_df)
        layouts_df = with_layout(lines_df.filter(col("line_no") == 1), col("line"))
        lookup_df = materialize(layouts_df.select("file_id", "layout"), "layouts")
        return Lookup(lookup_df, self._n_files * _LAYOUT_BYTES).attach(
            lines_df, ["file_id"], "line_no"
        )

    def _readable_files(self) -> DataFrame:
        modified_at = col("modificationTime").alias("modified_at")
        return self._read("binaryFile").select(
            "path", "_metadata.file_path", modified_at
        )

    def _expose_passed_over(self) -> DataFrame:
        """List the empty and hidden files Spark skips, copying hidden ones to readable paths."""
        spark, (root,) = self._spark, self._locations
        staging_dir = qualify_path(spark, create_scratch_folder(spark, "hidden-files"))
        self._locations.append(staging_dir)
        skipped_files = []
        for path, size, mtime in walk(spark, root):
            path_parts = path.removeprefix(root).split("/")[1:] or path.split("/")[-1:]
            if not size:
                skipped_files.append((path, None, mtime))
            elif any(map(_HIDDEN.fullmatch, path_parts)):
                skipped_files.append(
                    (path, join_path(staging_dir, str(len(skipped_files))), mtime)
                )
                copy_file(spark, *skipped_files[-1][:2])
        return constant_table(spark, _SKIPPED_FILES_SCHEMA, skipped_files)

    def _numbered_lines(self) -> DataFrame:
        """Derive line numbers from per-block row IDs, materialized to keep the IDs stable."""
        block_keys = ["file_path", "file_block_start"]
        lines_df = self._read("text", lineSep="\n").select(
            *(f"_metadata.{name}" for name in block_keys),
            monotonically_increasing_id().alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
        lines_df = materialize(lines_df, "lines")

        running_total = F.sum("n_lines").over(
            Window.partitionBy("file_path").orderBy(*block_keys)
        )
        offsets_df = (
            lines_df.groupBy(block_keys)
            .agg(count("*").alias("n_lines"), F.max("place").alias("last_place"))
            .join(self.listing, "file_path")
            .select(
                *block_keys,
                "file_id",
                (running_total - col("last_place")).alias("offset"),
            )
        )
        joined_df = Lookup.of(offsets_df).attach(lines_df, block_keys, "place")
        return joined_df.select(
            "file_id", (col("place") + col("offset")).alias("line_no"), "line"
        )

    def _read(self, file_format: str, **options: str) -> DataFrame:
        reader = self._spark.read.options(recursiveFileLookup=True)
        return reader.load(self._locations, file_format, **options)
