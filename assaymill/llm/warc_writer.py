"""Archive pages as WARC 1.1 records in ZIP packages with the WACZ layout.

Payload deduplication and record formatting run in Spark SQL. Python workers only compress each
record, append it to a package and add its byte range to the package's index.
"""

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    struct,
    to_json,
    transform,
    when,
)

from assaymill.llm.arrays import iter_chunks
from assaymill.llm.corpus import deduplicate_by_id
from assaymill.llm.expressions import ascii_lower, find_all
from assaymill.llm.storage import resolve_filesystem
from assaymill.llm.url_filter import extract_host
from assaymill.operators.joins import Lookup
from assaymill.sources.files import join_path, qualify_path
from assaymill.sources.scratch import materialize, scratch_scope

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
# Each package's index is sorted in memory, so cap the record count as well as the size.
_MAX_RECORDS = 200_000


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new packages.

    The payload is the UTF-8 encoded HTML, or empty if it is null. For duplicate payloads of at
    least ``min_revisit_bytes``, the page with the smallest id is written as a response and the rest
    as revisits. Pages without a URL use ``urn:page:<id>``. Null and duplicate ids are handled by
    :func:`~assaymill.llm.corpus.deduplicate_by_id`, and other columns are ignored.

    Returns the manifest (``package``, ``n_records``, ``n_bytes``), which is empty for empty input.
    It is written to ``folder/manifest``, which must not already exist. The manifest is the source
    of truth: a failed task may leave an orphaned file, but never a manifest entry.
    """
    spark = pages.sparkSession
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), _target_uri().alias("uri"), payload),
        "page_id",
        "payload",
    ).withColumn("digest", sha2("payload", 256))

    manifest_path = join_path(folder, "manifest")
    writer = partial(
        _write_partition,
        qualify_path(spark, join_path(folder, "packages")),
        package_bytes,
    )
    with scratch_scope():
        revisits = _find_revisits(
            captures.filter(length("payload") >= min_revisit_bytes)
        )
        records = revisits.attach(captures, ["page_id"], "page_id", "left").select(
            _build_record(timestamp).alias("record"), *_listing_columns(timestamp)
        )
        packages = records.mapInArrow(
            writer, "package string, n_records long, n_bytes long"
        )
        packages.write.parquet(manifest_path)
    return spark.read.schema(packages.schema).parquet(manifest_path)


def _find_revisits(captures: DataFrame) -> Lookup:
    """Map each page with a duplicate payload to the original's ``first_id`` and ``first_uri``."""
    digests = materialize(captures.drop("payload"), "digests")
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("first_id"),
        min_by("uri", "page_id").alias("first_uri"),
        count("*").alias("n"),
    )
    duplicates = Lookup.of(originals.filter(col("n") > 1)).attach(
        digests, ["digest"], "page_id"
    )
    revisits = duplicates.filter(col("page_id") != col("first_id"))
    return Lookup.of(revisits.select("page_id", "first_id", "first_uri"))


def _target_uri() -> Column:
    """Percent-encode spaces and control characters in the URL so it is valid in a header line."""

    def escape(token: Column) -> Column:
        return when(token <= " ", concat(lit("%"), F.hex(token))).otherwise(token)

    escaped = array_join(
        transform(find_all(col("url"), r"[\x00- ]|[^\x00- ]+"), escape), ""
    )
    return coalesce(nullif(escaped, lit("")), format_string("urn:page:%d", "page_id"))


def _record_id(id_col: str, timestamp: datetime) -> Column:
    """Build a name-based UUID so a revisit can derive its response's id. Null ids yield null."""
    name = concat(lit(f"{timestamp.isoformat()} "), col(id_col).cast("string"))
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _build_record(timestamp: datetime) -> Column:
    is_revisit = isnotnull("first_id")
    date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", timestamp),
        "WARC-Page-ID": col("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("first_id", timestamp),
        "WARC-Refers-To-Target-URI": col("first_uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", fields),
        http_header,
        body,
        lit(2 * _LINE_END.encode()),
    )


def _listing_columns(timestamp: datetime) -> list[Column]:
    """Build a record's columns for the CDXJ index and the page list, excluding its byte range."""
    uri = col("uri")
    reversed_host = array_join(reverse(split(extract_host(uri), r"\.")), ",")
    path_and_query = ascii_lower(regexp_extract(uri, r"^(?:.*?://[^/?#]*)?([^#]*)", 1))
    entry = struct(
        uri.alias("url"),
        when(isnull("first_id"), "text/html").otherwise("warc/revisit").alias("mime"),
        lit("200").alias("status"),
        concat(lit("sha256:"), "digest").alias("digest"),
    )
    page = struct(
        col("page_id").cast("string").alias("id"),
        uri.alias("url"),
        lit(timestamp.isoformat()).alias("ts"),
    )
    key = concat(
        reversed_host, lit(")"), path_and_query, lit(f" {timestamp:%Y%m%d%H%M%S}")
    )
    return [key.alias("key"), entry.alias("entry"), to_json(page).alias("page")]


def _write_partition(
    folder: str, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "record")
    )
    file_system, path = resolve_filesystem(folder)
    for first_row in rows:
        name = f"part-{uuid.uuid4().hex}.wacz"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as file:
            with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
                n_records = _fill_package(
                    package, chain([first_row], rows), package_bytes
                )
            entry = {
                "package": f"{folder}/{name}",
                "n_records": n_records,
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist([entry])


def _fill_package(
    package: zipfile.ZipFile, rows: Iterator[dict], package_bytes: int
) -> int:
    """Write ``rows`` until the package is full, add its metadata and return the record count."""
    index = []
    pages = ['{"format": "json-pages-1.0", "id": "pages"}']
    n_bytes, checksum = 0, hashlib.sha256()
    # Store the archive without ZIP compression so readers can fetch individual records by offset.
    archive = zipfile.ZipInfo(f"archive/{_ARCHIVE_NAME}")
    with package.open(archive, "w", force_zip64=True) as member:
        for row in rows:
            compressed = gzip.compress(row["record"], compresslevel=3, mtime=0)
            location = {
                "offset": n_bytes,
                "length": len(compressed),
                "filename": _ARCHIVE_NAME,
            }
            index.append(f"{row['key']} {json.dumps(row['entry'] | location)}")
            pages.append(row["page"])
            checksum.update(compressed)
            n_bytes += member.write(compressed)
            if n_bytes >= package_bytes or len(index) >= _MAX_RECORDS:
                break

    resources = [_resource_descriptor(archive.filename, checksum.hexdigest(), n_bytes)]
    for name, lines in {
        "indexes/index.cdxj": sorted(index),
        "pages/pages.jsonl": pages,
    }.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        package.writestr(name, content)
        resources.append(
            _resource_descriptor(
                name, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index)


def _resource_descriptor(path: str, digest: str, n_bytes: int) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": n_bytes,
    }
