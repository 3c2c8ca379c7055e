"""Read WARC records from ZIP packages (WACZ layout) without extracting them.

A package stores its WARC files uncompressed under ``archive/`` and lists their records in CDXJ
indexes under ``indexes/``. Together, the ZIP directory and the indexes give the byte range of every
record. The resulting DataFrame can be filtered before it is partitioned into splits, so large
packages are read in parallel and each task fetches only the requested ranges.
"""

import gzip
import json
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, regexp_extract_all, sha2, when

from assaymill.llm.arrays import CHUNK_BYTES, run_bounds
from assaymill.llm.storage import resolve_filesystem
from assaymill.llm.zip_directory import (
    STORED,
    Member,
    data_offset,
    inflate,
    read_directory,
    stream_member,
)
from assaymill.operators.joins import Lookup
from assaymill.sources.files import require_exists
from assaymill.sources.scratch import materialize

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_INDEX_BATCH_SIZE = 10_000


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``*.wacz`` files under ``folder`` in a ``package`` column."""
    require_exists(spark, folder, "folder of packages")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries for each distinct, non-null path in the ``package`` column.

    Returns ``package``, ``url``, ``mime``, and the record's ``offset`` and ``length`` in the
    package. A package that is corrupt, has no index or has a compressed archive member is never
    skipped; it raises an error that includes its path.
    """
    paths = packages.select("package").dropna().distinct()
    return _repartition_by_keys(paths, "package").mapInArrow(
        _list_records,
        "package string, url string, mime string, offset long, length long",
    )


def read_records(index: DataFrame, split_bytes: int = 2**26) -> DataFrame:
    """Fetch the records listed in ``index``, reading each package in splits of ``split_bytes``.

    Returns ``package``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``page_id``,
    ``url``, the full ``warc_header`` and ``http_header``, and the raw captured ``payload``.
    """
    splits = index.select("package", "offset", "length").withColumn(
        "split", floor(col("offset") / split_bytes)
    )
    groups = _repartition_by_keys(splits, "package", "split").groupBy(
        "package", "split"
    )
    records = groups.applyInArrow(
        _fetch_records,
        "package string, offset long, warc_header string, http_header string, payload binary",
    )
    return records.select(
        "package",
        "offset",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        header_field("WARC-Target-URI").alias("url"),
        "warc_header",
        "http_header",
        "payload",
    )


def header_field(name: str, header_col: str = "warc_header") -> Column:
    """Extract the first value of header field ``name`` (case-insensitive), or null if absent."""
    return get(
        regexp_extract_all(header_col, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each response's or revisit's full payload from its bytes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    page id of a revisit's original response) and ``url``. If that response is missing from
    ``records``, the revisit's columns derived from it are null.
    """
    payload_metadata = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    record_type = col("record_type")
    captures = records.filter(record_type.isin("response", "revisit")).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "url",
        payload_metadata.alias("origin"),
    )
    captures = materialize(captures, "captures")
    responses = captures.filter(record_type == "response")
    revisits = captures.filter(record_type == "revisit")

    referenced_ids = revisits.select("refers_to").dropna().distinct()
    originals = responses.select(col("record_id").alias("refers_to"), "origin")
    originals = Lookup.of(
        originals.join(
            referenced_ids.hint("merge"), "refers_to", "left_semi"
        ).distinct()
    )
    resolved = originals.attach(
        revisits.drop("origin"), ["refers_to"], "record_id", "left"
    )
    return responses.unionByName(resolved).select(
        "page_id",
        "origin.payload_bytes",
        "origin.payload_digest",
        "record_type",
        when(record_type == "revisit", col("origin.page_id")).alias("refers_to"),
        "url",
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE cannot coalesce small but expensive partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (
            ValueError,
            EOFError,
            gzip.BadGzipFile,
            struct.error,
            zlib.error,
        ) as error:
            raise ValueError(f"{package} cannot be read: {error}") from error


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_cols = ("package", "url", "mime")
    long_cols = ("offset", "length")
    schema = pa.schema(
        dict.fromkeys(string_cols, pa.string()) | dict.fromkeys(long_cols, pa.int64())
    )
    for package in (path for batch in batches for path in batch["package"].to_pylist()):
        with _open_package(package) as file:
            entries = (
                entry | {"package": package} for entry in _read_index_entries(file)
            )
            while rows := list(islice(entries, _INDEX_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(rows, schema)


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    archives = {
        member.name.removeprefix("archive/"): (member, data_offset(file, member))
        for member in members
        if member.name.startswith("archive/") and member.n_bytes
    }
    indexes = [
        m
        for m in members
        if m.name.startswith("indexes/") and m.name.endswith(_INDEX_SUFFIXES)
    ]
    if archives and not indexes:
        raise ValueError("it has no index")

    for line in (line for index in indexes for line in _read_member_lines(file, index)):
        if not line.strip() or line.startswith(b"!meta "):
            continue
        entry = json.loads(line.split(b" ", 2)[-1])
        archive, archive_offset = archives.get(entry["filename"], (None, 0))
        offset = int(entry["offset"])
        length = int(entry["length"])
        if not archive or archive.method != STORED or offset + length > archive.n_bytes:
            raise ValueError(
                f"{entry['filename']} is missing, not stored as it is, or too short"
            )
        yield entry | {"offset": archive_offset + offset, "length": length}


def _read_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = stream_member(file, member)
    remainder = b""
    for chunk in (
        inflate(chunks, _GZIP_WINDOW) if member.name.endswith(".gz") else chunks
    ):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records of one split, merging contiguous byte ranges into a single request."""
    split = pa.Table.from_batches(batches).sort_by("offset")
    package = split["package"][0].as_py()
    starts = split["offset"].to_numpy()
    stops = starts + split["length"].to_numpy()
    request_ids = np.cumsum(starts != np.roll(stops, 1)) + starts // CHUNK_BYTES
    with _open_package(package) as file:
        for first, end in pairwise(run_bounds(request_ids)):
            base_offset = starts[first]
            data = file.read_at(stops[end - 1] - base_offset, base_offset)
            ranges = zip(
                starts[first:end] - base_offset, stops[first:end] - base_offset
            )
            warc, http, payloads = zip(
                *(_split_record(data[start:stop]) for start, stop in ranges)
            )
            yield pa.record_batch(
                {
                    "package": [package] * len(warc),
                    "offset": starts[first:end],
                    "warc_header": pa.array(warc, pa.string()),
                    "http_header": pa.array(http, pa.string()),
                    "payload": pa.array(payloads, pa.binary()),
                }
            )


def _split_record(raw_record: bytes) -> tuple[str, str | None, bytes]:
    """Split a record into its WARC header, HTTP header (None if not HTTP) and payload."""
    record = (
        gzip.decompress(raw_record)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = dict(line.partition(b":")[::2] for line in header.lower().split(b"\r\n"))
    length = int(fields.get(b"content-length", -1))
    if not header.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("an index entry points to no whole WARC record")
    if b"application/http" not in fields.get(b"content-type", b""):
        return header.decode(errors="replace"), None, body[:length]
    http_header, _, payload = body[:length].partition(_HEADER_TERMINATOR)
    return header.decode(errors="replace"), http_header.decode("latin-1"), payload
