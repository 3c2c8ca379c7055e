"""Test reading and writing WACZ packages. All pages, records and corrupt files are synthetic."""

import gzip
import hashlib
import json
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from assaymill.llm.warc_reader import (
    describe_captures,
    find_packages,
    read_index,
    read_records,
)
from assaymill.llm.warc_writer import write_packages
from assaymill.llm.zip_directory import read_directory, stream_member
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import generate_prose, with_clashing_columns
from tests.tables import make_df

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def record(kind: str, block: bytes, content_type: str = "application/http") -> bytes:
    header = f"WARC/1.0\r\nwarc-type:{kind}\r\nCONTENT-TYPE: {content_type}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def build_index_lines(filename: str, records: list[bytes]) -> list[bytes]:
    lines, offset = [], 0
    for record_bytes in records:
        location = {
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record_bytes)),
        }
        lines.append(f"org,example)/ 20240101000000 {json.dumps(location)}\n".encode())
        offset += len(record_bytes)
    return lines


@pytest.mark.parametrize("wide", [False, True], ids=["plain", "zip64"])
def test_zip_directory_locates_stored_and_deflated_members(tmp_path, monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "first": b"stored " * 9,
        "dir/zweite ü": generate_prose(1, 300_000).encode(),
        "empty": b"",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if "/" in name else None
            )
        package.comment = b"a comment with PK\x05\x06 and twenty more bytes in it"
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == wide

    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        actual = {
            member.name: b"".join(stream_member(file, member))
            for member in read_directory(file)
        }
    assert actual == contents


def test_seeks_directly_to_member_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert member.header_offset == 5 * 2**30 and list(
            stream_member(file, member)
        ) == [b"away"]


def test_reads_third_party_packages(spark, tmp_path):
    plain_records = [
        record("warcinfo", b"about\r\n\r\nus", "text/plain"),
        record("response", b"H\r\n\r\nA"),
    ]
    gzipped_records = [
        gzip.compress(record("response", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00"))
    ]
    (tmp_path / "week 1").mkdir()
    with zipfile.ZipFile(tmp_path / "week 1" / "100%.wacz", "w") as package:
        package.writestr("archive/plain.warc", b"".join(plain_records))
        package.writestr("archive/packed.warc.gz", b"".join(gzipped_records))
        lines = [b"!meta 0 {}\n", *build_index_lines("plain.warc", plain_records)]
        package.writestr("indexes/index.cdx.gz", b"".join(map(gzip.compress, lines)))
        package.writestr(
            "indexes/more.cdx",
            build_index_lines("packed.warc.gz", gzipped_records)[0].strip(),
        )

    records_df = read_records(read_index(find_packages(spark, str(tmp_path))))

    assert_same_rows(
        records_df.select("record_type", "payload"),
        [
            ("warcinfo", b"about\r\n\r\nus"),
            ("response", b"A"),
            ("response", b"\xff\x00"),
        ],
    )


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ("cut off", "no ZIP directory"),
        ("no index", "no index"),
        ("deflated", "not stored"),
        ("shifted", "no whole WARC record"),
    ],
)
def test_invalid_package_error_includes_file_name(spark, tmp_path, fault, complaint):
    path = tmp_path / "bad.wacz"
    record_bytes = record("response", b"H\r\n\r\nA")
    with zipfile.ZipFile(
        path, "w", zipfile.ZIP_DEFLATED * (fault == "deflated")
    ) as package:
        package.writestr("archive/a.warc", b"?" * (fault == "shifted") + record_bytes)
        if fault != "no index":
            package.writestr(
                "indexes/index.cdxj", build_index_lines("a.warc", [record_bytes])[0]
            )
    if fault == "cut off":
        path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(PythonException, match=f"bad.wacz cannot be read.*{complaint}"):
        read_records(read_index(find_packages(spark, str(tmp_path)))).collect()


def test_pages_round_trip_across_multiple_packages_and_splits(spark, tmp_path):
    bodies = [generate_prose(n, 200, "el") for n in range(30)] + [
        EMBEDDED_WARC_RECORD,
        "",
        "long " * 10**6,
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://example.org/{n}", x) for n, x in enumerate(bodies)],
    )
    captured_at = datetime(2024, 1, 1, tzinfo=timezone.utc)

    manifest_df = write_packages(
        pages_df, str(tmp_path), captured_at, package_bytes=8000
    )

    index_df = read_index(manifest_df)
    records_df = read_records(index_df, split_bytes=3000).select("page_id", "payload")
    assert_same_rows(records_df, [(n, body.encode()) for n, body in enumerate(bodies)])
    matches = read_records(index_df.filter("url = 'http://example.org/7'")).collect()
    assert (
        len(matches) == 1
        and "\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n" in matches[0].warc_header
    )

    paths = list(tmp_path.glob("packages/*.wacz"))
    assert len(paths) == manifest_df.count() > 2
    with zipfile.ZipFile(paths[0]) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_revisits_require_100_bytes_and_edge_case_rows_are_archived_once(
    any_scale, tmp_path
):
    large_body, small_body = "é" * 50, "x" * 99
    rows = [(n, "http://a.org/x y\r\n", large_body) for n in range(9, 2, -1)]
    rows += [
        (1, None, small_body),
        (2, "", small_body),
        (2, "", small_body),
        (0, None, None),
        (None, None, large_body),
    ]
    pages_df = with_clashing_columns(make_df(any_scale, PAGE_SCHEMA, rows))

    records_df = read_records(read_index(write_packages(pages_df, str(tmp_path))))

    escaped_url = "http://a.org/x%20y%0D%0A"
    assert_same_rows(
        describe_captures(records_df).drop("payload_digest"),
        [(n, 99 * bool(n), "response", None, f"urn:page:{n}") for n in range(3)]
        + [(3, 100, "response", None, escaped_url)]
        + [(n, 100, "revisit", 3, escaped_url) for n in range(4, 10)],
    )
    assert set(
        collect_tuples(records_df.filter("record_type = 'revisit'").select("payload"))
    ) == {(b"",)}
