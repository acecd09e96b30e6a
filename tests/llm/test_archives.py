"""Tests for ZIP package round trips and for reading simulated third-party packages."""

import gzip
import io
import json
import zipfile
from unittest import mock
from urllib.parse import quote

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from quadrille.llm import zip_directory
from quadrille.llm.archive_reader import (
    locate_records,
    list_packages,
    read_packages,
    read_records,
    resolve_revisits,
)
from quadrille.llm.archive_writer import write_packages
from tests.llm.texts import prose, with_clashing_columns
from tests.support import assert_same_rows, frame, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_zip(
    contents: dict[str, tuple[bytes, int]], zip64: bool = False, comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    limit = 10 if zip64 else zipfile.ZIP64_LIMIT
    with mock.patch.object(zipfile, "ZIP64_LIMIT", limit), zipfile.ZipFile(
        buffer, "w"
    ) as package:
        package.comment = comment
        for name, (data, compression) in contents.items():
            package.writestr(name, data, compression)
    return buffer.getvalue()


def make_third_party_package(
    payloads: list[bytes], compression: int = zipfile.ZIP_STORED, shift: int = 0
) -> bytes:
    """Build a ZIP64 package with an uncompressed WARC, a gzipped WARC and a multi-member gzip index."""
    archives = {"a.warc": b"", "b.warc.gz": b""}
    index = b""
    for i, payload in enumerate(payloads):
        record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        name, record = [*archives][i % 2], record % (len(payload), payload)
        record = gzip.compress(record) if name.endswith(".gz") else record
        location = {
            "filename": name,
            "offset": str(len(archives[name]) + shift),
            "length": str(len(record) - shift),
        }
        index += gzip.compress(f"example)/ 2024 {json.dumps(location)}\n".encode())
        archives[name] += record
    members = {
        f"archive/{name}": (data, compression) for name, data in archives.items()
    }
    return make_zip(
        {"indexes/index.cdx.gz": (index, zipfile.ZIP_STORED), **members}, zip64=True
    )


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("comment", [b"", b"a false end PK\x05\x06" + bytes(40)])
def test_reads_central_directory_written_by_zipfile(zip64, comment):
    contents = {
        "a/é.txt": (prose(1, 400_000).encode(), 8),
        "empty": (b"", 0),
        "stored": (b"PK\x05\x06" * 99, 0),
    }
    data = make_zip(contents, zip64, comment)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    actual = {
        m.name: (b"".join(zip_directory.content(file, m)), m.method)
        for m in zip_directory.iter_members(file)
    }
    assert actual == contents


def test_detects_corrupt_zip_files():
    data = make_zip({"a": (b"some content", 0)})
    assert list(zip_directory.iter_members(pa.BufferReader(make_zip({})))) == []
    # Deliberately corrupted files.
    for corrupt_data in (
        b"",
        b"no zip at all" * 9,
        data[:-1],
        data[20:],
        data.replace(b"some", b"same"),
    ):
        with pytest.raises(ValueError):
            file = pa.BufferReader(corrupt_data)
            [
                list(zip_directory.content(file, member))
                for member in zip_directory.iter_members(file)
            ]


def test_round_trip_preserves_edge_case_pages(session, tmp_path):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    original_id_by_page = {
        (1, "http://a.example/", warc_like_html): 9,
        (9, "http://b.example/x y\r\nz", warc_like_html): None,
        (None, None, warc_like_html): 9,
        (2, "", None): None,
        (3, "http://c.example/", ""): None,
        (None, "http://d.example/", prose(1)): None,
        (4, "http://e.example/", prose(2, 200_000)): None,
        **{
            (n, f"http://hot.example/{n}", prose(3)): 199 if n < 199 else None
            for n in range(100, 200)
        },
    }
    rows = [*original_id_by_page, *list(original_id_by_page)[:3]]
    output_dir = f"{tmp_path}/archive"
    write_packages(
        with_clashing_columns(frame(session, rows, PAGE_SCHEMA)),
        output_dir,
        min_revisit_bytes=1,
        package_bytes=9000,
    )
    # Simulate a partial file left by a lost executor.
    (tmp_path / "archive" / "unfinished.wacz").write_bytes(b"PK")
    records_df = read_packages(session, output_dir).selectExpr(
        "*", "bigint(headers['page-id']) AS id"
    )
    records_df = resolve_revisits(records_df, ["id", "payload"])
    result_df = records_df.selectExpr(
        "id",
        "url",
        "string(coalesce(original.payload, payload))",
        "record_type",
        "original.id",
    )
    expected = [
        (
            page_id,
            url and quote(url, ":/"),
            html or "",
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, url, html), original_id in (
            (row, original_id_by_page[row]) for row in rows
        )
    ]
    assert_same_rows(collect_tuples(result_df), expected)
    package_paths = [
        row.package.removeprefix("file:")
        for row in list_packages(session, output_dir).collect()
    ]
    assert len(package_paths) > 3
    assert all(zipfile.ZipFile(path).testzip() is None for path in package_paths)
    with pytest.raises(FileExistsError):
        write_packages(frame(session, rows, PAGE_SCHEMA), output_dir)


def test_reads_all_or_filtered_records_from_third_party_packages(spark, tmp_path):
    payloads = [prose(n).encode() for n in range(6)] + [b""]
    (tmp_path / "crawl one.wacz").write_bytes(make_third_party_package(payloads))
    records_df = read_packages(spark, str(tmp_path)).selectExpr(
        "record_type", "headers['note']", "payload"
    )
    assert_same_rows(
        collect_tuples(records_df),
        [("resource", "one two", payload) for payload in payloads],
    )
    gzip_locations_df = locate_records(list_packages(spark, str(tmp_path))).filter(
        "archive LIKE '%.gz'"
    )
    assert_same_rows(
        collect_tuples(read_records(gzip_locations_df).select("payload")),
        [(payload,) for payload in payloads[1::2]],
    )


def test_corrupt_packages_raise_when_strict_and_yield_error_rows_otherwise(
    spark, tmp_path
):
    packages = {
        "good": make_third_party_package([b"fine"]),
        "cut": make_third_party_package([b"lost"])[:-9],
        "deflated": make_third_party_package([b"lost"], zipfile.ZIP_DEFLATED),
        "misplaced": make_third_party_package([b"lost"], shift=1),
        "unindexed": make_zip({"a.warc": (b"", 0)}),
    }
    for name, data in packages.items():
        (tmp_path / f"{name}.zip").write_bytes(data)
    result_df = read_packages(spark, str(tmp_path), strict=False).selectExpr(
        "payload", "error IS NULL"
    )
    assert_same_rows(collect_tuples(result_df), [(b"fine", True)] + [(None, False)] * 4)
    with pytest.raises(PythonException, match=r"\.zip"):
        read_packages(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_packages(frame(spark, [], PAGE_SCHEMA), f"{tmp_path}/archive")
    assert resolve_revisits(read_packages(spark, f"{tmp_path}/archive")).isEmpty()
