"""Write web pages as WARC records to indexed ZIP packages (WACZ), deduplicating payloads."""

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs
from quadrille.llm import warc
from quadrille.llm.archive_reader import MANIFEST, resolve_file_system
from quadrille.llm.batches import Columns, map_batches, iter_text_blocks
from quadrille.plans.skew import join_lookup
from quadrille.sources.files import Location

PAGE_ID_HEADER = "Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The index is sorted in memory, so roll over to a new package when it reaches this size.
_INDEX_BYTES = 64 << 20


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_record(page: Columns, date: str) -> tuple[Columns, bytes]:
    """Build a page's WARC headers and block. Ids are deterministic, so a revisit can reference its response."""
    digest = f"sha1:{base64.b32encode(page['digest']).decode()}"
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            None if page["url"] is None else warc.target_uri(page["url"])
        ),
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["text"])
    if is_revisit:
        original_id = _record_id(page["original"], digest)
        return {
            **headers,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }, http_header
    return headers, http_header + page["text"]


def _add_member(
    package: zipfile.ZipFile, path: str, compress_type: int, chunks: Iterable[bytes]
) -> Columns:
    """Stream a member into the package and return its resource descriptor."""
    entry = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    entry.compress_type = compress_type
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": entry.file_size,
    }


def _write_package(
    uri: str,
    pages: Iterator[Columns],
    captured_at: datetime,
    package_bytes: int,
    level: int,
) -> None:
    """Write pages to a single package until it is full or the iterator is exhausted."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index = []

    def encode_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        while (
            offset < package_bytes
            and index_bytes < _INDEX_BYTES
            and (page := next(pages, None))
        ):
            headers, block = _build_record(page, date)
            yield (record := warc.encode_record(headers, block, level))
            location = {
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            location["digest"] = headers["WARC-Payload-Digest"]
            index.append(
                warc.index_line(
                    headers["WARC-Target-URI"] or "", timestamp, location
                ).encode()
            )
            offset = offset + len(record)
            index_bytes = index_bytes + len(index[-1])

    file_system, path = resolve_file_system(uri)
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            resources = [
                _add_member(
                    package,
                    f"archive/{_ARCHIVE_NAME}",
                    zipfile.ZIP_STORED,
                    encode_records(),
                )
            ]
            resources.append(
                _add_member(
                    package, "indexes/index.cdxj", zipfile.ZIP_DEFLATED, sorted(index)
                )
            )
            metadata = {
                "profile": "data-package",
                "created": date,
                "resources": resources,
            }
            _add_member(
                package,
                "datapackage.json",
                zipfile.ZIP_DEFLATED,
                [json.dumps(metadata).encode()],
            )


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to packages in a new directory.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest id
    is written as the response and the rest as revisits. Rows tied for that id are all responses,
    and null ids sort lowest. Null html becomes an empty payload, a null url omits the target URI,
    and other columns are ignored.

    Each task attempt writes packages under unique names, and Spark commits only the names from
    successful attempts to the manifest. Orphaned files from lost executors are never read.
    """
    if package_bytes < 1:
        raise ValueError("a package needs room for a record")
    if (target := Location(pages_df.sparkSession, output_dir)).exists():
        raise FileExistsError(output_dir)
    output_dir, captured_at = target.address, (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        rows = chain.from_iterable(
            block.to_pylist() for block in iter_text_blocks(batches)
        )
        for first in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            _write_package(
                f"{output_dir}/{name}",
                chain([first], rows),
                captured_at,
                package_bytes,
                compression_level,
            )
            yield [{"name": name}]

    hashed_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(coalesce(string(html), '')) AS text",
    ).selectExpr("*", "unhex(sha1(text)) AS digest")
    originals_df = (
        hashed_df.filter(f"length(text) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*exprs("max(page_id) AS original", "count(*) AS copies"))
        .filter("copies > 1")
    )
    joined_df = join_lookup(hashed_df, originals_df.drop("copies"), ["digest"], "left")
    map_batches(joined_df, write_partition, "name string").write.parquet(
        f"{output_dir}/{MANIFEST}"
    )
