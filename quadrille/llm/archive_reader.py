"""Read web archives from ZIP packages (WACZ) without extracting them.

A package contains WARC files as stored (uncompressed) members, plus CDXJ indexes with each record's
location. Tasks first read only the ZIP directories and indexes. Records are then partitioned by byte
range, so a very large package is split across many tasks, each issuing a few large range reads.

Executors open the packages through ``pyarrow.fs``: shared local paths, HDFS, S3, GCS or Azure.
"""

import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from quadrille.functions.sql import exprs, comma_separated
from quadrille.llm import warc, zip_directory
from quadrille.llm.batches import Columns, iter_rows, map_batches
from quadrille.plans.limits import Limits
from quadrille.plans.skew import salted_join
from quadrille.plans.staging import stage_as_table
from quadrille.sources.files import Location

MANIFEST = "manifest"

_CORRUPTION_ERRORS = (ValueError, KeyError, TypeError, zlib.error)
_SPAN_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_LOCATION_SCHEMA = (
    "package string, archive string, offset bigint, length bigint, error string"
)
# Output columns and the WARC headers they are copied from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = comma_separated(
    [_LOCATION_SCHEMA, *(f"{name} string" for name in _HEADER_COLUMNS)]
)
_RECORD_SCHEMA += ", headers map<string, string>, payload binary"


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if "://" not in uri or uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), ":/@"))


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def list_packages(
    spark: SparkSession, input_dir: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """List the ``package`` URIs in a directory's manifest, or those matching ``pattern`` if it has no manifest."""
    if Location(spark, f"{input_dir}/{MANIFEST}").exists():
        manifest_df = spark.read.schema("name string").parquet(
            f"{input_dir}/{MANIFEST}"
        )
        return manifest_df.select(
            concat(lit(f"{Location(spark, input_dir).address}/"), "name").alias(
                "package"
            )
        )
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.selectExpr("path AS package")


def _read_index_locations(package: str) -> Iterator[Columns]:
    with _open_input_file(package) as file:
        members = list(zip_directory.iter_members(file))
        archives = {
            posixpath.basename(m.name): m
            for m in members
            if m.name.endswith((".warc", ".warc.gz"))
        }
        indexes = [
            m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if archives and not indexes:
            raise ValueError("the package has no index")
        if any(archive.method != zip_directory.STORED for archive in archives.values()):
            raise ValueError(
                "an archive is compressed by the package, and cannot be read in ranges"
            )
        data_offsets = {
            name: zip_directory.data_offset(file, archive)
            for name, archive in archives.items()
        }
        for index in indexes:
            chunks = zip_directory.content(file, index)
            chunks = (
                warc.decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
            )
            for name, offset, length in warc.index_entries(chunks):
                archive = archives.get(name := posixpath.basename(name))
                if archive is None or not 0 <= offset < offset + length <= archive.size:
                    raise ValueError(f"{index.name} points outside the archives")
                yield {
                    "package": package,
                    "archive": archive.name,
                    "offset": data_offsets[name] + offset,
                    "length": length,
                }


def _handle_corrupt_package(error: Exception, package: str, strict: bool) -> Columns:
    if strict:
        raise ValueError(f"{package}: {error}") from error
    return {"package": package, "error": str(error)}


def locate_records(packages_df: DataFrame, strict: bool = True) -> DataFrame:
    """Return each indexed record's ``package``, ``archive``, ``offset`` within the package, and ``length``.

    Null and duplicate URIs are ignored. A corrupt or unindexed package fails the job if ``strict``
    is set. Otherwise its output ends with a row containing only ``package`` and ``error``.
    """

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for row in iter_rows(batches):
            package, locations = row["package"].as_py(), []
            try:
                for location in _read_index_locations(package):
                    locations.append(location)
                    if len(locations) * len(package) > _BATCH_BYTES:
                        yield locations
                        locations = []
            except _CORRUPTION_ERRORS as error:
                locations.append(_handle_corrupt_package(error, package, strict))
            yield locations

    partitioned_df = (
        packages_df.select("package")
        .dropna()
        .repartition(Limits(packages_df.sparkSession).partitions, "package")
    )
    return map_batches(partitioned_df.distinct(), locate_partition, _LOCATION_SCHEMA)


def read_records(locations_df: DataFrame, strict: bool = True) -> DataFrame:
    """Read the records for any subset of ``locate_records`` rows. Adds the main headers as columns,
    the remaining ``headers`` keyed by lower-case name, and the ``payload`` as it was transferred.

    Duplicate locations are read once. A corrupt record fails the job if ``strict`` is set.
    Otherwise its row contains only its location and ``error``.
    """

    def read_span(span: Columns) -> Iterator[Columns]:
        package = span["package"]
        start = span["places"][0]["offset"]
        end = max(
            location["offset"] + location["length"] for location in span["places"]
        )
        with _open_input_file(package) as file:
            data = file.read_at(end - start, start)
        for location in span["places"]:
            try:
                headers, payload = warc.decode_record(
                    data[(pos := location["offset"] - start) : pos + location["length"]]
                )
            except _CORRUPTION_ERRORS as error:
                yield {**location, **_handle_corrupt_package(error, package, strict)}
            else:
                header_values = {
                    column: headers.pop(header, None)
                    for column, header in _HEADER_COLUMNS.items()
                }
                yield {
                    **location,
                    **header_values,
                    "package": package,
                    "headers": headers,
                    "payload": payload,
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for row in iter_rows(batches):
            span = {name: value.as_py() for name, value in row.items()}
            buffer = []
            buffer_bytes = 0
            for record in read_span(span) if span["error"] is None else [span]:
                buffer.append(record)
                if (
                    buffer_bytes := buffer_bytes + len(record.get("payload", b""))
                ) > _BATCH_BYTES:
                    yield buffer
                    buffer, buffer_bytes = [], 0
            yield buffer

    spans_df = (
        locations_df.selectExpr(
            "package",
            "archive",
            "offset",
            "length",
            "error",
            f"offset DIV {_SPAN_BYTES} AS span",
        )
        .repartition(Limits(locations_df.sparkSession).partitions, "package", "span")
        .groupBy("package", "span", "error")
        .agg(
            *exprs("sort_array(collect_set(struct(offset, length, archive))) AS places")
        )
    )
    return map_batches(spans_df, read_partition, _RECORD_SCHEMA)


def read_packages(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read all indexed records from the packages in a directory. See ``read_records`` for the schema."""
    return read_records(locate_records(list_packages(spark, input_dir), strict), strict)


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record that each revisit refers to.

    The struct is null for non-revisit records and when the original is missing. The input is
    materialised once, so select or derive the required columns before calling this.
    """
    staged_df = stage_as_table(records_df.drop("original")).frame
    is_revisit = "record_type <=> 'revisit' AND refers_to IS NOT NULL"
    revisits_df = staged_df.filter(is_revisit)
    originals_df = (
        staged_df.filter("record_type != 'revisit'")
        .selectExpr(
            "record_id AS refers_to", f"struct({comma_separated(columns)}) AS original"
        )
        .dropDuplicates(["refers_to"])
    )
    resolved_df = salted_join(revisits_df, originals_df, ["refers_to"], "left").select(
        *staged_df.columns, "original"
    )
    return resolved_df.unionByName(
        staged_df.filter(f"NOT ({is_revisit})"), allowMissingColumns=True
    )
