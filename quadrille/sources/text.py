"""Read comma-separated text with one point or rectangle per line.

Fields are positional. Extra fields and whitespace around numbers are ignored, and quotes have
no special meaning, which is why this module does not use Spark's CSV reader.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import (
    CORNERS,
    POINT,
    alias_as_box,
    all_finite,
    normalize_corners,
)
from quadrille.functions.sql import comma_separated
from quadrille.plans.staging import stage
from quadrille.sources.files import Location
from quadrille.sources.sinks import replace_parquet

# Valid numeric fields: a decimal with optional sign and exponent, or an integer.
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DECIMAL_PATTERN = rf"\s*+{NUMBER_PATTERN}\s*+"
_INTEGER_PATTERN = r"\s*+[+-]?+\d++\s*+"

REJECTED_CONDITION = (
    "verdict IN ('short', 'bad_id', 'bad_coordinate', 'bad_geometry', 'open_ring')"
)


@dataclass(frozen=True)
class LineFormat:
    """The field layout of a line: an optional leading integer ``id`` or string ``wid``, then coordinates.

    With ``has_headers``, any line containing a lowercase x or y is treated as a header.
    """

    key: str | None
    coordinates: tuple[str, ...]
    has_headers: bool = False

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add a ``verdict`` column and the typed fields to each line."""
        return parse_lines(lines_df, self)


POINTS = LineFormat(None, POINT)
POINTS_WITH_ID = LineFormat("id", POINT)
RECTS = LineFormat(None, CORNERS)
RECTS_WITH_HEADERS = LineFormat(None, CORNERS, has_headers=True)
RECTS_WITH_ID = LineFormat("id", CORNERS)
WINDOWS = LineFormat("wid", CORNERS)


class RejectedInputError(ValueError):
    """Raised in strict mode when the input contains invalid rows."""


def parse_lines(lines_df: DataFrame, layout: LineFormat) -> DataFrame:
    """Parse each ``line`` into a ``verdict`` and typed fields, which are valid only if the verdict is 'ok'.

    The verdict is the first match among 'blank', 'header', 'short', 'bad_id', 'bad_coordinate'
    and 'ok'. Rectangle corners are normalized to min/max bounds. Supports streaming DataFrames.
    """
    num_key_fields = int(layout.key is not None)
    num_fields = num_key_fields + len(layout.coordinates)
    coord_exprs = [
        f"try_cast(get(_fields, {i}) AS double) + 0D AS {n}"
        for i, n in enumerate(layout.coordinates, num_key_fields)
    ]
    key_exprs = {
        None: [],
        "wid": ["_fields[0] AS wid"],
        "id": [
            rf"IF(_fields[0] RLIKE r'\A{_INTEGER_PATTERN}\z', try_cast(_fields[0] AS bigint), NULL) AS id"
        ],
    }[layout.key]
    line_pattern = (
        r"\A"
        + "[^,]*+," * num_key_fields
        + ",".join([_DECIMAL_PATTERN] * len(coord_exprs))
        + r"(?:,|\z)"
    )
    verdict_expr = rf"""CASE WHEN line RLIKE r'\A\s*+\z' THEN 'blank'
        WHEN {layout.has_headers} AND (contains(line, 'x') OR contains(line, 'y')) THEN 'header'
        WHEN size(_fields) < {num_fields} THEN 'short'
        WHEN {"id IS NULL" if layout.key == "id" else "false"} THEN 'bad_id'
        WHEN line RLIKE r'{line_pattern}' AND {all_finite(*layout.coordinates)} THEN 'ok'
        ELSE 'bad_coordinate' END AS verdict"""
    geometry_exprs = (
        POINT if layout.coordinates == POINT else alias_as_box(normalize_corners())
    )
    output_fields = comma_separated(
        [verdict_expr, *([layout.key] if layout.key else []), *geometry_exprs]
    )
    # The generator blocks predicate pushdown, so filters reuse the parsed fields instead of reparsing.
    return (
        lines_df.selectExpr("*", f"split(line, ',', {num_fields + 1}) AS _fields")
        .selectExpr("*", *key_exprs, *coord_exprs)
        .selectExpr(*lines_df.columns, f"inline(array(struct({output_fields})))")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` under a path with its source ``file`` and ``place``, its sort key within that file."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS row) AS place",
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first non-empty file in name order, without scanning the rest."""
    text_df = spark.read.text(path, lineSep="\n")
    for file in sorted(text_df.inputFiles()):
        file_filter = text_df["_metadata.file_path"].endswith(urlsplit(file).path)
        first_split_df = text_df.filter(file_filter).filter(
            "_metadata.file_block_start = 0"
        )
        if (row := first_split_df.first()) is not None:
            return row.value
    return None


class TextInput:
    """Parses the lines under a path once and splits them into ``accepted`` and ``rejected``.

    ``accepted`` stores only the typed fields of the valid lines that satisfy ``where``. Set
    ``distinct`` to deduplicate them, or ``with_place`` to add a ``place`` column that sorts in
    input order. ``rejected`` has the columns ``file``, ``line`` and ``verdict``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: LineFormat,
        *,
        where: str = "true",
        distinct: bool = False,
        with_place: bool = False,
    ):
        parsed_df = layout.parse(read_lines(spark, path))
        fields = parsed_df.columns[parsed_df.columns.index("verdict") + 1 :]
        # Including place prevents identical rejected lines from being deduplicated.
        filtered_df = parsed_df.filter(
            f"{REJECTED_CONDITION} OR verdict = 'ok' AND ({where})"
        ).selectExpr(
            *fields,
            *(["struct(file, place) AS place"] if with_place else []),
            f"IF({REJECTED_CONDITION}, struct(file, line, verdict, place), NULL) AS rejected",
        )
        staged = stage(
            filtered_df.distinct() if distinct else filtered_df,
            rejected="count(rejected)",
        )
        self.path = path
        self.n_rejected = staged.measures["rejected"]
        self.accepted = staged.narrowed(
            staged.frame.filter("rejected IS NULL").drop("rejected")
        )
        self.rejected = (
            staged.frame.filter("rejected IS NOT NULL")
            .select("rejected.*")
            .drop("place")
        )

    def keep_rejected(self, table_path: str, strict: bool = False) -> None:
        """Overwrite a Parquet folder with the rejected lines. If ``strict``, raise when there are any."""
        if self.n_rejected or Location(self.rejected.sparkSession, table_path).exists():
            replace_parquet(self.rejected, table_path)
        if self.n_rejected and strict:
            example = self.rejected.first()
            raise RejectedInputError(
                f"{self.n_rejected} unusable lines in {self.path}, such as {example.line!r} ({example.verdict}); "
                f"all are in {table_path}"
            )
