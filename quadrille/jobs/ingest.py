"""Validate raw inputs and load them into typed tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quadrille.functions.geometry import BOX, CORNERS
from quadrille.functions.sql import exprs
from quadrille.operators.validation import UNUSABLE_CONDITION, classify_rects
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.staging import checkpoint, stage
from quadrille.sources.sinks import replace_parquet
from quadrille.sources.text import (
    REJECTED_CONDITION,
    LineFormat,
    RejectedInputError,
    TextInput,
    parse_lines,
)


def audit_lines(
    inputs: Mapping[str, tuple[DataFrame, LineFormat]], quarantine_path: str
) -> DataFrame:
    """Return the line count and first ``line_no`` per input name and verdict.

    Inputs must have ``line_no`` and ``line`` columns. Rejected lines overwrite the Parquet directory at
    ``quarantine_path``. Each input is scanned once.
    """
    parsed_lines = reduce(
        DataFrame.union,
        (
            parse_lines(lines, line_format).select(
                lit(name).alias("input_name"), "line_no", "line", "verdict"
            )
            for name, (lines, line_format) in inputs.items()
        ),
    )
    counts = checkpoint(
        parsed_lines.groupBy(
            "input_name",
            "verdict",
            *exprs(
                f"IF({REJECTED_CONDITION}, struct(line_no, line), NULL) AS rejected"
            ),
        ).agg(*exprs("count(*) AS n_lines", "min(line_no) AS first_line_no"))
    )
    rejected = counts.filter(REJECTED_CONDITION).select(
        "input_name", "rejected.*", "verdict"
    )
    replace_parquet(rejected, quarantine_path)
    return counts.groupBy("input_name", "verdict").agg(
        *exprs("sum(n_lines) AS n_lines", "min(first_line_no) AS first_line_no")
    )


def load_text(
    spark: SparkSession,
    inputs: Mapping[str, tuple[str, LineFormat]],
    output_dir: str,
    *,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Parse each named text input into the Parquet table ``<output_dir>/<name>`` and return the tables.

    Rejected lines are written to ``<output_dir>/<name>.rejected``. Each table is fully overwritten, so
    an interrupted load is safe to rerun.
    """

    def load_table(name: str, path: str, line_format: LineFormat) -> DataFrame:
        text_input = TextInput(spark, path, line_format)
        text_input.keep_rejected(f"{output_dir}/{name}.rejected", strict)
        return replace_parquet(text_input.accepted.frame, f"{output_dir}/{name}")

    return dict(
        zip(
            inputs,
            run_concurrently(
                spark,
                *(partial(load_table, name, *spec) for name, spec in inputs.items()),
            ),
        )
    )


def validate_rectangles(
    rects: DataFrame, id_column: str, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write valid rectangles, with normalized bounds, to ``<output_dir>/usable`` and invalid ones to
    ``<output_dir>/quarantine``, and return the ``classify_rects`` result.

    If ``strict`` is set, any invalid row raises ``RejectedInputError`` before the valid rows are written.
    """
    classified = stage(
        classify_rects(rects, id_column), unusable=f"count_if({UNUSABLE_CONDITION})"
    )
    replace_parquet(
        classified.frame.filter(UNUSABLE_CONDITION).select(*rects.columns, "status"),
        f"{output_dir}/quarantine",
    )
    if strict and classified.measures["unusable"]:
        raise RejectedInputError(
            f"{classified.measures['unusable']} rectangles lack four finite coordinates"
        )
    passthrough_cols = [name for name in rects.columns if name not in CORNERS]
    replace_parquet(
        classified.frame.filter(f"NOT {UNUSABLE_CONDITION}").select(
            *passthrough_cols, *BOX
        ),
        f"{output_dir}/usable",
    )
    return classified.frame
