"""Test helpers for building small DataFrames, reading datasets with DuckDB, and comparing rows."""

import math
import os
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.plans.limits import TASK_ROWS_KEY
from quadrille.queries import with_usable_row_views
from quadrille.sources.dataset import SCHEMAS
from quadrille.sources.files import Location

POINT_SCHEMA = "x double, y double"
BOX_SCHEMA = "xmin double, ymin double, xmax double, ymax double"


def shared_dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample datasets sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def with_task_rows(spark, max_rows: int):
    """Return a new session that limits rows per task but still broadcasts small tables."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, max_rows)
    return session


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop_before_publishing(path_part: str):
    """Return a context manager in which changes to the matching table are written but fail before publishing."""
    original_publish = Location.publish_text

    def publish_or_stop(location: Location, text: str) -> None:
        if path_part in location.path:
            raise Stopped
        original_publish(location, text)

    return mock.patch.object(Location, "publish_text", publish_or_stop)


class Plain:
    """Exposes a dataset's tables and their usable-row views in DuckDB."""

    def __init__(self, data_dir: str):
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            ).fetchall()

    def run(self, statement: str) -> tuple[list[str], list[tuple]]:
        result = self.database.execute(statement)
        return [column[0] for column in result.description], result.fetchall()

    def rows(self, statement: str) -> list[tuple]:
        return self.run(with_usable_row_views(statement))[1]


def _sort_key(row: tuple) -> list:
    return [(0, 0) if value is None else (1, value) for value in row]


def _values_match(actual, expected, tolerance: float) -> bool:
    if not isinstance(actual, float) or expected is None:
        return actual == expected
    if expected == 0:
        return repr(actual) == repr(float(expected))
    return math.isclose(actual, expected, rel_tol=tolerance)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Zeros must match exactly, including their sign."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)
