"""Exact orientation test, the only predicate for which double precision is not always sufficient."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from quadrille.functions.geometry import Point
from quadrille.functions.sql import double
from quadrille.kernels import orientation


def fast_cross_product(a: Point, b: Point, p: Point) -> str:
    """Return SQL for ``geometry.cross`` that is null unless the sign and about ten digits are guaranteed."""
    left = f"({b[0]} - {a[0]}) * ({p[1]} - {a[1]})"
    right = f"({b[1]} - {a[1]}) * ({p[0]} - {a[0]})"
    error_bound = f"{double(orientation.TEN_DIGITS)} * (abs({left}) + abs({right})) + {double(orientation.UNDERFLOW)}"
    return (
        f"IF(nanvl(abs({left} - {right}), 0D) > {error_bound}, {left} - {right}, NULL)"
    )


def with_exact_cross(
    df: DataFrame, output_col: str, a: Point, b: Point, p: Point
) -> DataFrame:
    """Add ``geometry.cross`` as a column, with the correct sign even for nearly collinear points.

    Only rows where double precision is inconclusive fall back to an Arrow UDF. The input is scanned twice.
    """

    def exact_cross(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            orientation.cross(*(values.to_numpy() for values in coordinates))
        )

    points_coincide = " OR ".join(
        f"{u[0]} = {v[0]} AND {u[1]} = {v[1]}" for u, v in ((a, b), (a, p), (b, p))
    )
    fast_df = df.selectExpr(
        "*", f"IF({points_coincide}, 0D, {fast_cross_product(a, b, p)}) AS {output_col}"
    )
    fallback_df = fast_df.filter(f"{output_col} IS NULL").withColumn(
        output_col, arrow_udf(exact_cross, DoubleType())(*a, *b, *p)
    )
    return fast_df.filter(f"{output_col} IS NOT NULL").union(fallback_df)
