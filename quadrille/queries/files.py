"""Queries that run the text file jobs and input validation on a dataset's tables."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.geometry import BOX, alias_as_box, get_bounds_columns
from quadrille.jobs import ingest, text_jobs
from quadrille.plans.concurrency import run_concurrently
from quadrille.sources.dataset import LINE_TABLES, Dataset


def _export_as_text(
    dataset: Dataset, *tables: str, in_order: Collection[str] = ("range_lines",)
) -> list[str]:
    return run_concurrently(
        dataset.spark,
        *(partial(dataset.as_text_files, table, table in in_order) for table in tables),
    )


def _run_job(
    job: Callable[..., DataFrame], dataset: Dataset, *tables: str, **options
) -> DataFrame:
    return job(
        dataset.spark,
        *_export_as_text(dataset, *tables),
        dataset.new_path(job.__name__),
        **options,
    )


def range_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted ids of the points strictly inside the first query window."""
    return _run_job(
        text_jobs.range_query, Dataset(spark, folder), "point_lines", "range_lines"
    )


def point_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each window id, return the sorted ids of the points strictly inside the window."""
    dataset = Dataset(spark, folder)
    return _run_job(
        text_jobs.spatial_join, dataset, "point_lines", "window_lines", mode="points"
    ).drop("join_mode")


def rect_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each window id, return the sorted ids of the rectangles that overlap or touch the window."""
    dataset = Dataset(spark, folder)
    return _run_job(
        text_jobs.spatial_join, dataset, "rect_lines", "window_lines", mode="rectangles"
    ).drop("join_mode")


def join_auto_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the point and rectangle joins, detecting the join mode from each input's first line."""
    dataset = Dataset(spark, folder)
    table_names = ("point_lines", "rect_lines")
    windows_path, *input_paths = _export_as_text(
        dataset, "window_lines", *table_names, in_order=table_names
    )

    def run_join(name: str, input_path: str) -> DataFrame:
        result_df = text_jobs.spatial_join(
            spark, input_path, windows_path, dataset.new_path("spatial_join")
        )
        return result_df.selectExpr(
            f"'{name}' AS input_name", "join_mode", "wid", "n_matches"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(run_join, *args) for args in zip(table_names, input_paths))
        ),
    )


def rect_union_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted boundary vertices of the union of all rectangles."""
    return _run_job(text_jobs.rectangle_union, Dataset(spark, folder), "union_lines")


def convex_hull_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted vertices of the convex hull of all points."""
    return _run_job(text_jobs.convex_hull, Dataset(spark, folder), "xy_lines")


def skyline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skyline (non-dominated points) for each of the four diagonal directions."""
    return _run_job(text_jobs.skyline, Dataset(spark, folder), "xy_lines")


def closest_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closest pair of distinct points."""
    return _run_job(text_jobs.closest_pair, Dataset(spark, folder), "xy_lines")


def farthest_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the farthest pair of points."""
    return _run_job(text_jobs.farthest_pair, Dataset(spark, folder), "xy_lines")


def input_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid lines in each text input, and the invalid lines by rejection reason."""
    dataset = Dataset(spark, folder)
    inputs = {
        name: (dataset.table(name), layout) for name, layout in LINE_TABLES.items()
    }
    return ingest.audit_lines(inputs, dataset.new_path("quarantine"))


def load_text_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the point, rectangle and window text inputs into typed tables and return their combined rows."""
    dataset = Dataset(spark, folder)
    table_names = ("point_lines", "rect_lines", "window_lines")
    inputs = {
        name: (path, LINE_TABLES[name])
        for name, path in zip(table_names, _export_as_text(dataset, *table_names))
    }
    loaded_dfs = []
    for name, df in ingest.load_text(spark, inputs, dataset.new_path("typed")).items():
        key_exprs = (
            ("id", "string(NULL) AS wid")
            if "id" in df.columns
            else ("bigint(NULL) AS id", "wid")
        )
        loaded_dfs.append(
            df.selectExpr(
                f"'{name}' AS input_name",
                *key_exprs,
                *alias_as_box(get_bounds_columns(df.columns)),
            )
        )
    return reduce(DataFrame.union, loaded_dfs)


def validate_rects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each map feature's validation status and normalized bounds, quarantining invalid features."""
    dataset = Dataset(spark, folder)
    report = ingest.validate_rectangles(
        dataset.table("geo_rects"), "rect_id", dataset.new_path("rects")
    )
    return report.select("rect_id", "status", *BOX, "swapped", "id_rows")
