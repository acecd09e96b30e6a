"""Command-line interface for the text jobs: ``python -m quadrille <command> <inputs...> <output>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quadrille.jobs import text_jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quadrille", description="Spatial jobs from text files to text files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job, *input_names: str, single_file_option: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for input_name in input_names:
            subparser.add_argument(
                input_name, help="a text file, a folder of them, or a pattern"
            )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--strict", action="store_true", help="fail on unusable lines"
        )
        if single_file_option:
            subparser.add_argument(
                "--single-file",
                action=argparse.BooleanOptionalAction,
                default=argparse.SUPPRESS,
                help="write all lines to one file",
            )
        return subparser

    add_command("range", text_jobs.range_query, "source", "window")
    join_parser = add_command("join", text_jobs.spatial_join, "source", "windows")
    join_parser.add_argument(
        "--mode",
        choices=text_jobs.JOIN_MODES,
        help="by default, the first line decides",
    )
    polygon_join_parser = add_command(
        "polygon-join", text_jobs.polygon_join, "source", "polygons"
    )
    polygon_join_parser.add_argument(
        "--border", action="store_true", help="also match the points on a ring"
    )
    for subparser in (join_parser, polygon_join_parser):
        subparser.add_argument(
            "--ids-per-line", type=int, help="continue longer lists in further lines"
        )
    union_parser = add_command("union", text_jobs.rectangle_union, "source")
    union_parser.add_argument(
        "--all-nodes", action="store_true", help="keep the nodes on straight edges"
    )
    add_command("hull", text_jobs.convex_hull, "source")
    add_command("skyline", text_jobs.skyline, "source")
    add_command(
        "closest-pair", text_jobs.closest_pair, "source", single_file_option=False
    )
    add_command(
        "farthest-pair", text_jobs.farthest_pair, "source", single_file_option=False
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active Spark session, creating one if needed."""
    options = vars(_build_parser().parse_args(argv))
    options.pop("job")(
        SparkSession.builder.appName("quadrille").getOrCreate(), **options
    )
