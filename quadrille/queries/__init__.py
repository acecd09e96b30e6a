"""Ready-made analyses of a dataset folder. Each takes the session and the folder's path.

Those that write files or tables put them under the session's checkpoint folder; call the jobs
that they are built from to choose lasting paths. The folder ``sql`` restates results in plain
DuckDB SQL, by brute force, for the tests to compare with.
"""

from importlib import resources


def _load_sql(name: str) -> str:
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def with_usable_row_views(statement: str) -> str:
    """A DuckDB statement, preceded by the views of a dataset's usable rows."""
    return f"{_load_sql('usable_rows')}SELECT * FROM (\n{statement}\n)"


def get_reference_sql(name: str) -> str:
    """The complete DuckDB statement for the analysis of that name."""
    return with_usable_row_views(_load_sql(name))
