"""Helpers for converting Arrow columns to NumPy arrays and finding runs in sorted arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def unbounded(step: Callable) -> Callable:
    """Suppress NumPy floating-point warnings in a function that intentionally uses infinity and NaN."""

    @wraps(step)
    def wrapper(*args):
        with np.errstate(all="ignore"):
            return step(*args)

    return wrapper


def columns_to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns as the rows of a 2D array."""
    return np.stack([table[name].to_numpy() for name in columns])


def take_with_columns(
    table: pa.Table, columns: Sequence[str], rows: np.ndarray, **added
) -> pa.Table:
    """Select the given rows and columns, then append the ``added`` columns."""
    return pa.table({**{name: table[name].take(rows) for name in columns}, **added})


def chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def factorize_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group ID per row; rows share an ID if and only if their keys are equal."""
    group_ids = np.zeros(table.num_rows, np.int64)
    for position, key in enumerate(keys):
        encoded = pc.dictionary_encode(
            table[key].combine_chunks(), null_encoding="encode"
        )
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        if position:
            group_ids = np.unique(group_ids, return_inverse=True)[1]
    return group_ids


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    return np.maximum.accumulate(
        np.where(run_start_mask(values), np.arange(len(values)), 0)
    )


def dense_ranks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dense rank and the index of one representative row per rank."""
    order = np.lexsort(columns[::-1])
    is_start = run_start_mask(*(values[order] for values in columns))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(is_start) - 1
    return rank, order[is_start]


def factorize_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct values (numbers or structs) across the columns, and each column's ranks."""
    values = pa.concat_arrays(
        [column.combine_chunks().cast(columns[0].type) for column in columns]
    )
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    rank, unique_indices = dense_ranks(
        *(field.to_numpy(zero_copy_only=False) for field in fields)
    )
    return values.take(unique_indices), np.split(rank, len(columns))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int = 50_000
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` at group boundaries, yielding each table with its group IDs."""
    remainder = None
    for table in chunks(batches, rows):
        table = table if remainder is None else pa.concat_tables([remainder, table])
        group_ids = np.cumsum(run_start_mask(factorize_keys(table, keys))) - 1
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield table.slice(0, last_group_start), group_ids[:last_group_start]
        remainder = table.slice(last_group_start)
    if remainder is not None:
        yield remainder, np.zeros(remainder.num_rows, np.int64)
