"""Vectorised helpers for processing Arrow batches of text within a task."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from quadrille.kernels.columns import run_start_mask

# Fixed overhead added to each row's text size, which also caps the number of rows per block.
_ROW_BYTES = 128
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, object]


@contextmanager
def small_batches(spark: SparkSession, size: int = 2 << 20) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``size`` bytes. Batches are processed in blocks
    anyway, and executors hold several off-heap copies of each batch."""
    previous_size = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, previous_size)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns | list[Columns]]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts or row lists convertible to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output in func(batches):
            to_batch = (
                pa.RecordBatch.from_pylist
                if isinstance(output, list)
                else pa.RecordBatch.from_pydict
            )
            yield to_batch(output, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of ``text`` each. Individual texts are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        for run in runs(end_offsets // size):
            yield batch[run]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield rows as dicts of Arrow scalars, which avoids converting large lists to Python."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def runs(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal rows."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
        )
    ]


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def column_to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a column without nulls to a NumPy array. Strings become objects."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh64_intdigest, column_to_numpy(strings.cast(pa.large_binary()))),
        np.uint64,
        len(strings),
    )


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in order. ``number`` indexes into ``distinct`` and
    ``row`` identifies the source text, so per-word features are computed once per distinct word.
    """

    distinct: pa.Array
    number: np.ndarray
    row: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    word_ids = column_to_numpy(encoded.indices)
    non_empty = word_ids != pc.index(encoded.dictionary, "").as_py()
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        column_to_numpy(pc.list_value_length(tokens)),
    )
    return Words(encoded.dictionary, word_ids[non_empty], row_indices[non_empty])
