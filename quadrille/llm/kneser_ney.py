"""Interpolated modified Kneser-Ney trigram models with counts sharded across the cluster.

A model's trigrams are partitioned into evenly loaded shards, called cells, whose number grows with
the training data. All counts for a context are in the same cell. Cells are grouped into columns,
and each cell backs off to the bigram counts of its column.

To score texts, a task splits them into blocks and shuffles each block's trigrams to their cells,
where they are joined with the counts. Each cell returns one packet of partial sums, and these are
aggregated by block. Each trigram is therefore shuffled once and returns at most one value,
regardless of the number of cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.functions.sql import double, exprs, comma_separated
from quadrille.kernels.columns import run_start_mask
from quadrille.llm import ngrams
from quadrille.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    column_to_numpy,
    runs,
)
from quadrille.llm.lexicons import Lexicons, iter_model_blocks
from quadrille.llm.ngrams import MAX_VOCAB_SIZE, ORDER
from quadrille.llm.packets import NGRAM_CODEC, SMALL_INT_CODEC
from quadrille.plans.limits import Limits
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage, stage_as_table

# A shard's model and cell, the first cell and height of its column, and the model's total cell count.
_SHARD_COLUMNS = ("model", "cell", "column", "height", "cells")
_COUNTS_SCHEMA = "model bigint, cell int, column int, height int, cells int, size int, grams binary, counts binary"
# Steps for lookups and block manifests. Both sort after the counts, whose step is their n-gram order.
_LOOKUP, _ROSTER = ORDER + 1, ORDER + 2

_NGRAM_BATCH_SIZE = 1 << 17
_LOOKUPS_PER_TASK_ROW = 32
_LOAD_SAMPLE_FRACTION = 0.01
# Above this number of cells, packets are merged with a two-stage aggregation.
_MERGE_BATCH_SIZE = 64
# Fixed-point units per nat. Losses are summed as integers so the result is independent of order.
_LOSS_SCALE = 1 << 20


def _run_lengths(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def _encode_count_packets(
    grams: np.ndarray, counts: np.ndarray, sizes: np.ndarray | None = None
) -> Columns:
    sizes = np.array([len(grams)]) if sizes is None else sizes
    return {
        "size": sizes,
        "grams": NGRAM_CODEC.encode(grams, sizes),
        "counts": SMALL_INT_CODEC.encode(counts, sizes),
    }


def _decode_count_packets(packets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    sizes = column_to_numpy(packets["size"])
    return NGRAM_CODEC.decode(packets["grams"], sizes), SMALL_INT_CODEC.decode(
        packets["counts"], sizes
    )


def _group_packets_by_key(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[Columns, Iterator[pa.RecordBatch]]]:
    """Group sorted packets, yielding each key as single-row columns with its packets in bounded chunks."""
    chunks = (
        batch[run]
        for batch in batches
        for run in runs(
            *(column_to_numpy(batch[name]) for name in key_cols),
            np.cumsum(column_to_numpy(batch["size"])) // _NGRAM_BATCH_SIZE,
        )
    )
    return groupby(
        chunks, lambda packets: {name: [packets[name][0].as_py()] for name in key_cols}
    )


def _count_trigrams(
    lexicons: Lexicons, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for model, _, words in iter_model_blocks(batches):
        lexicon = lexicons[model]
        grams, counts = np.unique(lexicon.trigrams(words)[0], return_counts=True)
        sort_idx = np.argsort(cells := lexicon.cells(grams), kind="stable")
        cell_starts, sizes = _run_lengths(cells[sort_idx])
        cells = cells[sort_idx[cell_starts]]
        ones = np.ones(len(cell_starts), np.int64)
        shard_values = (
            model * ones,
            cells,
            *lexicon.columns(cells),
            lexicon.first_cells[-1] * ones,
        )
        yield dict(zip(_SHARD_COLUMNS, shard_values)) | _encode_count_packets(
            grams[sort_idx], counts[sort_idx], sizes
        )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge counts into one packet per cell, recording in ``seen`` how many n-grams have counts 1 to 4."""
    for key, chunks in _group_packets_by_key(batches, *_SHARD_COLUMNS):
        partial_counts, num_buffered = [], 0
        for packets in chunks:
            partial_counts.append(_decode_count_packets(packets))
            if (num_buffered := num_buffered + len(partial_counts[-1][0])) > len(
                partial_counts[0][0]
            ):
                partial_counts = [
                    ngrams.sum_ngram_counts(*map(np.concatenate, zip(*partial_counts)))
                ]
                num_buffered = 0
        grams, counts = ngrams.sum_ngram_counts(
            *map(np.concatenate, zip(*partial_counts))
        )
        yield key | _encode_count_packets(grams, counts) | {
            "seen": [[int((counts == n).sum()) for n in (1, 2, 3, 4)]]
        }


def _aggregate_count_packets(
    packets: DataFrame, num_groups: int, *salt_cols: str
) -> DataFrame:
    partitioned_df = _repartition_and_sort(
        packets, num_groups, ["model", "cell", *salt_cols]
    )
    return map_batches(
        partitioned_df, _merge_counts, f"{_COUNTS_SCHEMA}, seen array<bigint>"
    )


def _count_continuations(shards: DataFrame, order: int, num_cells: int) -> DataFrame:
    """Return packets of continuation counts (distinct preceding tokens) for n-grams of this order.
    Bigrams are keyed by the first cell of their column, and unigrams by the first cell of their model.
    """

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, chunks in _group_packets_by_key(batches, *_SHARD_COLUMNS):
            for packets in chunks:
                suffixes = ngrams.suffixes(
                    NGRAM_CODEC.decode(
                        packets["grams"], column_to_numpy(packets["size"])
                    ),
                    order,
                )
                yield key | _encode_count_packets(
                    *np.unique(suffixes, return_counts=True)
                )

    shard_exprs = (
        ("column AS cell", "column", "height")
        if order == 2
        else ("0 AS cell", "0 AS column", "cells AS height")
    )
    packets = map_batches(
        shards.selectExpr("model", *shard_exprs, "cells", "size", "grams"),
        count_suffixes,
        _COUNTS_SCHEMA,
    )
    if num_cells <= _MERGE_BATCH_SIZE:
        return packets
    return _aggregate_count_packets(
        packets.selectExpr(
            "*", f"pmod(xxhash64(grams), {math.isqrt(num_cells)}) AS salt"
        ),
        num_cells,
        "salt",
    )


def _discounts_expr() -> str:
    """Build the SQL expression for the discounts of counts 1, 2 and 3+ from the counts-of-counts in
    ``seen``. Fall back to half the count when sparse data makes a discount undefined or out of range.
    """
    n = {count: f"sum(seen[{count - 1}])" for count in (1, 2, 3, 4)}
    y = f"try_divide({n[1]}, {n[1]} + 2 * {n[2]})"
    formulas = {
        count: f"{count} - {count + 1} * {y} * try_divide({n[count + 1]}, {n[count]})"
        for count in (1, 2, 3)
    }
    return f"array({comma_separated(f'IF({d} > 0 AND {d} < {c}, {d}, {double(c / 2)})' for c, d in formulas.items())})"


def _build_lookups(
    lexicons: Lexicons, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns | list[Columns]]:
    """For each block, yield a manifest of its ``docs`` and their word counts (``lengths``), then one lookup
    packet per cell. A packet's trigrams are grouped by manifest row, run-length encoded in ``rows`` and ``lengths``.
    """
    for model, block, words in iter_model_blocks(batches):
        block_id = block["serial"][0].as_py()
        lexicon = lexicons[model]
        # A manifest needs no counts, so route it through a negative cell ID, which has none.
        manifest = {
            "model": model,
            "cell": -1 - block_id % 1_000_003,
            "step": _ROSTER,
            "block": block_id,
            "size": 0,
        }
        word_counts = np.bincount(words.row, minlength=block.num_rows)
        yield [
            manifest
            | {"docs": block["doc"].to_pylist(), "lengths": word_counts.tolist()}
        ]

        grams, row_idx = lexicon.trigrams(words)
        sort_idx = np.argsort(cells := lexicon.cells(grams), kind="stable")
        grams = grams[sort_idx]
        row_idx = row_idx[sort_idx]
        cells = cells[sort_idx]
        (cell_starts, sizes), (row_starts, lengths) = _run_lengths(cells), _run_lengths(
            cells, row_idx
        )
        packet_idx, num_packets = np.searchsorted(
            cell_starts, row_starts, "right"
        ) - 1, len(cell_starts)
        yield {
            **{
                column: [value] * num_packets
                for column, value in (
                    manifest | {"step": _LOOKUP, "docs": None}
                ).items()
            },
            "cell": cells[cell_starts],
            "size": sizes,
            "grams": NGRAM_CODEC.encode(grams, sizes),
            "rows": to_list_array(row_idx[row_starts], packet_idx, num_packets),
            "lengths": to_list_array(lengths, packet_idx, num_packets),
        }


def _sums(
    levels: list[ngrams.DiscountedCounts], vocab_size: int, lookups: pa.RecordBatch
) -> pa.Array:
    """Return the total fixed-point loss of each run of trigrams in each lookup packet."""
    unique_grams, inverse_idx = np.unique(
        NGRAM_CODEC.decode(lookups["grams"], column_to_numpy(lookups["size"])),
        return_inverse=True,
    )
    probability = np.full(len(unique_grams), 1 / vocab_size)
    for level in levels:
        probability = level.interpolated(unique_grams, probability)
    loss = np.rint(-np.log(probability) * _LOSS_SCALE).astype(np.int64)
    lengths = column_to_numpy(lookups["lengths"].flatten())
    totals = np.add.reduceat(loss[inverse_idx], np.cumsum(lengths) - lengths)
    return to_list_array(
        totals,
        column_to_numpy(lookups["lengths"].value_parent_indices()),
        lookups.num_rows,
    )


def _resolve_lookups(
    lexicons: Lexicons, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Score each cell's streamed lookups against its counts, which must come first, in ascending n-gram order."""
    levels, current_cell_key = [], None
    for key, chunks in _group_packets_by_key(batches, "model", "cell", "salt", "step"):
        *cell_key, (step,) = key.values()
        levels = levels if cell_key == current_cell_key else []
        current_cell_key = cell_key
        for packets in chunks:
            passthrough_cols = {
                name: packets[name] for name in ("block", "docs", "rows")
            }
            nulls = [None] * len(packets)
            if step == _ROSTER:
                yield passthrough_cols | {"words": packets["lengths"], "sums": nulls}
            elif step < _LOOKUP:
                levels.append(
                    ngrams.DiscountedCounts(
                        step,
                        *_decode_count_packets(packets),
                        packets["discounts"][0].as_py(),
                    )
                )
            elif levels:
                yield passthrough_cols | {
                    "words": nulls,
                    "sums": _sums(levels, lexicons[key["model"][0]].size, packets),
                }


def _sum_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum partial losses per document. Each block's manifest must precede the results from its cells."""
    chunks = (
        batch[run] for batch in batches for run in runs(column_to_numpy(batch["block"]))
    )
    for _, block_results in groupby(chunks, lambda packets: packets["block"][0]):
        losses = None
        for packets in block_results:
            if losses is None:
                docs = packets["docs"][0].values
                word_counts = packets["words"][0].values
                losses = np.zeros(len(docs), np.int64)
                is_unscored = np.ones(len(docs), bool)
            np.add.at(
                losses,
                row_idx := column_to_numpy(packets["rows"].flatten()),
                column_to_numpy(packets["sums"].flatten()),
            )
            is_unscored[row_idx] = False
        yield {
            "doc": docs,
            "words": word_counts,
            "loss": pa.array(losses / _LOSS_SCALE, mask=is_unscored),
        }


def _repartition_and_sort(
    packets: DataFrame, num_groups: int, key_cols: list[str], *sort_cols: str
) -> DataFrame:
    """Repartition and sort packets by key. Each key is a full task's workload, so few should share a partition."""
    num_partitions = 2 * min(
        max(num_groups, 1), Limits(packets.sparkSession).partitions
    )
    return packets.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols, *sort_cols
    )


@dataclass(frozen=True)
class TrigramModels:
    """A collection of trigram models, with their lexicons and materialized count shards."""

    lexicons: Lexicons
    shards: DataFrame

    @classmethod
    def train(
        cls, texts: DataFrame, lexicon_words: int = MAX_VOCAB_SIZE
    ) -> "TrigramModels":
        """Train one model per ``model`` ID on all words in its ``text`` values.

        ``lexicon_words`` limits the combined size of the lexicons. Out-of-vocabulary words use byte tokens.
        """
        texts = texts.select("model", "text").sortWithinPartitions("model")
        lexicons = Lexicons.learn(texts, lexicon_words)
        levels = []
        packets = map_batches(texts, partial(_count_trigrams, lexicons), _COUNTS_SCHEMA)
        for order in range(ORDER, 0, -1):
            packets = (
                _count_continuations(levels[-1], order, lexicons.cells)
                if levels
                else packets
            )
            levels.append(
                stage_as_table(
                    _aggregate_count_packets(packets, lexicons.cells).selectExpr(
                        "*", f"{order} AS step"
                    )
                ).frame
            )
        shards = reduce(DataFrame.union, levels)
        discounts = shards.groupBy("model", "step").agg(
            *exprs(f"{_discounts_expr()} AS discounts")
        )
        return cls(
            lexicons, join_lookup(shards.drop("seen"), discounts, ["model", "step"])
        )

    def lookups(self, texts: DataFrame) -> DataFrame:
        """Build the lookup packets and block manifests used to score the texts."""
        # Sort so that a retried task produces the same blocks with the same IDs.
        sorted_df = texts.select("doc", "model", "text").sortWithinPartitions(
            "model", "doc"
        )
        packet_schema = (
            "model bigint, cell int, step int, block bigint, size int, grams binary"
        )
        return map_batches(
            sorted_df.selectExpr("*", "monotonically_increasing_id() AS serial"),
            partial(_build_lookups, self.lexicons),
            f"{packet_schema}, docs array<{dict(texts.dtypes)['doc']}>, rows array<int>, lengths array<int>",
        )

    def losses(self, texts: DataFrame) -> DataFrame:
        """Return each row's ``doc``, word count (``words``) and ``loss``, the negative log probability
        of its ``text`` under its ``model``. The loss is null if the text has no words or the model is unknown.
        Rows with the same ``doc`` must have the same text."""
        limits = Limits(texts.sparkSession)
        sampled_lookups_per_task = (
            _LOAD_SAMPLE_FRACTION * _LOOKUPS_PER_TASK_ROW * limits.task_rows
        )
        skewed_cells = stage(
            self.lookups(texts.sample(_LOAD_SAMPLE_FRACTION, seed=0))
            .groupBy("model", "cell")
            .agg(
                *exprs(
                    f"int(ceil(sum(size) / {double(sampled_lookups_per_task)})) AS salts"
                )
            )
            .filter("salts > 1"),
            added="coalesce(sum(salts - 1), 0)",
        )

        def add_salt(packets: DataFrame, salt_expr: str) -> DataFrame:
            with_salts_df = join_lookup(
                packets, skewed_cells, ["model", "cell"], "left"
            ).fillna({"salts": 1})
            return with_salts_df.selectExpr("* EXCEPT (salts)", f"{salt_expr} AS salt")

        # Replicate lower-order shards to every cell that backs off to them, spreading the copying across tasks.
        last_cell_expr = "column + height - 1"
        task_last_cell_expr = f"least(cell + {_MERGE_BATCH_SIZE - 1}, {last_cell_expr})"
        lower_order_shards = (
            self.shards.filter(f"step < {ORDER}")
            .selectExpr(
                "* EXCEPT (cell)",
                f"explode(sequence(column, {last_cell_expr}, {_MERGE_BATCH_SIZE})) AS cell",
            )
            .repartition(limits.partitions, "model", "cell")
            .selectExpr(
                "* EXCEPT (cell)",
                f"explode(sequence(cell, {task_last_cell_expr})) AS cell",
            )
        )
        counts = add_salt(
            self.shards.filter(f"step = {ORDER}").unionByName(lower_order_shards),
            "explode(sequence(0, salts - 1))",
        )
        lookups = add_salt(self.lookups(texts), "int(pmod(xxhash64(block), salts))")
        packets = counts.unionByName(lookups, allowMissingColumns=True)
        cogrouped_df = _repartition_and_sort(
            packets,
            self.lexicons.cells + skewed_cells.measures["added"],
            ["model", "cell", "salt"],
            "step",
        )

        doc_type = dict(texts.dtypes)["doc"]
        lookup_results = map_batches(
            cogrouped_df,
            partial(_resolve_lookups, self.lexicons),
            f"block bigint, docs array<{doc_type}>, words array<int>, rows array<int>, sums array<bigint>",
        )
        results_by_block = lookup_results.repartition("block").sortWithinPartitions(
            "block", *exprs("docs IS NULL")
        )
        return map_batches(
            results_by_block,
            _sum_lookup_results,
            f"doc {doc_type}, words bigint, loss double",
        )
