"""Build each language model's lexicon: the vocabulary of words that get their own token."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs
from quadrille.llm.batches import (
    Columns,
    Words,
    hash_strings,
    map_batches,
    column_to_numpy,
    runs,
    split_words,
    iter_text_blocks,
)
from quadrille.llm.ngrams import MAX_VOCAB_SIZE, Lexicon
from quadrille.plans.limits import Limits
from quadrille.plans.staging import stage_as_table

# Words seen only once stay out of the vocabulary, so the model learns the rate and spelling of unseen words.
_MIN_WORD_COUNT = 2
_CELL_TOKENS_PER_TASK_ROW = 4
_BLOCK_BYTES = 1 << 20


def iter_model_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, Words]]:
    """Split rows sorted by ``model`` into single-model blocks, yielding the model, block and words of its ``text``."""
    for block in iter_text_blocks(
        (
            batch[run]
            for batch in batches
            for run in runs(column_to_numpy(batch["model"]))
        ),
        _BLOCK_BYTES,
    ):
        words = split_words(block["text"])
        # Arrow's pool would otherwise retain the memory from splitting, which the later NumPy steps cannot reuse.
        pa.default_memory_pool().release_unused()
        yield block["model"][0].as_py(), block, words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for model, _, (unique_words, word_idx, _) in iter_model_blocks(batches):
        yield {
            "model": np.full(len(unique_words), model),
            "word": hash_strings(unique_words).view(np.int64),
            "bytes": pc.binary_length(unique_words),
            "uses": np.bincount(word_idx, minlength=len(unique_words)),
        }


def _find_count_cutoff(counts: DataFrame, max_words: int) -> int:
    """Return the lowest allowed cutoff that keeps at most ``max_words`` words. The collected histogram
    is small: n word occurrences produce fewer than sqrt(2n) distinct counts."""
    histogram = sorted(counts.groupBy("uses").count().collect(), reverse=True)
    cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
    return max(
        _MIN_WORD_COUNT,
        next(
            (
                frequency + 1
                for (frequency, _), num_words in cumulative
                if num_words > max_words
            ),
            0,
        ),
    )


@dataclass(frozen=True)
class Lexicons:
    """Per-model lexicons and their total number of ``cells``.

    Unlike the counts, lexicons are broadcast: at 12 bytes per word, they take at most 25 MB.
    """

    by_model: Broadcast
    cells: int

    def __getitem__(self, model: int) -> Lexicon:
        empty = np.zeros(0, np.int64)
        return Lexicon(
            *self.by_model.value.get(model) or Lexicon.of(empty, empty, 0, 1)
        )

    @classmethod
    def learn(cls, texts: DataFrame, max_words: int) -> "Lexicons":
        """Count the words in each ``model``'s texts and keep the most frequent, excluding those seen only once."""
        if not 0 <= max_words <= MAX_VOCAB_SIZE:
            raise ValueError(f"the lexicons can hold up to {MAX_VOCAB_SIZE} words")
        partial_counts = map_batches(
            texts, _count_words, "model bigint, word bigint, bytes int, uses bigint"
        )
        counts = stage_as_table(
            partial_counts.groupBy("model", "word", "bytes").agg(
                *exprs("sum(uses) AS uses")
            )
        ).frame
        in_vocab_expr = f"uses >= {_find_count_cutoff(counts, max_words)}"
        agg_exprs = exprs(
            f"sum(IF({in_vocab_expr}, 0, uses * (bytes + 1)))",
            f"bool_or({in_vocab_expr}) AS has_words",
        )
        oov_token_counts = dict(
            counts.groupBy("model")
            .agg(*agg_exprs)
            .filter("has_words")
            .drop("has_words")
            .collect()
        )
        vocab = (
            counts.filter(in_vocab_expr)
            .groupBy("model", "uses")
            .agg(*exprs("collect_list(word) AS words"))
        )
        vocab = vocab.toArrow().sort_by("model")

        spark, by_model = texts.sparkSession, {}
        tokens_per_cell = _CELL_TOKENS_PER_TASK_ROW * Limits(spark).task_rows
        for run in runs(vocab["model"].to_numpy()):
            model, word_hashes = (
                vocab["model"][run.start].as_py(),
                vocab["words"][run].combine_chunks(),
            )
            frequencies = np.repeat(
                vocab["uses"][run].to_numpy(),
                column_to_numpy(word_hashes.value_lengths()),
            )
            by_model[model] = Lexicon.of(
                column_to_numpy(word_hashes.flatten()),
                frequencies,
                oov_token_counts[model],
                tokens_per_cell,
            )
        num_cells = sum(int(lexicon.first_cells[-1]) for lexicon in by_model.values())
        return cls(
            spark.sparkContext.broadcast(
                {model: tuple(lexicon) for model, lexicon in by_model.items()}
            ),
            num_cells,
        )
