"""Benchmark decontamination that tolerates reordered sentences and edited words.

Words are runs of letters and digits, compared case-insensitively after NFKC normalisation.
A seed is an n-gram of ``min_match`` words. Matches are found by greedy string tiling, and every
tile (matched span) consists of shared seeds, which allows a filter-and-verify approach:

1. A single pass reduces each document to an excerpt: the words covered by seeds that pass a Bloom
   filter built from the benchmark.
2. Excerpts are joined to benchmark items on seeds. Each item skips its most frequent seeds as long
   as they cannot reach the threshold on their own, so boilerplate phrases generate no candidates.
3. Each candidate pair is tiled, and reported if the tiles cover enough of the item.

No step drops a pair that meets the threshold, and the raw text is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs
from quadrille.llm.batches import (
    Columns,
    iter_rows,
    hash_strings,
    to_list_array,
    map_batches,
    column_to_numpy,
    split_words,
    iter_text_blocks,
)
from quadrille.llm.corpus import DOC_KEY, DOC_KEY_TYPE, TEXT_EXPR, without
from quadrille.llm.string_tiling import RollingHash, greedy_tiles
from quadrille.plans.skew import join_lookup, salted_join
from quadrille.plans.staging import Staged, checkpoint, stage, stage_as_table

_TILES_TYPE = "array<struct<item_word: int, doc_word: int, length: int>>"
# The seed filter is a blocked Bloom filter of 2^16 to 2^22 longs (at most 32 MB). A seed's high
# bits select the long, and these shifts extract the bit positions to set within it.
_FILTER_BITS = range(16, 23)
_BIT_SHIFTS = (24, 30, 36)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.replace_substring_regex(texts, r"[^\pL\pN\pM\s]+", " "))
    # Set the low bit so that no word hashes to 0, the sentinel for gaps in an excerpt.
    vocab_hashes = hash_strings(
        pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKC"))
    ) | np.uint64(1)
    return vocab_hashes[words.number], words.row


def _compute_seeds(
    words: np.ndarray, row_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start offsets of the n-grams that do not cross a text boundary."""
    ngram_hashes = RollingHash(words).windows(length)
    starts = np.flatnonzero(
        row_indices[: len(ngram_hashes)] == row_indices[length - 1 :]
    )
    return ngram_hashes[starts], starts


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> Staged:
    """Return the ``words``, ``seeds`` and minimum ``item_id`` of each distinct ``item``."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            words, row_indices = _hash_words(block["text"])
            seeds, starts = _compute_seeds(words, row_indices, min_match)
            yield {
                "item_id": block["item_id"],
                "words": to_list_array(words.view(np.int64), row_indices, len(block)),
                "seeds": to_list_array(
                    seeds.view(np.int64), row_indices[starts], len(block)
                ),
            }

    texts = benchmark.selectExpr("bigint(item_id) AS item_id", f"{TEXT_EXPR} AS text")
    items = map_batches(
        texts,
        tokenize_items,
        "item_id bigint, words array<bigint>, seeds array<bigint>",
    )
    grouped_items = items.filter("size(seeds) > 0").groupBy(
        *exprs("xxhash64(words) AS item")
    )
    return stage(
        grouped_items.agg(
            *exprs(
                "min(item_id) AS item_id",
                "first(words) AS words",
                "first(seeds) AS seeds",
            )
        ),
        seeds="sum(size(seeds))",
    )


def _build_bloom_filter(items: Staged) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds.

    An oversized benchmark raises the false positive rate, which only makes the excerpts longer.
    """
    index_bits = min(
        max((items.measures["seeds"] or 0).bit_length(), _FILTER_BITS[0]),
        _FILTER_BITS[-1],
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    slot_masks = (
        items.frame.selectExpr("explode(seeds) AS seed")
        .groupBy(*exprs(f"int(shiftrightunsigned(seed, {64 - index_bits})) AS slot"))
        .agg(*exprs(f"bit_or({mask_expr}) AS mask"))
        .toArrow()
    )
    slots = np.zeros(1 << index_bits, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return slots.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slots = bloom_filter[seeds >> np.uint64(65 - len(bloom_filter).bit_length())]
    all_bits_set = np.ones(len(seeds), np.uint64)
    for shift in _BIT_SHIFTS:
        all_bits_set &= slots >> (seeds >> np.uint64(shift) & np.uint64(63))
    return all_bits_set.astype(bool)


def _extract_excerpts(docs: DataFrame, items: Staged, min_match: int) -> DataFrame:
    """Return each row's ``doc`` key, the ``seeds`` that pass the Bloom filter, the ``excerpt`` they
    cover, and the original positions of its words (``places``)."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def build_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            words, row_indices = _hash_words(block["text"])
            seeds, starts = _compute_seeds(words, row_indices, min_match)
            is_hit = _might_contain(bloom_filter.value, seeds)
            seeds, starts = seeds[is_hit], starts[is_hit]
            covered = np.zeros(len(words), bool)
            for offset in range(min_match):
                covered[starts + offset] = True
            # Keep the position after each covered span to hold the gap sentinel.
            positions = np.flatnonzero(
                covered | np.roll(covered, 1) & (np.roll(row_indices, 1) == row_indices)
            )
            excerpt_rows = row_indices[positions]
            yield {
                "doc": block["doc"],
                "seeds": to_list_array(
                    seeds.view(np.int64), row_indices[starts], len(block)
                ),
                "excerpt": to_list_array(
                    np.where(covered[positions], words[positions].view(np.int64), 0),
                    excerpt_rows,
                    len(block),
                ),
                "places": to_list_array(
                    (positions - np.searchsorted(row_indices, excerpt_rows)).astype(
                        np.int32
                    ),
                    excerpt_rows,
                    len(block),
                ),
            }

    texts = docs.selectExpr(f"{DOC_KEY} AS doc", f"{TEXT_EXPR} AS text")
    schema = f"doc {DOC_KEY_TYPE}, seeds array<bigint>, excerpt array<bigint>, places array<int>"
    return stage_as_table(map_batches(texts, build_excerpts, schema)).frame


def _find_candidate_pairs(
    excerpts: DataFrame, items: Staged, min_match: int, threshold: float
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs that share at least one of the item's selective seeds."""

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for item in iter_rows(batches):
            covered, selected = set(), set()
            for seed in item["shared"].as_py():
                new_positions = (
                    set(range(seed["start"], seed["start"] + min_match)) - covered
                )
                if (len(covered) + len(new_positions)) / item[
                    "length"
                ].as_py() < threshold:
                    covered |= new_positions
                else:
                    selected.add(seed["seed"])
            yield [{"item": item["item"].as_py(), "seed": seed} for seed in selected]

    doc_seeds = excerpts.selectExpr("doc", "explode(array_distinct(seeds)) AS seed")
    item_seeds = items.frame.selectExpr(
        "item", "size(words) AS length", "posexplode(seeds) AS (start, seed)"
    )
    seeds_by_item = join_lookup(
        item_seeds, doc_seeds.groupBy("seed").count(), ["seed"]
    ).groupBy("item", "length")
    ranked_seeds = seeds_by_item.agg(
        *exprs("sort_array(collect_list(struct(count, start, seed)), false) AS shared")
    )
    selective_seeds = map_batches(
        ranked_seeds, select_seeds, "item bigint, seed bigint"
    )
    return checkpoint(
        join_lookup(doc_seeds, selective_seeds, ["seed"])
        .select("doc", "item")
        .distinct()
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc`` key of every input row, and the overlaps that meet the threshold."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a match needs at least one word, and the threshold is a share above 0"
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for batch in batches:
            overlaps = []
            for pair in iter_rows([batch]):
                words, excerpt, positions = (
                    column_to_numpy(pair[name].values)
                    for name in ("words", "excerpt", "places")
                )
                tiles = greedy_tiles(
                    words.view(np.uint64), excerpt.view(np.uint64), min_match
                )
                if (
                    coverage := sum(tile.length for tile in tiles) / len(words)
                ) >= threshold:
                    doc_tiles = [
                        (item_start, int(positions[excerpt_start]), length)
                        for item_start, excerpt_start, length in sorted(tiles)
                    ]
                    keys = {name: pair[name].as_py() for name in ("doc", "item_id")}
                    overlaps.append({**keys, "coverage": coverage, "tiles": doc_tiles})
            yield overlaps

    items = _prepare_benchmark_items(benchmark, min_match)
    excerpts = _extract_excerpts(docs, items, min_match)
    nonempty_excerpts = excerpts.filter("size(seeds) > 0")
    candidates = _find_candidate_pairs(nonempty_excerpts, items, min_match, threshold)
    pairs = salted_join(
        candidates, nonempty_excerpts.drop("seeds").dropDuplicates(["doc"]), ["doc"]
    )
    pairs = join_lookup(pairs, items.narrowed(items.frame.drop("seeds")), ["item"])
    schema = f"doc {DOC_KEY_TYPE}, item_id bigint, coverage double, tiles {_TILES_TYPE}"
    return excerpts.select("doc"), map_batches(pairs, verify_pairs, schema)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``coverage`` meets the threshold, with their ``tiles``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Coverage is the fraction of
    an item's words covered by tiles of at least ``min_match`` words, so shorter or null items never
    match. Items with identical words are reported once, under their minimum id. Duplicate documents
    are also reported once.
    """
    return _compute_overlaps(docs, benchmark, min_match, threshold)[1].select(
        "doc.doc_id", "item_id", "coverage", "tiles"
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, number of matching items (``n_items``),
    and the ``coverage`` and ``item_id`` of its best-covered item. Ties go to the smallest id.

    Items are matched as in ``find_benchmark_overlaps``. Clean documents have coverage 0 and a null ``item_id``.
    """
    doc_keys, overlaps = _compute_overlaps(docs, benchmark, min_match, threshold)
    best_matches = overlaps.groupBy("doc").agg(
        *exprs(
            "count(*) AS n_items",
            "max(coverage) AS best",
            "min_by(item_id, struct(-coverage, item_id)) AS item_id",
        )
    )
    return salted_join(doc_keys, best_matches, ["doc"], "left").selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best, 0) AS coverage",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that have no match in ``find_benchmark_overlaps``."""
    return without(docs, _compute_overlaps(docs, benchmark, min_match, threshold)[1])
