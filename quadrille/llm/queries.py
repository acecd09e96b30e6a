"""Predefined report queries over a corpus directory. Each takes a SparkSession and the directory
path, and returns one row per document, page or vector unless stated otherwise."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadrille.functions.sql import comma_separated
from quadrille.llm.archive_reader import read_packages, resolve_revisits
from quadrille.llm.archive_writer import PAGE_ID_HEADER, write_packages
from quadrille.llm.decontamination import score_contamination
from quadrille.llm.embedding_dedup import group_similar_vectors
from quadrille.llm.hard_negatives import MiningConfig, mine_hard_negatives
from quadrille.llm.importance import (
    SamplingConfig,
    HashedNgramFeatures,
    score_importance,
)
from quadrille.llm.licenses import NOTICES, scan_licenses
from quadrille.llm.mixing import WORD_COUNT, plan_mix
from quadrille.llm.personal_data import find_personal_data, fit_tagger
from quadrille.llm.pii_patterns import PATTERN_KINDS
from quadrille.llm.quality import rate_quality
from quadrille.llm.sharding import STORED_BYTES, assign_shards
from quadrille.llm.simhash import near_duplicate_groups
from quadrille.llm.tables import Corpus
from quadrille.llm.token_counts import count_tokens
from quadrille.plans.staging import scratch_path, stage_as_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# License notices whose occurrences are counted in the license report.
TRACKED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 24


def get_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB query for the named report, used as a reference in tests."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the minimum id in its connected
    component, linking fingerprints within Hamming distance 3."""
    groups = near_duplicate_groups(
        Corpus(spark, corpus_dir).documents(), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        Corpus(spark, corpus_dir).documents(), TOKENIZER, drops_spaces=True
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def perplexity_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, with a keep flag."""
    corpus = Corpus(spark, corpus_dir)
    return rate_quality(corpus.documents(), corpus.trusted())


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and identify the item."""
    corpus = Corpus(spark, corpus_dir)
    return score_contamination(corpus.documents(), corpus.benchmark())


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's tracked (base) notices, all its license labels, and its restriction score."""
    label_expr = f"map({comma_separated(f'{phrase!r}, {NOTICES[phrase]!r}' for phrase in TRACKED_NOTICES)})[m.phrase]"
    scanned = scan_licenses(Corpus(spark, corpus_dir).documents())
    return scanned.selectExpr(
        "*", f"filter(mentions, m -> {label_expr} IS NOT NULL) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        f"array_join(array_sort(array_distinct(transform(base, m -> {label_expr}))), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "restriction AS score",
        "expression",
    )


def _base32(hex_expr: str) -> str:
    """Build SQL that converts a hex SHA-1 to RFC 4648 Base32, ten hex digits to eight characters at a time."""
    groups = (
        f"lpad(conv(substr({hex_expr}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return f"translate(concat({comma_separated(groups)}), '{digits}', '{alphabet}')"


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages to an archive and read them back. Return each page's record type, payload
    size and payload digest, resolving revisit records to their original response."""
    archive_path = scratch_path(spark, "archive")
    write_packages(Corpus(spark, corpus_dir).pages(), archive_path, min_revisit_bytes=0)
    records = read_packages(spark, archive_path).selectExpr(
        f"bigint(headers['{PAGE_ID_HEADER.lower()}']) AS page_id",
        "record_type",
        "record_id",
        "refers_to",
        "struct(bigint(length(payload)) AS bytes, sha1(payload) AS sha1) AS payload",
    )
    payload_expr = "IF(record_type = 'revisit', original.payload, payload)"
    return resolve_revisits(records, ["page_id", "payload"]).selectExpr(
        "page_id",
        f"{payload_expr}.bytes AS payload_bytes",
        f"{_base32(f'{payload_expr}.sha1')} AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum. Shards are balanced by bytes, so the
    shard count cannot grow without moving documents, and ``grown_shard`` is always null.
    """
    doc_sizes = (
        Corpus(spark, corpus_dir)
        .documents()
        .selectExpr(
            "doc_id",
            f"{STORED_BYTES} AS size",
            "crc32(binary(coalesce(string(text), ''))) AS text_crc32",
        )
    )
    return assign_shards(
        stage_as_table(doc_sizes).frame, NUM_SHARDS, size="size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern-matched (base) spans, all
    detected spans, and whether any were found."""
    docs = Corpus(spark, corpus_dir).documents()
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    detections = find_personal_data(docs, fit_tagger(docs))
    return detections.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "size(spans) > 0 AS has_personal_data",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with at most three copies each."""
    doc_sizes = (
        Corpus(spark, corpus_dir)
        .documents()
        .selectExpr("doc_id", "source", f"{WORD_COUNT} AS size")
    )
    plan = plan_mix(
        stage_as_table(doc_sizes).frame,
        SOURCE_WEIGHTS,
        share=1.0,
        max_repeats=3,
        size="size",
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def importance_sample(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's unigram similarity to the benchmark, and rank the 10% that are sampled."""
    corpus = Corpus(spark, corpus_dir)
    config = SamplingConfig(percent=10, min_words=20, seed=2024)
    return score_importance(
        corpus.documents(),
        corpus.benchmark(),
        config,
        HashedNgramFeatures(1, 1, buckets=10_000),
    )


def mine_sampled_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine training triplets for every hundredth vector: five positives, each with ten hard negatives."""
    config = MiningConfig(positives=5, negatives=10, window=(30, 90), scale=256)
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0, config)


def hard_negatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run ``mine_sampled_hard_negatives`` on the corpus embeddings."""
    return mine_sampled_hard_negatives(Corpus(spark, corpus_dir).embeddings())


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links with cosine similarity >= 0.9, its component's minimum id, and a keep flag."""
    return group_similar_vectors(
        Corpus(spark, corpus_dir).embeddings(), threshold=0.9, recall=0.99
    )
