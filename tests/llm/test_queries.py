"""Test the built-in queries and the pipeline against reference implementations on the sample corpus."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quadrille.llm import queries
from quadrille.llm.importance import SamplingConfig, HashedNgramFeatures
from quadrille.llm.licenses import NOTICES
from quadrille.llm.sketches import sketch_documents
from quadrille.llm.tables import Corpus
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.limits import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from quadrille.plans.staging import stage_as_table
from tests.llm import brute_force as brute
from tests.llm.texts import (
    DOC_SCHEMA,
    VECTOR_SCHEMA,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import (
    arrow_table,
    assert_same_rows,
    frame,
    shared_dataset,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder():
    return shared_dataset("sf0.01")


def table(folder: str, name: str) -> list[tuple]:
    return collect_tuples(pq.read_table(f"{folder}/{name}.parquet"))


def run_reference_sql(folder: str, name: str, view: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {view} AS FROM '{folder}/{view}.parquet'"
    ).fetchall()
    return connection.execute(queries.get_reference_sql(name)).fetchall()


def leaked_ids(folder: str) -> set[int]:
    def normalize(text: str) -> str:
        return f" {' '.join(brute.tokenize_item(text))} "

    items = [normalize(text) for _, text in table(folder, "benchmark")]
    docs = table(folder, "documents")
    texts = {doc_id: normalize(text) for doc_id, text, *_ in docs}
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def test_simhash_groups(spark, folder):
    groups = brute.reference_groups(table(folder, "documents"))
    expected = [
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in groups
    ]
    assert_same_rows(collect_tuples(queries.simhash_groups(spark, folder)), expected)


def test_token_counts(spark, folder):
    encode = brute.load_reference_encoder(queries.TOKENIZER)
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text, *_ in table(folder, "documents")
    ]
    result_df = queries.token_counts(spark, folder).drop("n_chunks")
    assert_same_rows(
        collect_tuples(result_df), [(*row, row[2] > 2048) for row in counts]
    )


def test_quality_matches_reference_and_agrees_with_held_out_labels(spark, folder):
    ratings = collect_tuples(queries.perplexity_quality(spark, folder))
    trusted_ids = {
        doc_id
        for doc_id, quality, toxic in table(folder, "labels")
        if quality and not toxic
    }
    assert_same_rows(
        ratings,
        brute.reference_quality(table(folder, "documents"), trusted_ids),
        tolerance=1e-5,
    )
    accepted_ids = {doc_id for doc_id, *_, keep in ratings if keep}
    confusion_matrix = Counter(
        (quality, doc_id in accepted_ids)
        for doc_id, quality, _ in table(folder, "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_benchmark_contamination(spark, folder):
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, folder)
        .where("contaminated")
        .collect()
    }
    assert flagged_ids == leaked_ids(folder) != set()


def test_license_scan(spark, folder):
    expected = []
    for doc_id, text, *_ in table(folder, "documents"):
        mentions = brute.reference_mentions(text, queries.TRACKED_NOTICES)
        first_and_last = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        labels = ",".join(sorted({NOTICES[phrase] for _, phrase in mentions}))
        expected.append(
            (
                doc_id,
                len(brute.tokenize_notice(text)),
                len(mentions),
                *first_and_last,
                labels,
            )
        )
    rows = queries.license_scan(spark, folder).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )


def test_archive_round_trip(spark, folder):
    payloads = [(page_id, html.encode()) for page_id, _, html in table(folder, "pages")]
    digests = {
        data: base64.b32encode(hashlib.sha1(data).digest()).decode()
        for _, data in payloads
    }
    expected = [
        (page_id, len(data), digests[data], "response", None)
        for page_id, data in payloads
    ]
    assert_same_rows(
        collect_tuples(queries.archive_round_trip(spark, folder)), expected
    )


def test_archive_round_trip_with_duplicate_payloads(spark, tmp_path):
    duplicate_html = "<p>é</p>"
    pages = [
        (1, "a", duplicate_html),
        (5, "b", duplicate_html),
        (3, None, duplicate_html),
        (2, "c", None),
        (4, "d", ""),
        (6, "e", "x"),
    ]
    pq.write_table(
        arrow_table(pages, "page_id bigint, url string, html string"),
        tmp_path / "pages.parquet",
    )
    expected = []
    for (page_id, _, html), response_id in zip(pages, (5, None, 5, 4, None, None)):
        digest = base64.b32encode(
            hashlib.sha1(data := (html or "").encode()).digest()
        ).decode()
        expected.append(
            (
                page_id,
                len(data),
                digest,
                "revisit" if response_id else "response",
                response_id,
            )
        )
    assert_same_rows(
        collect_tuples(queries.archive_round_trip(spark, str(tmp_path))), expected
    )


def test_balanced_shards(spark, folder):
    checksums = {
        doc_id: zlib.crc32(text.encode())
        for doc_id, text, *_ in table(folder, "documents")
    }
    reference_rows = run_reference_sql(folder, "balanced_shards", "documents")
    expected = [
        (doc_id, size, checksums[doc_id], "bytes", shard, slot, None)
        for doc_id, size, shard, slot in reference_rows
    ]
    assert_same_rows(collect_tuples(queries.balanced_shards(spark, folder)), expected)


def test_personal_data_spans(spark, folder):
    rows = {
        row.doc_id: row for row in queries.personal_data_spans(spark, folder).collect()
    }
    num_without_false_positives = 0
    secret_detections = Counter()
    for doc_id, text, *_ in table(folder, "documents"):
        spans = sorted(brute.reference_spans(text), key=lambda span: span[1])
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(span[0] for span in spans)
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert rows[doc_id][1:6] == (
            *(counts[kind] for kind in brute.REFERENCE_PATTERNS),
            digest,
        )
        assert set(serialized_spans) <= set(rows[doc_id].spans.split(","))
        secret_spans = {
            "secret:{}:{}".format(*match.span(1))
            for match in re.finditer(r'(?i)\btoken = "(\w{40})"', text)
        }
        model_spans = set(rows[doc_id].spans.split(",")) - {"", *serialized_spans}
        secret_detections.update(span in model_spans for span in secret_spans)
        num_without_false_positives += model_spans <= secret_spans
    assert num_without_false_positives >= 0.995 * len(rows)
    assert secret_detections[True] >= 0.9 * secret_detections.total() > 0


def test_source_mix(spark, folder):
    docs = [
        (row[0], len(row[1].encode().split()), row[3])
        for row in table(folder, "documents")
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in docs:
        source_sizes[source] += size
    targets = brute.reference_targets(
        source_sizes, brute.round_robin_weights(source_sizes)
    )
    rows = queries.source_mix(spark, folder).collect()
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.25 * target
        for source, target in targets.items()
    )


def test_importance_sample(spark, folder):
    target_texts = [text for _, text in table(folder, "benchmark")]
    expected = brute.reference_importance(
        table(folder, "documents"),
        target_texts,
        SamplingConfig(10, 20, 2024),
        HashedNgramFeatures(1, 1, 10_000),
    )
    assert_same_rows(collect_tuples(queries.importance_sample(spark, folder)), expected)


def test_hard_negatives(spark, folder):
    expected = run_reference_sql(folder, "hard_negatives", "embeddings")
    assert len(expected) > 100
    assert_same_rows(collect_tuples(queries.hard_negatives(spark, folder)), expected)


def test_embedding_groups(spark, folder, tmp_path):
    rows = table(folder, "embeddings")
    near_duplicates = [
        (-n, [3 * x + y for x, y in zip(rows[n // 3][1], rows[-n][1])], None)
        for n in range(1, 90, 2)
    ]
    pq.write_table(
        arrow_table([*rows, *near_duplicates, (900, None, 1)], VECTOR_SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    expected = run_reference_sql(str(tmp_path), "embedding_groups", "embeddings")
    assert sum(not keep for *_, keep in expected) == len(near_duplicates)
    assert_same_rows(
        collect_tuples(queries.embedding_groups(spark, str(tmp_path))), expected
    )


def test_sketch_and_source_mix_plans_have_no_python_udfs(spark, folder):
    for result_df in (
        sketch_documents(Corpus(spark, folder).documents()),
        queries.source_mix(spark, folder),
    ):
        assert not re.search(
            "Python|Pandas|Arrow",
            result_df._jdf.queryExecution().executedPlan().toString(),
        )


def test_every_pipeline_stage_takes_effect(spark, folder):
    docs = Corpus(spark, folder).documents()
    input_dtypes = docs.dtypes
    snapshots = [collect_tuples(docs)]
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_as_table(stage_fn(spark, docs, folder)).frame
        snapshots.append(collect_tuples(docs))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = snapshots
    assert set(filtered) < set(raw)
    assert {row[0] for row in deduplicated} == {
        component for *_, component in brute.reference_groups(filtered)
    }
    assert {row[0] for row in decontaminated} == {
        row[0] for row in deduplicated
    } - leaked_ids(folder)
    assert len(filtered) > len(deduplicated) > len(decontaminated)
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(row[: len(input_dtypes)] for row in sharded) == Counter(mixed)
    assert len({row[-2:] for row in sharded}) == len(mixed)
    assert_same_rows(collect_tuples(corpus_pipeline.run(spark, folder)), sharded)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "empty tables"])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, is_empty):
    clean_rows = [(n, prose(n), "en", "web") for n in range(100, 200)] + [
        (200, long_text := prose(200, 180_000), "en", "long")
    ]
    tables = {
        "labels": (
            [(n, 1, None) for n in range(100, 180)] + [(None, 1, 0)],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": ([(None, prose(4)), (1, None)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            arrow_table([] if is_empty else rows * 2, schema),
            tmp_path / f"{name}.parquet",
        )
    docs = with_clashing_columns(
        frame(
            spark,
            [] if is_empty else make_edge_case_rows(3000) + clean_rows,
            DOC_SCHEMA,
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    text_counts = Counter(row.text for row in result_df.select("text").collect())
    assert result_df.columns == docs.columns
    assert result_df.select("shard", "slot").distinct().count() == text_counts.total()
    assert (
        bool(text_counts) != is_empty
        and max(text_counts.values(), default=0) <= 3
        and prose(4) not in text_counts
    )
    assert len(long_text) > 1 << 20 and (long_text in text_counts) != is_empty


def test_every_stage_preserves_map_column_with_skewed_keys_and_broadcast_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 50)
    session.conf.set(BROADCAST_BYTES_KEY, -1)
    labels = arrow_table(
        [(n, 1, 0) for n in range(1, 50)], "doc_id bigint, quality int, toxic int"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        arrow_table([(1, prose(4))], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    # The uppercase text is a synthetic low-quality document.
    rows = [(n, prose(n), "en", "web") for n in [0] * 300 + list(range(1, 60))] + [
        (60, prose(60).upper(), "en", "web")
    ]
    docs = frame(session, rows, DOC_SCHEMA).selectExpr("*", "map('id', doc_id) AS tags")

    def count_output_ids(stage_fn) -> Counter:
        result_df = stage_fn(session, docs, str(tmp_path))
        assert result_df.dtypes[:5] == docs.dtypes
        return Counter(row.tags["id"] for row in result_df.collect())

    input_counts = Counter(row[0] for row in rows)
    output_counts = run_concurrently(
        session,
        *(
            partial(count_output_ids, stage_fn)
            for _, stage_fn in corpus_pipeline.STAGES
        ),
    )
    assert output_counts == [
        input_counts - Counter([60]),
        Counter(range(61)),
        input_counts - Counter([4]),
        input_counts,
        input_counts,
    ]
