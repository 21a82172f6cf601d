"""Tests for the corpus queries and pipeline, using the sample corpus and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.faults import fail_first_task_attempt
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.llm.test_bpe import load
from tests.samples import run_concurrently
from tierflow.llm import queries, queries_sql
from tierflow.session import materialize

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.url_verdicts, queries_sql.MATCHING_URL_RULES),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=["archived_pages", "url_verdicts", "language_model_scores"],
)
def test_query_matches_sql(spark, sample_dir, query, sql):
    conn = duckdb.connect()
    for name in TABLES:
        conn.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
    doc_ids = pq.read_table(f"{sample_dir}/documents.parquet")["doc_id"].to_pylist()
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in doc_ids]
    conn.register("folds", pd.DataFrame({"doc_id": doc_ids, "held_out": held_out}))
    expected = conn.sql(f"{sql} ORDER BY 1").df()
    actual = query(spark, sample_dir).select(*expected.columns).orderBy(1).toPandas()
    pd.testing.assert_frame_equal(actual.astype(expected.dtypes), expected, rtol=1e-9)


def test_held_out_toxic_documents_score_above_clean_ones(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    toxic_scores, clean_scores = (
        [row.score for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(a > b for a in toxic_scores for b in clean_scores) > 0.85 * len(
        toxic_scores
    ) * len(clean_scores)
    assert sum(row.predicted == row.toxic for row in rows) > 0.9 * len(rows)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    stage_dfs = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, clean, deduped, mixed = (
        Counter(collect_sorted_rows(df.select("doc_id", "text")))
        for df in stage_dfs[:-1]
    )
    assert set(mixed) < set(deduped) < set(clean) < set(raw)

    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "labels").select("doc_id", "toxic")
        )
    )
    dropped_by_label = Counter(labels.get(doc_id) for doc_id, _ in raw - clean)
    assert dropped_by_label[1] > 0.8 * sum(labels.values()) and dropped_by_label[
        0
    ] < 0.02 * len(labels)
    assert len({text for _, text in deduped}) == deduped.total() and set(
        mixed.values()
    ) == {1, 2}
    input_words, output_words = (
        sum(len(text.split()) for _, text in x.elements()) for x in (deduped, mixed)
    )
    assert output_words == pytest.approx(1.5 * input_words, rel=0.02)

    texts, (_, reference_tokenizer) = dict(mixed.keys()), load(queries.RANK_FILE)
    encoded = stage_dfs[-1].collect()
    assert len(encoded) == mixed.total()
    for row in encoded:
        token_ids = reference_tokenizer.encode_ordinary(texts[row.doc_id])
        assert (row.token_ids, row.n_tokens) == (token_ids, len(token_ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


def test_all_stages_handle_edge_case_rows_and_task_retries(spark, sample_dir):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", None)] * 2 + [
        (20, generate_text(0, 200_000), "a"),
        (21, "ONE", "b"),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    columns, id_counts = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(
            stage(spark, fail_first_task_attempt(docs_df.coalesce(2)), sample_dir)
        )
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    clean, deduped, mixed, encoded = id_counts
    assert clean == Counter(row[0] for row in rows)
    # The three texts without words form one duplicate group; "one" and "ONE" form another.
    assert deduped == Counter([None, 0, 3, 4, 5, 6, 7, 20])
    assert (
        mixed == encoded
        and mixed.keys() == deduped.keys()
        and (mixed[20], mixed[None]) == (1, 2)
    )


def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def assert_empty_result(query) -> None:
        assert query(spark, str(tmp_path)).collect() == []

    run_concurrently(
        assert_empty_result,
        [
            corpus_pipeline.run,
            queries.toxicity_scores,
            queries.archived_pages,
            queries.url_verdicts,
            queries.simhash_components,
            queries.embedding_components,
            queries.language_model_scores,
            queries.shard_assignments,
            queries.source_mix,
            queries.token_digests,
        ],
    )
