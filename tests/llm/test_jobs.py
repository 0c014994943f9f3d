"""Tests for the corpus jobs on the provided datasets."""

import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gustline.llm import jobs, jobs_sql
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import sort_rows, make_edge_case_rows, table, split_words
from tests.llm.test_quality_rules import compute_expected_counts

REFERENCE_QUERIES = {
    jobs.search_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.remove_substrings: jobs_sql.WORDS_LEFT_AFTER_REPEATS,
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture
def folder(given_tables) -> str:
    return str(given_tables / "sf0.01")


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a job, asserts one row per document, and joins in the documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    docs["checksum"] = [zlib.crc32(str(doc_id).encode()) for doc_id in docs.doc_id]

    def run_and_join(job) -> pd.DataFrame:
        result = job(spark, folder).toPandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs.drop(columns="source"), on="doc_id").merge(
            labels, "left", on="doc_id"
        )

    return run_and_join


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, folder, job):
    assert_tables_equal(job(spark, folder), run_sql(folder, REFERENCE_QUERIES[job]))


def test_each_source_is_within_one_document_of_target_size(run):
    sources = (
        run(jobs.mix_sources)
        .groupby("source")
        .agg({"target": "max", "taken": "sum", "size": "max"})
    )
    assert list(sources.target / sources.target.min()) == pytest.approx(
        ([1, 2, 3] * 7)[:20]
    )
    assert ((sources.taken - sources.target).abs() < sources["size"]).all()


def test_language_accuracy_on_held_out_documents(run):
    rows = run(jobs.predict_languages)
    assert (rows.held_out == (rows.checksum % 3 == 1)).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_quality_rules_keep_good_documents(run):
    rows = run(jobs.apply_quality_rules)
    assert list(rows.iloc[:, 1:6].itertuples(index=False, name=None)) == [
        compute_expected_counts(text) for text in rows.text
    ]
    assert (
        rows.base_failed
        == (rows.n_words < 20) | (10 * rows.n_repeat_words > 3 * rows.n_words)
    ).all()
    assert (
        not rows.kept[rows.base_failed].any()
        and rows.kept[rows.quality == 1].mean() > 0.9
    )


def test_low_quality_documents_have_lower_likelihood(run):
    rows = run(jobs.score_likelihood)
    assert (rows.held_out == (rows.checksum % 5 == 1)).all()
    assert list(rows.n_tokens) == [len(split_words(text)) + 1 for text in rows.text]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    low_quality_score, high_quality_score = (
        (rows.score / rows.n_tokens).groupby(rows.quality).mean()
    )
    assert low_quality_score < high_quality_score < 0
    assert rows.score[rows.held_out].sum() / rows.n_tokens[rows.held_out].sum() > -4.85


def test_quality_classifier_accuracy_on_held_out_documents(run):
    rows = run(jobs.classify_quality)
    assert (rows.held_out == (rows.checksum % 5 == 0)).all() and (
        rows.predicted == (rows.score >= 0.3)
    ).all()
    assert (rows.predicted == rows.quality)[
        rows.held_out & rows.quality.notna()
    ].mean() > 0.97


def test_packed_chunk_checksums_match_token_ids(spark, subwords, tmp_path):
    pq.write_table(table(make_edge_case_rows()), tmp_path / "documents.parquet")
    tokenizer = Tokenizer.from_str(subwords.definition)
    expected = []
    for row in make_edge_case_rows():
        ids = np.array([*tokenizer.encode(row["text"] or "").ids, 0], "<u4")
        chunks = np.split(ids, range(len(ids) - 2_048, 0, -2_048)[::-1])
        expected += [
            (row["doc_id"], index, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    assert collect_sorted_rows(
        jobs.pack_documents(spark, tmp_path), "doc_id", "piece", "length", "ids_crc32"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "job",
    [jobs.apply_quality_rules, jobs.score_likelihood],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_jobs_with_joins_return_one_row_per_input_row(spark, tmp_path, job, rows):
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    assert sort_rows(
        (row.doc_id,) for row in job(spark, tmp_path).collect()
    ) == sort_rows((r["doc_id"],) for r in rows)
