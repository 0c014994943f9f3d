"""End-to-end tests for the corpus pipeline stages. The low-quality texts are synthetic."""

import random
import shutil
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a corpus: documents 0-59 are clean, 100-119 low quality, 200-202 near-duplicates, 300-302 share a passage."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    rows = [
        make_document(n, generate_text(rng, 100), source="aaab"[n % 4])
        for n in range(60)
    ]
    rows += make_documents(
        [generate_text(rng, 100).upper().replace(" ", "!! ") for _ in range(20)], 100
    )
    rows += make_documents([original, original, f"{original} and more"], 200)
    rows += make_documents(
        [
            f"{generate_text(rng, 90)}\n{passage}",
            f"{passage} {generate_text(rng, 80)}",
            passage,
        ],
        300,
    )
    pq.write_table(table(rows), path / "documents.parquet")
    labels = {"doc_id": [*range(30), *range(100, 115)], "quality": [1] * 30 + [0] * 15}
    pq.write_table(pa.table(labels), path / "labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(
    spark, folder, subwords, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "gustline.sources.workspace.shared_folder", lambda spark: f"{tmp_path}/shared"
    )
    pieces = corpus_pipeline.run(spark, folder, tmp_path).collect()
    assert list((tmp_path / "shared").iterdir()) == []
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}/*/*")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert {tuple(df.columns) for df in stage_dfs[:-1]} == {corpus_pipeline.COLUMNS}
    filtered, deduplicated, trimmed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[:3]
    )
    assert sorted(filtered) == [*range(60), 200, 201, 202, 300, 301, 302]
    assert deduplicated == {
        doc_id: row for doc_id, row in filtered.items() if doc_id not in (201, 202)
    }
    changed = {
        doc_id: len(split_words(row.text))
        for doc_id, row in trimmed.items()
        if row != deduplicated[doc_id]
    }
    assert changed == {300: 90, 301: 80} and set(deduplicated) - set(trimmed) == {302}
    assert all(row.n_chars == len(row.text) for row in trimmed.values())

    mixed = stage_dfs[3].collect()
    assert all(row == trimmed[row.doc_id] for row in mixed)
    words_a, words_b = (
        sum(len(split_words(row.text)) for row in mixed if row.source == source)
        for source in "ab"
    )
    assert words_b / words_a == pytest.approx(2, rel=0.2)
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        row.doc_id for row in mixed
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(piece.length for piece in pieces) // 2_048 + 2
    )
    for key_column in ("copy", "sequence_id"):
        assert len(
            {(piece.doc_id, piece.piece, piece[key_column]) for piece in pieces}
        ) == len(pieces)
    tokenizer = Tokenizer.from_str(subwords.definition)
    for piece in pieces:
        token_ids = tokenizer.encode(
            trimmed[piece.doc_id].text, add_special_tokens=False
        ).ids
        assert np.frombuffer(piece.ids, "<u4").tolist() == [*token_ids, 0]


def test_rerun_skips_completed_stages_unless_input_changed(
    spark, folder, tmp_path, monkeypatch
):
    input_dir = shutil.copytree(folder, tmp_path / "data")
    output_dir = tmp_path / "out"
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id < 10")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            raise TimeoutError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(TimeoutError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert corpus_pipeline.run(
        spark, input_dir, output_dir
    ).count() == 10 and calls == ["first", "second", "second"]
    pq.write_table(table([]), input_dir / "documents.parquet")
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == 0 and calls[
        3:
    ] == ["first", "second"]


@pytest.mark.parametrize(
    "name, function",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, function):
    result_df = function(
        spark, create_documents_df(spark, make_edge_case_rows()), folder
    )
    id_counts = Counter(doc_id for (doc_id,) in result_df.select("doc_id").collect())
    null_text_count = id_counts[-100]
    null_id_count = id_counts[None]
    duplicate_count = id_counts[9_001]
    assert (null_text_count, null_id_count, duplicate_count) == {
        "quality_classifier": (0, 2, 2),
        "near_dedup": (1, 2, 1),
        "substring_dedup": (1, 2, 0),
        "source_mixing": (0, 6, 6),
        "sequence_packing": (1, 2, 2),
    }[name]
    empty_df = function(spark, create_documents_df(spark, []), folder)
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
