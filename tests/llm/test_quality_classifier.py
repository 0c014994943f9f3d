"""Tests for the k-nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    term_weights,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: (text[:40] + " ") * 9,
]


def _make_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(40, 200), rng.choice(list(SYLLABLES)))
        for _ in range(count)
    ]
    labels = [int(rng.random() < 0.6) for _ in texts]
    return [
        text if is_clean else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, is_clean in zip(texts, labels)
    ], labels


def _create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = _make_labelled_texts(0, 400)
    edge_case_labels = [
        (None, 1),
        (-100, 0),
        (-99, None),
        (-98, 7),
        (9_000, 1),
        (9_001, 1),
        (9_001, 1),
        (123_456, 0),
    ]
    docs_df = create_documents_df(spark, make_documents(texts) + make_edge_case_rows())
    return fit_quality_model(
        docs_df,
        _create_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
        sample_size=380,
    )


def test_scores_are_weighted_votes_and_classify_held_out_texts(spark, model):
    texts, labels = _make_labelled_texts(1, 150)
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(create_documents_df(spark, make_documents(texts)), model),
            "doc_id",
            "score",
        )
    ]
    embeddings = term_weights(pa.array(texts)) @ model.projection
    similarities = (
        embeddings
        @ model.examples.T
        / np.linalg.norm(embeddings, axis=1, keepdims=True)
    )
    votes = [
        np.average(model.labels[top_k], weights=row[top_k])
        for row, top_k in zip(similarities, similarities.argsort()[:, -7:])
    ]
    assert len(model.labels) == 380 and scores == pytest.approx(votes, abs=1e-5)
    assert np.mean((np.array(scores) >= 0.3) == labels) > 0.9


def test_edge_case_rows_score_zero_only_when_text_has_no_words(spark, model):
    scored_df = score_quality(
        create_documents_df(spark, make_edge_case_rows()),
        model._replace(labels=np.ones(len(model.labels))),
    )
    expected = [
        (row["doc_id"], row["text"], float(bool(split_words(row["text"]))), "a.b")
        for row in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        scored_df, "doc_id", "text", "score", "`a.b`"
    ) == sort_rows(expected)


def test_vote_includes_all_tied_neighbours(spark):
    docs_df = create_documents_df(spark, make_documents(["the same text"] * 4))
    tied_model = fit_quality_model(
        docs_df, _create_labels_df(spark, enumerate([1, 0, 0, 0])), dimensions=1
    )
    assert (
        collect_sorted_rows(score_quality(docs_df, tied_model, neighbours=1), "score")
        == [(0.25,)] * 4
    )


def test_handles_empty_documents_or_labels(spark, model):
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    docs_df = create_documents_df(spark, make_documents([None, "words"]))
    assert collect_sorted_rows(
        score_quality(
            docs_df, fit_quality_model(docs_df, _create_labels_df(spark, []))
        ),
        "score",
    ) == [(0,), (0.5,)]
