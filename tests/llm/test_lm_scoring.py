"""Tests for the attention model, its distributed training on Spark, and the unigram baseline."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from gustline.llm import lm_scoring
from gustline.llm.attention import Architecture, AttentionModel
from gustline.llm.lm_scoring import TrainingSchedule, attention_scores
from gustline.llm.unigrams import unigram_scores
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SMALL_ARCHITECTURE = Architecture(
    context=6, stride=4, width=3, branches=2, embeddings=6
)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    untrained = AttentionModel.untrained(
        SMALL_ARCHITECTURE, rng.integers(0, 50, 9), rng.random(9) < 0.5, rng
    )
    return replace(untrained, weights=rng.normal(0, 0.7, len(untrained.weights)))


def _score_texts(model, *texts):
    windows = model.windows(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    return model.log_probabilities(windows)[windows.real]


def test_windows_predict_each_subword_once_from_causal_context(model):
    text = [3, 1, 4, 1, 5, 2, 6, 5, 3, 5, 7]
    eos_id = 8
    embeddings, w_query, w_value, nodes = SMALL_ARCHITECTURE.tensors(model.weights)
    padded = [eos_id] * 3 + text + [eos_id]
    expected = []
    for position, target in enumerate(padded[3:]):
        x = embeddings[
            model.embedding_of[padded[position - position % 4 : position + 3]]
        ]
        attention = np.exp(x @ (x[-1] @ w_query) - 0.5 * np.arange(len(x))[::-1])
        hidden = np.append(x[-1] + attention / attention.sum() @ x @ w_value, 1)
        group, class_index = divmod(model.class_of[target], SMALL_ARCHITECTURE.branches)
        group_scores = np.exp(hidden @ nodes[0])
        class_scores = np.exp(hidden @ nodes[1 + group])
        probability = (
            group_scores[group]
            / group_scores.sum()
            * class_scores[class_index]
            / class_scores.sum()
        )
        expected.append(math.log(probability) + model.log_share[target])
    np.testing.assert_allclose(
        _score_texts(model, [2, 2], [], text)[4:], expected, rtol=1e-6
    )


def test_next_subword_probabilities_sum_to_one(model):
    assert sum(
        math.exp(_score_texts(model, [1, 2, 3, 4, 5, next_id])[5])
        for next_id in range(9)
    ) == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    windows = model.windows(
        np.array([3, 1, 4, 1, 5, 2, 6, 5, 3, 0, 7]), np.array([0, 9, 9, 11])
    )

    def compute_loss(delta):
        return (
            -replace(model, weights=model.weights + delta)
            .log_probabilities(windows)
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(model.weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        model.loss_gradient(windows), numerical_gradient, atol=1e-6
    )


def test_model_learns_word_order_regardless_of_partitioning(spark, subwords):
    rng = random.Random(0)
    cycle = "one two three four five six seven eight".split() * 20
    texts = [
        cycle[(start := rng.randrange(8)) : start + rng.randint(20, 80)]
        for _ in range(60)
    ]
    texts += [
        cycle[3:100],
        rng.sample(cycle[3:100], 97),
        [word.upper() for word in cycle[3:100]],
    ]
    rows = make_documents([" ".join(text) for text in texts])
    schedule = TrainingSchedule(rounds=2, min_windows=1)

    def score_held_out(rows, num_partitions):
        scores_df = attention_scores(
            create_documents_df(spark, rows, num_partitions),
            subwords,
            "doc_id BETWEEN 0 AND 59",
            schedule=schedule,
        )
        assert collect_sorted_rows(scores_df, "doc_id", "score < 0") == sort_rows(
            (row["doc_id"], True) for row in rows
        )
        return [
            score
            for _, score in collect_sorted_rows(
                scores_df.where("doc_id BETWEEN 60 AND 62"), "doc_id", "score"
            )
        ]

    ordered, shuffled, uppercased = score_held_out(rows, 1)
    assert shuffled < 97 * math.log10(
        1 / 8
    ) < 10 * ordered and uppercased == pytest.approx(ordered)
    assert score_held_out(make_edge_case_rows() + rows[::-1], 5) == pytest.approx(
        [ordered, shuffled, uppercased], rel=1e-3
    )


def test_training_uses_every_subword_and_shard_count_scales_with_corpus(
    spark, subwords, monkeypatch
):
    rng = random.Random(1)
    vector_sum = lm_scoring.vector_sum
    round_stats = []

    def spy_vector_sum(df, *args):
        total = vector_sum(df, *args)
        round_stats.extend([(df.count(), total[-1])] if "lane" in df.columns else [])
        return total

    monkeypatch.setattr(lm_scoring, "vector_sum", spy_vector_sum)
    rows = make_documents([generate_text(rng, 50) for _ in range(200)])
    schedule = TrainingSchedule(rounds=2, lane_subwords=2_000, lane_steps=2)
    scores_df = attention_scores(
        create_documents_df(spark, rows + rows[:1] * 20), subwords, schedule=schedule
    )
    num_shards, num_predictions = np.sum(round_stats, axis=0)
    assert [(num_predictions,)] == collect_sorted_rows(
        scores_df.dropDuplicates(["key"]), "sum(n_subwords)"
    )
    assert num_shards >= num_predictions / 2_000 > 10


def test_empty_training_set_gives_uniform_subword_probabilities(spark, subwords):
    scores_df = attention_scores(
        create_documents_df(spark, make_documents([None, "the end"])), subwords, "false"
    )
    uniform_log_prob = pytest.approx(-math.log10(subwords.size + 1))
    assert collect_sorted_rows(scores_df, "n_subwords", "score / n_subwords") == [
        (1, uniform_log_prob),
        (3, uniform_log_prob),
    ]
    assert attention_scores(create_documents_df(spark, []), subwords).collect() == []


@pytest.mark.parametrize(
    "first_trained, max_frequent", [(20, 300), (2**63 - 1, 1)], ids=["many", "one"]
)
def test_unigram_baseline_matches_reference_formula(spark, first_trained, max_frequent):
    rng = random.Random(2)
    rows = make_edge_case_rows() + make_documents(
        [generate_text(rng, 80, rng.choice(["en", "de"])).title() for _ in range(60)]
    )
    tokens = [[*split_words(row["text"], lower=True), None] for row in rows]
    counts = Counter(
        t
        for row, text in zip(rows, tokens)
        if (row["doc_id"] or 0) >= first_trained
        for t in text
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(text),
            "n_known": sum(token in counts for token in text),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[t] + 0.5) / (counts.total() + (len(counts) + 1) / 2))
                for t in text
            ),
        }
        for row, text in zip(rows, tokens)
    ]
    scores_df = unigram_scores(
        create_documents_df(spark, rows),
        f"doc_id >= {first_trained}",
        max_frequent=max_frequent,
    )
    assert_tables_equal(scores_df.drop("key"), expected)


def test_unigram_baseline_handles_empty_training_set_and_empty_input(spark):
    untrained_df = unigram_scores(
        create_documents_df(spark, make_documents(["a b"])), "false"
    )
    assert collect_sorted_rows(untrained_df.drop("key")) == [(0, 3, 0, 0, 0)]
    assert unigram_scores(create_documents_df(spark, [])).collect() == []
