"""Tests for language identification on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from gustline.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    create_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def _make_labelled_documents(seed: int, num_words: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        make_document(n, generate_text(rng, num_words, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(
        create_documents_df(
            spark, _make_labelled_documents(1, 150) + make_edge_case_rows()
        ),
        sample_size=20,
    )


def test_identifies_short_held_out_texts_regardless_of_case(spark, filters):
    rows = _make_labelled_documents(2, 6)
    rows += [row | {"text": row["text"].title()} for row in rows]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), filters),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    noise = np.random.default_rng(0).random(filters.slices.shape) < 0.8
    saturated = LanguageFilters(filters.languages, filters.slices | noise)
    assert saturated.false_positive_rates[0] == pytest.approx(0.64, abs=0.01)
    rng = random.Random(3)
    noisy_text = (
        generate_text(rng, 500) + " " + "".join(rng.choices("bjmqvx ", k=3_000))
    )
    assert collect_sorted_rows(
        identify_languages(
            create_documents_df(spark, make_documents([noisy_text])), saturated
        ),
        "lang_pred",
    ) == [("en",)]


def test_scores_match_exact_counts_of_typical_ngrams(spark):
    def extract_ngrams(text: str) -> list[bytes]:
        data = f" {text}     ".encode()
        return [
            data[start : start + order]
            for order in (3, 5)
            for start in range(len(data) - 5)
        ]

    train_rows = _make_labelled_documents(1, 40)
    test_rows = _make_labelled_documents(2, 8)
    ngram_counts = {
        lang: Counter(
            g
            for r in train_rows
            if r["lang"] == lang
            for g in extract_ngrams(r["text"])
        )
        for lang in SYLLABLES
    }
    totals = {lang: counts.total() for lang, counts in ngram_counts.items()}
    freqs = {
        lang: {ngram: count / totals[lang] for ngram, count in counts.items()}
        for lang, counts in ngram_counts.items()
    }

    def is_typical(lang: str, ngram: bytes) -> bool:
        return ngram in freqs[lang] and all(
            4 * freqs[lang][ngram] >= other.get(ngram, 0) for other in freqs.values()
        )

    hits = [
        {
            lang: sum(is_typical(lang, ngram) for ngram in extract_ngrams(row["text"]))
            for lang in freqs
        }
        for row in test_rows
    ]
    expected = [
        (
            max(doc_hits, key=doc_hits.get),
            max(doc_hits.values()) / (sum(doc_hits.values()) + 1),
        )
        for doc_hits in hits
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, test_rows),
        fit_language_filters(create_documents_df(spark, train_rows)),
    )
    for (_, lang, score), (expected_lang, expected_score) in zip(
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score"),
        expected,
        strict=True,
    ):
        assert (lang, score) == (expected_lang, pytest.approx(expected_score, abs=1e-3))


def test_language_count_is_limited_only_by_max_languages(spark):
    docs_df = create_documents_df(
        spark,
        [
            make_document(n, f"{chr(0x4E00 + n) * 6} {chr(0x4E00 + n) * 3}", f"l{n:03}")
            for n in range(257)
        ],
    )
    assert set(
        collect_sorted_rows(
            identify_languages(docs_df, fit_language_filters(docs_df)),
            "lang = lang_pred",
        )
    ) == {(True,)}
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_filters(docs_df, max_languages=256)


def test_handles_edge_case_rows_and_ties(spark, filters):
    rows = [*make_edge_case_rows(), make_document(7, "漢字")]
    predictions_df = identify_languages(create_documents_df(spark, rows), filters)
    expected = [
        (
            row["doc_id"],
            row["text"],
            not any(map(str.isalpha, row["text"] or "")),
            "doc",
        )
        for row in rows
    ]
    assert collect_sorted_rows(
        predictions_df, "doc_id", "text", "lang_pred = 'und'", "doc"
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        predictions_df.where("doc_id IN (7, -100)"), "lang_pred", "score"
    ) == [("de", 0), ("und", 0)]


def test_handles_empty_input_and_empty_training_set(spark, filters):
    assert identify_languages(create_documents_df(spark, []), filters).collect() == []
    untrained_df = identify_languages(
        create_documents_df(spark, make_documents(["the"])),
        fit_language_filters(create_documents_df(spark, [])),
    )
    assert collect_sorted_rows(untrained_df, "lang_pred", "score") == [("und", 0)]
