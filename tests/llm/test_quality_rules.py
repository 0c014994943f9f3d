"""Tests for text statistics and for removing boilerplate lines shared across a host's documents."""

import random
import re
from collections import Counter, defaultdict

from gustline.llm.line_frequency import LineThresholds, remove_frequent_lines
from gustline.llm.text_statistics import text_statistics
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "é# ", "\n", "\r\n"]
    rows = make_edge_case_rows() + make_documents(
        ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(200)]
    )
    expected = [(row["doc_id"], *compute_expected_counts(row["text"])) for row in rows]
    assert collect_sorted_rows(
        text_statistics(create_documents_df(spark, rows), "doc_id")
    ) == sort_rows(expected)


def test_removes_frequent_lines_and_rejects_documents_with_too_little_text_left(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 25) for _ in range(6)]
    boilerplate = generate_text(rng, 30)
    rare_line = generate_text(rng, 5)
    rows = [
        make_document(0, f"Page 1 of 20\n{bodies[0]}\n\n{rare_line}"),
        make_document(1, f"{bodies[1]}\n  PAGE 7  of 31\r\n{rare_line}\n{rare_line}"),
        make_document(2, f"page 3 of 20\n{boilerplate}\ntoo little is left"),
        make_document(3, f"{boilerplate}\n{bodies[2]}"),
        make_document(4, f"{bodies[3]}\n{boilerplate}\n{bodies[4]}"),
        make_document(5, f"Page 1 of 20\n{boilerplate}", source="other host"),
        *make_documents([bodies[5]] * 4, 6),
    ]
    cleaned_df = remove_frequent_lines(
        create_documents_df(spark, rows),
        LineThresholds(max_documents=2, copies_count_once=True),
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_lines", "removed_words", "kept"
    ) == [
        (0, f"{bodies[0]}\n\n{rare_line}", [0], 4, True),
        (1, f"{bodies[1]}\n{rare_line}\n{rare_line}", [1], 4, True),
        (2, "too little is left", [0, 1], 34, False),
        (3, bodies[2], [0], 30, False),
        (4, f"{bodies[3]}\n{bodies[4]}", [1], 30, True),
        *[(row["doc_id"], row["text"], [], 0, True) for row in rows[5:]],
    ]
    lenient_df = remove_frequent_lines(
        create_documents_df(spark, rows), LineThresholds(max_documents=2, max_share=0.5)
    )
    assert collect_sorted_rows(lenient_df, "sum(removed_words)") == [(0,)]


def test_filter_results_match_reference_document_frequency_per_host(spark):
    rng = random.Random(2)
    thresholds = LineThresholds(max_documents=4, max_share=0.06, min_words=8)
    line_pool = [generate_text(rng, rng.randrange(9)) for _ in range(120)]
    suffixes = ["", " ", " 1", " 7"]
    texts = [
        "\n".join(line + rng.choice(suffixes) for line in rng.choices(line_pool, k=9))
        for _ in range(150)
    ]
    rows = [
        make_document(doc_id, text, source=rng.choice(["a", "a", "a", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += (
        make_documents([generate_text(rng, 30)] * 20, 200)
        + [make_document(300, generate_text(rng, 30))] * 20
    )

    def normalize_line(line: str) -> tuple[str, ...]:
        return tuple(split_words(re.sub("[0-9]", "0", line.lower())))

    doc_ids_by_host_line = defaultdict(set)
    for row in rows:
        for line in [None, *map(normalize_line, row["text"].split("\n"))]:
            doc_ids_by_host_line[row["source"], line].add(row["doc_id"])
    expected = []
    for row in rows:
        max_docs, lines = max(
            4, 0.06 * len(doc_ids_by_host_line[row["source"], None])
        ), [*map(normalize_line, row["text"].split("\n"))]
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if line and len(doc_ids_by_host_line[row["source"], line]) > max_docs
        ]
        total_words = sum(map(len, lines))
        remaining_words = sum(
            len(line) for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append(
            (
                row["doc_id"],
                removed_indices,
                not removed_indices or remaining_words >= max(8, total_words / 2),
            )
        )
    assert (
        collect_sorted_rows(
            remove_frequent_lines(create_documents_df(spark, rows), thresholds),
            "doc_id",
            "removed_lines",
            "kept",
        )
        == expected
    )
    assert [is_kept for *_, is_kept in expected[150:]] == [False] * 20 + [True] * 20


def test_preserves_edge_case_rows_and_groups_null_sources_as_one_host(spark):
    menu_rows = [
        make_document(None, f"menu\nitem {letter}", source=None) for letter in "abcc"
    ]
    cleaned_df = remove_frequent_lines(
        create_documents_df(spark, make_edge_case_rows() + menu_rows),
        LineThresholds(max_documents=2),
    )
    expected = [
        (row["doc_id"], row["text"], True, "key") for row in make_edge_case_rows()
    ]
    expected += [(None, f"item {letter}", False, "key") for letter in "abcc"]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "kept", "key"
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert remove_frequent_lines(create_documents_df(spark, [])).collect() == []
