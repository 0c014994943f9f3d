"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import near_duplicates
from gustline.llm.minhash import BANDS, MinHasher, shingle_sets
from gustline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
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


def _shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def _expected_clusters(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    sets = [_shingles(text) for text in texts]
    roots = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and roots[i] != roots[j]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
    return [(i, len(sets[i]), root, i == root) for i, root in enumerate(roots.tolist())]


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(0, len(words), 7), num_edits):
        words[position] = "edit"
    return " ".join(words)


@pytest.mark.parametrize("size", [12, 2_000], ids=["mostly_empty_bins", "full_bins"])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    texts = [
        " ".join(f"{n}-{pair}" for n in range(start, start + size))
        for pair in range(100)
        for start in (0, size // 3)
    ]
    signatures = MinHasher(0.8).signatures(*shingle_sets(pa.array(texts), 1))
    assert signatures.all() and np.mean(
        signatures[::2] == signatures[1::2]
    ) == pytest.approx(0.5, abs=0.02)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [
        " ".join(words[start:stop])
        for start, stop in [(0, 24), (0, 21), (30, 54), (30, 50)]
    ]
    texts += [
        " ".join(words[start : start + 100])
        for start in random.Random(0).sample(range(100, 300, 5), 40)
    ]
    texts += ["Few words", "few\n WORDS ", "few words more", "É", "é", None, "", " "]
    expected = _expected_clusters(texts, 85)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        *[4] * 40,
        44,
        44,
        *range(46, 52),
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_groups(create_documents_df(spark, make_documents(texts)), 85)
        )
        == expected
    )


def test_finds_all_edges_between_leaves_of_large_star_graphs(spark, monkeypatch):
    rng = random.Random(1)
    check_edges = near_duplicates._check_edges
    candidate_dfs = []
    original = generate_text(rng, 110)
    boilerplate = generate_text(rng, 80)
    texts = [_apply_random_edits(rng, original, 4) for _ in range(150)] + [
        f"{boilerplate} {generate_text(rng, 9)}" for _ in range(150)
    ]
    texts += [generate_text(rng, 50)] * 150
    monkeypatch.setattr(
        near_duplicates,
        "_check_edges",
        lambda *args: candidate_dfs.append(args[0]) or check_edges(*args),
    )
    expected = _expected_clusters(texts, 85)
    assert 5 < sum(row[3] for row in expected[:150]) < 140
    assert (
        collect_sorted_rows(
            near_duplicate_groups(
                create_documents_df(spark, make_documents(texts)),
                85,
                block_shingles=4_000,
            )
        )
        == expected
    )
    assert candidate_dfs[0].count() < 300 * BANDS


def test_skips_pairwise_comparison_of_variants_just_below_threshold(spark, monkeypatch):
    rng = random.Random(2)
    original_spread = near_duplicates.spread
    captured_dfs = []
    original = generate_text(rng, 300)
    texts = [
        _apply_random_edits(rng, original, 6).replace("edit", f"edit{index}")
        for index in range(300)
    ]
    texts += [" ".join(text.split()[:280]) for text in texts[:3]]
    monkeypatch.setattr(
        near_duplicates,
        "spread",
        lambda df, *keys: captured_dfs.append(df) or original_spread(df, *keys),
    )
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, make_documents(texts)), 85)
    ) == _expected_clusters(texts, 85)
    assert captured_dfs[0].where("centre").select("node").distinct().count() <= 6


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows += [
        make_document(None, rows[-1]["text"]),
        make_document(5, rows[-3]["text"].upper()),
    ]
    groups_df = near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_sorted_rows(groups_df, "doc_id", "n_shingles") == sort_rows(
        (r["doc_id"], len(_shingles(r["text"]))) for r in rows
    )
    assert collect_sorted_rows(
        groups_df.where("NOT kept"), "doc_id", "component_id"
    ) == [(None, 9_001), (9_000, 5)]
    expected = [
        (row["doc_id"], row["text"], "node") for row in [*rows[:-5], rows[-3], rows[-1]]
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id", "text", "node"
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
