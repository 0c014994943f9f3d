"""Test the conversation prefix trie against a dictionary of all prefixes. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.arrays import lengths_to_offsets
from gustline.llm.double_array import FREE, DoubleArray
from gustline.llm.prefix_trie import PrefixTrie, turn_steps, with_ending_digests
from tests.compare import collect_sorted_rows


def _flatten(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.array([label for s in sequences for label in s], int), lengths_to_offsets(
        [len(s) for s in sequences]
    )


@settings(deadline=None)
@given(
    *[
        st.lists(
            st.lists(st.sampled_from([0, 1, 2, 5, 90]), max_size=5).map(tuple),
            max_size=40,
        )
    ]
    * 2
)
def test_double_array_contains_exactly_the_input_prefixes(sequences, queries):
    trie = DoubleArray.pack(*_flatten(sorted(sequences)))
    prefixes = sorted(
        {sequence[:length] for sequence in [(), *sequences] for length in range(6)}
    )
    slots = trie.walk(*_flatten(prefixes))
    assert [tuple(trie.labels_of(trie.path_to(slot))) for slot in slots] == prefixes
    assert sum(map(len, trie.levels)) == (trie.check != FREE).sum() == len(prefixes) - 1
    assert list(trie.walk(*_flatten(queries)) != FREE) == [
        query in prefixes for query in queries
    ]


def _create_turns_df(spark, rows: list[tuple]):
    conflicting_columns = [
        f"'{name}' AS {name}"
        for name in ("step", "place", "rank", "row_no", "opening", "depth", "path")
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.repartition(3).selectExpr("*", *conflicting_columns)


def _to_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def _expected_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[prefix], prefix[:-1] if prefix else None
        leaf_counts[prefix] += not child_counts[prefix]
        saved_chars[prefix] += (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[prefix]
        saved_chars[parent] += saved_chars[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        node_key = (ids[0], len(prefix), ids_by_prefix[parent][0] if prefix else None)
        rows.append(
            (*node_key, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sorted(rows)


def _make_skewed_conversations() -> dict[int, list[tuple]]:
    """Build skewed conversations: a third are duplicates, a third share a first turn, two hold a third of all turns."""
    rng = random.Random(0)
    turn_pool = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "näh 😀", "")
    ]

    def sample_turns(length: int) -> list[tuple]:
        return [rng.choice(turn_pool[: rng.choice([1, 2, 6])]) for _ in range(length)]

    duplicate_conv = sample_turns(4)
    long_conv = sample_turns(300)
    conversations = [duplicate_conv] * 100 + [
        [("system", "be brief"), *sample_turns(rng.randrange(7))] for _ in range(100)
    ]
    conversations += [
        *(sample_turns(rng.randint(1, 9)) for _ in range(100)),
        long_conv,
        long_conv[:256],
        long_conv[:280] + turn_pool,
    ]
    return dict(zip(rng.sample(range(-50, 2_000), len(conversations)), conversations))


@pytest.mark.parametrize(
    "band_turns, shard_steps", [(1_000, 1 << 16), (256, 40), (4, 25), (1, 1)]
)
def test_nodes_do_not_depend_on_band_or_shard_size(spark, band_turns, shard_steps):
    conversations = _make_skewed_conversations()
    trie = PrefixTrie(
        turn_steps(_create_turns_df(spark, _to_turn_rows(conversations))),
        band_turns,
        shard_steps,
    )
    assert collect_sorted_rows(with_ending_digests(trie)) == _expected_nodes(
        conversations
    )
    ((max_nodes, max_paths),) = collect_sorted_rows(
        trie.shards, "max(size(array_remove(check, -1)))", "max(size(ends))"
    )
    assert max_nodes <= shard_steps + band_turns and max_paths <= shard_steps
    assert collect_sorted_rows(trie.endings(), "explode(ended)") == [
        (conv_id,) for conv_id in sorted(conversations)
    ]


@pytest.mark.parametrize("band_turns, shard_steps", [(1_000, 1 << 16), (4, 25)])
def test_reuse_matches_unbounded_prefix_cache(spark, band_turns, shard_steps):
    conversations, cache, expected = _make_skewed_conversations(), {(): None}, []
    for conv_id, turns in sorted(conversations.items()):
        prefixes = [tuple(turns[:depth]) for depth in range(len(turns) + 1)]
        longest_match = max((prefix for prefix in prefixes if prefix in cache), key=len)
        expected.append((conv_id, len(turns), len(longest_match), cache[longest_match]))
        cache |= dict.fromkeys(prefixes[len(longest_match) + 1 :], conv_id)
    trie = PrefixTrie(
        turn_steps(_create_turns_df(spark, _to_turn_rows(conversations))),
        band_turns,
        shard_steps,
    )
    assert collect_sorted_rows(trie.reuse()) == expected


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (1, 5, "user", "a"),
        (1, 5, "assistant", "z"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 0, "", ""),
        (None, 0, "user", "lost"),
        (3, 0, "us", "er"),
        (4, 0, "user", ""),
    ]
    rows += [
        (-(2**63), 0, "user", long_text),
        (2**63 - 1, -1, "user", long_text),
        (5, 0, "user", f"{long_text[:-1]}!"),
    ]
    expected = {
        1: [("", ""), ("assistant", "z"), ("user", "a"), ("user", "b")],
        2: [("", ""), ("", "")],
        3: [("us", "er")],
        4: [("user", "")],
        5: [("user", f"{long_text[:-1]}!")],
        6: [],
        -(2**63): [("user", long_text)],
        2**63 - 1: [("user", long_text)],
    }
    placeholder_steps_df = spark.sql(
        "SELECT explode(array(1L, 6L)) AS conv_id, 0L AS place, string(NULL) AS step"
    )
    steps_df = turn_steps(_create_turns_df(spark, rows)).unionByName(
        placeholder_steps_df
    )
    assert collect_sorted_rows(
        with_ending_digests(PrefixTrie(steps_df))
    ) == _expected_nodes(expected)


def test_handles_empty_input(spark):
    assert (
        with_ending_digests(
            PrefixTrie(turn_steps(_create_turns_df(spark, [])))
        ).collect()
        == []
    )
