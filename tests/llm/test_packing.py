"""Tests for document chunking and sequence packing."""

import random
from itertools import chain, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm.mix_packing import pack_mix
from gustline.llm.mixing import SourceMixture, cyclic_weights
from gustline.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    refine_packing,
    pack_chunks,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
)


def test_refinement_uses_fewer_bins_than_best_fit():
    initial_bins = pack_best_fit([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, refine_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@given(st.lists(st.integers(1, 40), max_size=60))
def test_refinement_preserves_chunks_and_never_lowers_sum_of_squared_loads(lengths):
    initial_bins = pack_best_fit(lengths, 40)
    bins = refine_packing(initial_bins, 40)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(chunks) <= 40 for chunks in bins
    )
    assert len(bins) <= len(initial_bins) and sum(sum(b) ** 2 for b in bins) >= sum(
        sum(b) ** 2 for b in initial_bins
    )


def test_refinement_removes_most_excess_bins_on_hard_triplets():
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 260)) for _ in range(300)]
    initial_bins = pack_best_fit(
        sorted((n for a, b in pairs for n in (a, b, 1_000 - a - b)), reverse=True),
        1_000,
    )
    assert (
        len(refine_packing(initial_bins, 1_000)) - 300 < (len(initial_bins) - 300) / 2
    )


def test_packing_is_near_brute_force_optimum_on_small_inputs():
    rng, excess_bins = random.Random(0), []
    for _ in range(200):
        lengths = sorted((rng.randint(2, 9) for _ in range(7)), reverse=True)
        min_bins = 7
        for order in set(permutations(lengths)):
            num_bins, load = 1, 0
            for length in order:
                num_bins, load = (
                    (num_bins, load + length)
                    if load + length <= 14
                    else (num_bins + 1, length)
                )
            min_bins = min(min_bins, num_bins)
        excess_bins.append(
            len(refine_packing(pack_best_fit(lengths, 14), 14)) - min_bins
        )
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 2


def test_pack_mix_preserves_order_and_separates_repeated_documents(spark, subwords):
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark,
        [
            make_document(
                n, generate_text(rng, rng.randint(5, 30)), source="aaab"[n % 4]
            )
            for n in range(800)
        ],
    )
    mixed_df = (
        SourceMixture(docs_df, cyclic_weights(docs_df, (1, 2)))
        .documents()
        .select("doc_id", "text", "source", "epoch", "position")
    )
    mixed_df = spark.createDataFrame(mixed_df.toArrow())
    packed = pack_mix(
        mixed_df.drop("epoch", "position"), subwords, capacity=256, group_size=80
    ).toPandas()
    rows = packed.merge(
        mixed_df.withColumnRenamed("epoch", "copy").toPandas(), validate="1:1"
    ).sort_values("sequence_id")
    assert len(rows) == len(packed) == mixed_df.count() and rows["copy"].max() == 2
    assert not rows.duplicated(["sequence_id", "doc_id", "piece"]).any()
    assert np.corrcoef(rows.sequence_id, rows.position)[0, 1] > 0.98
    for prefix in (rows[: len(rows) // 10], rows[: len(rows) // 2]):
        assert prefix.length[
            prefix.source == "b"
        ].sum() / prefix.length.sum() == pytest.approx(2 / 3, abs=0.1)


def test_sequences_contain_every_token_of_every_row(spark, subwords):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(subwords.definition)
    capacity = 64
    rows = make_edge_case_rows() + make_documents(
        [
            " a" * 63,
            " a" * 64,
            *[generate_text(rng, rng.randint(1, 30)) for _ in range(300)],
        ]
    )
    expected = []
    for row in rows:
        ids = np.array([*tokenizer.encode(row["text"] or "").ids, 0], "<u4")
        for chunk_index, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start := max(stop - capacity, 0),
                    ids[start:stop].tobytes(),
                )
            )
    packed_df = pack_chunks(
        chunk_documents(create_documents_df(spark, rows), subwords, capacity),
        capacity,
        group_size=500,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == sort_rows(expected)

    sequences = assemble_sequences(packed_df).collect()
    unpacked = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= capacity and sequence.offsets[0] == 0
        unpacked += zip(
            sequence.doc_ids,
            [chunk.tobytes() for chunk in np.split(ids, sequence.offsets[1:])],
        )
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, ids) for doc_id, _, _, ids in expected
    )
    assert len(sequences) < 1.01 * sum(len(ids) // 4 for *_, ids in expected) / capacity


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_chunks(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, bigint({length}) AS length"),
            capacity=10,
        )


def test_handles_empty_input(spark, subwords):
    assert (
        pack_chunks(chunk_documents(create_documents_df(spark, []), subwords)).collect()
        == []
    )
