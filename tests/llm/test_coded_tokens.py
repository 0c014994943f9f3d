"""Tests for Simple-8b encoding and token files, using exact round trips and a field-by-field reference decoder."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm import jobs, simple8b
from gustline.llm.coded_tokens import (
    TokenFile,
    read_tokens,
    write_token_file,
    write_tokens,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
)

_NEAR_POWER_OF_TWO = st.builds(
    lambda bits, delta: max(2**bits - delta, 0), st.integers(0, 32), st.integers(1, 3)
)
_RUN_LENGTHS = st.sampled_from([1, 1, 1, 7, 130, 300])
_RUNS = st.lists(
    st.tuples(_NEAR_POWER_OF_TWO | st.integers(0, 50_256), _RUN_LENGTHS), max_size=30
)


def _reference_decode(words: np.ndarray, escapes: np.ndarray) -> list[int]:
    ids, escapes = [], escapes.tolist()
    for word in words.tolist():
        count, width = int(simple8b.COUNTS[word >> 60]), int(
            simple8b.WIDTHS[word >> 60]
        )
        for field in (
            word >> position * width & 2**width - 1 for position in range(count)
        ):
            ids.append(escapes.pop(0) if width and field == 2**width - 1 else field)
    assert not escapes
    return ids


@settings(deadline=None)
@given(_RUNS, st.sampled_from([7, 256, 512]))
def test_blocks_decode_independently(runs, block_size):
    ids = [value for value, length in runs for _ in range(length)]
    encoded = simple8b.encode(np.array(ids, np.uint32), block_size)
    assert simple8b.decode(encoded.words, encoded.escapes).tolist() == ids
    blocks = zip(
        np.split(encoded.words, encoded.word_offsets[1:-1]),
        np.split(encoded.escapes, encoded.escape_offsets[1:-1]),
    )
    for index, block in enumerate(blocks):
        assert (
            _reference_decode(*block)
            == ids[index * block_size : (index + 1) * block_size]
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_a_word(selector):
    value = min(max(2 ** int(simple8b.WIDTHS[selector]) - 2, 0), 2**32 - 1)
    encoded = simple8b.encode(np.full(simple8b.COUNTS[selector], value, np.uint32))
    assert (encoded.words >> 60).tolist() == [selector] and not len(encoded.escapes)


def test_outlier_id_is_escaped_without_increasing_bit_width():
    encoded = simple8b.encode(
        np.array([1, 2, 3, 4, 5, 6, 50_000, 8, 9, 10, 11, 12, 13, 14, 0], np.uint16)
    )
    assert encoded.words.tolist() == [
        0x5_0EDCBA98F654321
    ] and encoded.escapes.tolist() == [50_000]


def test_token_file_supports_range_reads_and_rejects_corrupt_data():
    ids = np.random.default_rng(0).zipf(1.2, 600_000).astype(np.uint16)
    sink = pa.BufferOutputStream()
    write_token_file(
        sink, pa.array([7, None]), np.array([1, len(ids) - 1]), ids, block_ids=100
    )
    data = sink.getvalue().to_pybytes()
    token_file = TokenFile(pa.BufferReader(data))
    assert len(data) < ids.nbytes and token_file.documents()[0].to_pylist() == [7, None]
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (99, 101),
        (200, 300),
        (599_999, 600_000),
    ]:
        assert (token_file.ids(start, stop) == ids[start:stop]).all()
    # Intentionally truncated or corrupted files.
    for corrupt_data in (data[:-1], data[:20], b"x" + data[1:]):
        with pytest.raises(ValueError, match="token file"):
            TokenFile(pa.BufferReader(corrupt_data))


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, subwords, tmp_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(subwords.definition)
    output_dir = f"{tmp_path}/a corpus"
    rows = make_edge_case_rows() + make_documents(
        [f"# {generate_text(rng, rng.randrange(80))}#" for _ in range(200)]
    )
    rows += rows[-1:] * 100
    index_df = write_tokens(
        create_documents_df(spark, rng.sample(rows, len(rows))),
        subwords,
        output_dir,
        2,
        file_ids=3_000,
        block_ids=64,
    )
    (tmp_path / "a corpus" / "tokens" / "failed attempt.s8b").write_bytes(b"SIMPLE8B")
    starts, doc_ids, lengths, ids = zip(
        *collect_sorted_rows(
            read_tokens(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
        )
    )

    expected = [
        (
            r["doc_id"],
            np.array([*tokenizer.encode(r["text"] or "").ids, 2], "<u4").tobytes(),
        )
        for r in rows
    ]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(expected) and list(lengths) == [
        len(id_bytes) // 4 for id_bytes in ids
    ]
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None] and starts == (
        0,
        *accumulate(lengths[:-1]),
    )
    assert index_df.count() > 8 and collect_sorted_rows(
        index_df, "count_if(n_tokens > 3500)"
    ) <= [(2,)]
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, rows), subwords, output_dir, 2)


def test_job_reports_checksums_and_handles_empty_input(spark, tmp_path):
    pq.write_table(
        table(make_documents(["the end", None])[::-1]), tmp_path / "documents.parquet"
    )
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in ([1_169, 886, 2], [2])]
    assert collect_sorted_rows(jobs.write_token_files(spark, tmp_path)) == [
        (0, 0, 3, checksums[0]),
        (1, 3, 1, checksums[1]),
    ]
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert jobs.write_token_files(spark, tmp_path).collect() == []
