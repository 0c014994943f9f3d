"""Tests for counting tokens per document by scanning flat token files for separators."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from gustline.llm.token_counts import count_tokens, list_token_files
from tests.compare import collect_sorted_rows

SEPARATOR = 0x0101


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10**6)]
)
def test_documents_span_blocks_but_not_files(spark, tmp_path, dtype, block_tokens):
    rng, expected = np.random.default_rng(0), []
    file_specs = {
        "a b%": ([0, 0, 6, 7, 900, 0, 13], 5),
        "empty": ([], 0),
        "open": ([], 20),
        "z": (rng.integers(30, size=50), 0),
    }
    for name, (lengths, tail_length) in file_specs.items():
        token_ids = []
        for length, terminated in [
            *[(n, True) for n in lengths],
            *[(tail_length, False)] * bool(tail_length),
        ]:
            expected.append(
                (len(expected), f"{name}.bin", len(token_ids), length, terminated)
            )
            # When adjacent, these two token IDs contain the separator's bytes at an unaligned offset.
            token_ids += [
                *rng.choice([0x0100, 0x0001], length),
                *[SEPARATOR] * terminated,
            ]
        np.array(token_ids, dtype).tofile(tmp_path / f"{name}.bin")
    files_df = list_token_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df)
        .union(spark.sql("VALUES (NULL, 8L), ('gone', NULL)"))
        .selectExpr("*", "1 AS tokens")
    )
    counts_df = count_tokens(files_df, SEPARATOR, dtype, block_tokens)
    assert (
        collect_sorted_rows(
            counts_df,
            "doc_no",
            "substring_index(path, '/', -1)",
            "start",
            "n_tokens",
            "terminated",
        )
        == expected
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(SparkRuntimeException, match="cut.bin ends within a token"):
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR)


def test_handles_empty_directory(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).collect() == []
    )
