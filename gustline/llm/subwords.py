"""Subword tokenization with a byte-level BPE vocabulary in the ``tokenizers`` library format.

A byte-level BPE tokenizer never merges the end of a word with the whitespace, comma or period that follows it. Texts
are therefore split at those positions, and only uncached chunks are passed to the library. The resulting ids are the
same as when tokenizing the whole text.
"""

from __future__ import annotations

import os
from copy import copy
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from gustline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
)
from gustline.llm.memo import StringCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

#: Maximum number of short chunks whose token ids are cached per Python worker (about 60 MB).
CHUNK_CACHE_SIZE = 1 << 20
_CHUNKS_PER_TEXT = 256


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and newlines after definite non-whitespace, and of commas and periods after a-z.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    offsets = np.flatnonzero(
        (data == 0x20) | (data == 0x0A) | (data == ord(",")) | (data == ord("."))
    )
    current, prev1, prev2, prev3 = (
        data.take(offsets - lag, mode="clip") for lag in range(4)
    )
    follows_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    return offsets[
        np.where(
            current > 0x20, (prev1 >= ord("a")) & (prev1 <= ord("z")), follows_word
        )
    ]


class _TokenizerState(NamedTuple):
    tokenizer: Tokenizer
    memo: StringCache


class SubwordTokenizer:
    """Tokenizer loaded from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The definition is serialized with the tasks, so executors do not need the file. If ``match_special`` is false,
    special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path | None = None, *, match_special: bool = True):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self.match_special = match_special
        tokenizer = Tokenizer.from_str(self.definition)
        pre_tok = tokenizer.pre_tokenizer
        supported = (
            isinstance(pre_tok, pre_tokenizers.ByteLevel)
            and pre_tok.use_regex
            and not pre_tok.add_prefix_space
        )
        if (
            not supported
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        ):
            raise ValueError(
                "expected a byte-level tokenizer that neither normalizes, truncates nor pads"
            )
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ]
        # The vocabulary encodes each byte as one character, and a space as U+0120.
        self.byte_lengths = np.array(
            [len(t.encode() if t in self.special_ids else t) for t in tokens], np.int16
        )
        self.opens_word = np.array([token.startswith("Ġ") for token in tokens])
        self.dtype = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        self._worker_tools: Broadcast | None = None

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_tools"}

    @property
    def size(self) -> int:
        return len(self.byte_lengths)

    def per_worker(self, spark: SparkSession) -> SubwordTokenizer:
        """Return a copy that shares its tokenizer and cache across a stage's tasks on the same Python worker.

        Workers retain broadcast values between tasks, so each stores its state in its own copy of a broadcast list.
        """
        shared = copy(self)
        shared._worker_tools = spark.sparkContext.broadcast([])
        return shared

    @cached_property
    def _tools(self) -> _TokenizerState:
        state_holder = self._worker_tools.value if self._worker_tools else []
        if not state_holder:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = not self.match_special
            state_holder.append(
                _TokenizerState(tokenizer, StringCache(CHUNK_CACHE_SIZE))
            )
        return state_holder[0]

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's packed token ids. Adjacent chunks are encoded together where no token can span them."""
        data, offsets = flatten_binary_array(chunks)
        is_text_boundary = ~np.isin(offsets, _find_safe_split_points(data))
        is_text_boundary[::_CHUNKS_PER_TEXT] = True
        texts = (
            to_binary_array(data, offsets[is_text_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._tools.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.byte_lengths[ids]), offsets)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets. A null text yields no ids."""
        data, text_offsets = flatten_binary_array(texts.fill_null(""))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = is_split[_find_safe_split_points(data)] = True
        splits = np.flatnonzero(is_split)
        ids, offsets = flatten_binary_array(
            self._tools.memo.answers(to_binary_array(data, splits), self._tokenize),
            self.dtype,
        )
        return ids, offsets[np.searchsorted(splits, text_offsets)]
