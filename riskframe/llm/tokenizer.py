"""Batched byte-pair encoding (BPE) with a pretrained vocabulary."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from riskframe.llm.text import (
    is_whitespace,
    positions_in_runs,
    run_sums,
    make_text_udf,
    utf8_bytes,
)
from riskframe.tasks import to_lists

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_PIECE_LENGTH = 4096

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches have a higher share of repeated words, so they gain more from deduplication.
_BATCH_BYTES = 12 << 20

# Texts are split wherever whitespace follows a non-whitespace character, so no piece can contain this string.
_SEPARATOR = "| "

# Lookup table of the byte values that can end a UTF-8 whitespace character.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


@cache
def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    special = {_SEPARATOR: max(merges.values()) + 1}
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=merges,
        special_tokens=special,
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token spans: word ends, text boundaries and forced splits of long pieces."""
    is_split = np.zeros(len(data) + 1, bool)
    whitespace_positions = np.flatnonzero(is_whitespace(data))
    is_split[whitespace_positions] = ~_MAY_END_SPACE[data[whitespace_positions - 1]]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    n_forced = (np.diff(splits) - 1) // MAX_PIECE_LENGTH
    if not n_forced.any():
        return splits
    forced_splits = (
        np.repeat(splits[:-1], n_forced)
        + (positions_in_runs(n_forced) + 1) * MAX_PIECE_LENGTH
    )
    for _ in range(3):
        forced_splits -= data[forced_splits] & 0xC0 == 0x80
    return np.union1d(splits, forced_splits)


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer. The vocabulary is serialized with the task, so executors do not need its file.

    Each distinct word in a batch is encoded once, which gives the same tokens as encoding the full text at a fraction
    of the cost. The exception is a run of more than ``MAX_PIECE_LENGTH`` bytes without a word boundary, which is
    encoded in chunks but still decodes to the original text.
    """

    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file, by default ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}."
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def size(self) -> int:
        """Vocabulary size. Ids from this value up are never emitted and are free for padding and special tokens."""
        return _build_encoding(self.ranks).max_token_value

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for null."""
        _, lengths, piece_indices, n_pieces = self._encode_pieces(texts)
        return run_sums(lengths[piece_indices], n_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, or an empty list for null."""
        ids, lengths, piece_indices, n_pieces = self._encode_pieces(texts)
        return to_lists(
            to_lists(ids, lengths).take(piece_indices).flatten(),
            run_sums(lengths[piece_indices], n_pieces),
        )

    def counter(self, spark: SparkSession) -> Callable[..., Column]:
        """Return a UDF that applies :meth:`count`."""
        return make_text_udf(
            spark, lambda texts: pa.array(self.count(texts)), "long", _BATCH_BYTES
        )

    def encoder(self, spark: SparkSession) -> Callable[..., Column]:
        """Return a UDF that applies :meth:`encode`."""
        return make_text_udf(spark, self.encode, "array<int>", _BATCH_BYTES)

    def decode(self, ids: list[int]) -> str:
        return _build_encoding(self.ranks).decode(ids)

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Split the texts into pieces and encode each distinct piece once.

        Returns the flattened token ids of the distinct pieces, their token counts, the dictionary index of every
        piece in input order, and the number of pieces per text.
        """
        data, offsets = utf8_bytes(texts.fill_null(""))
        splits = _find_split_points(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        joined = _SEPARATOR.encode().join(
            [*pieces.dictionary.cast(pa.large_binary()).to_numpy(False), b""]
        )
        ids = _build_encoding(self.ranks).encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        )
        is_sep = ids == self.size
        lengths = np.diff(np.flatnonzero(is_sep), prepend=-1) - 1
        return (
            ids[~is_sep].astype(np.int32),
            lengths,
            pieces.indices.to_numpy(),
            np.diff(splits.searchsorted(offsets)),
        )
