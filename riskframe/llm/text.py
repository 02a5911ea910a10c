"""Vectorised word splitting and hashing over the UTF-8 bytes of Arrow string arrays."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.draws import splitmix64
from riskframe.tasks import make_arrow_udf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Minimum size assumed for a text when slicing, which caps the number of rows per slice.
_MIN_TEXT_BYTES = 512
_LONG_SPAN = 64
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key() -> Column:
    """Return a key that identifies documents even with null or duplicate ids. It is a struct, so joins are null-safe."""
    return F.struct(
        "doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes``, replacing nulls with empty strings.

    Texts are never split, so a text over the limit gets a slice of its own.
    """
    texts = texts.fill_null("")
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to each slice from :func:`iter_text_slices`, returning one value per text."""
    return make_arrow_udf(
        spark,
        lambda texts: pa.concat_arrays(
            list(map(func, iter_text_slices(texts, max_bytes)))
        ),
        schema,
    )


def struct_of(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column with the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths."""
    sums = np.zeros(len(counts), dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(counts) - counts)[non_empty], dtype=dtype
    )
    return sums


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``texts``, and their start offsets followed by the final end offset. Assumes no nulls."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The whitespace-delimited words of an array of non-null texts.

    ``data`` holds the concatenated, newline-terminated texts, and text ``t`` starts at ``offsets[t]``. Word
    ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has ``counts[t]`` words.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        self.data, self.offsets = utf8_bytes(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace(self.data), prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def _eight_bytes_at(self) -> np.ndarray:
        return np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span of ``data`` that depends only on the span's bytes."""
        lengths = ends - starts
        hashes = splitmix64(
            self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
            lengths,
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            remaining = lengths[pending] - offset
            chunk = (
                self._eight_bytes_at[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each sliding window of ``width`` words.

        A shorter text with at least one word produces a single window.
        """
        remaining = np.repeat(self.counts, self.counts) - (
            positions := positions_in_runs(self.counts)
        )
        hashes = self.hashes.copy()
        for step in range(1, width):
            hashes *= 0xD1342543DE82EF95
            hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        window_starts = np.flatnonzero((remaining >= width) | (positions == 0))
        return window_starts, hashes[window_starts]
