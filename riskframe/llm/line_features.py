"""Per-line count and shape features. None of them depends on a language's vocabulary."""

import numpy as np
import pyarrow as pa

from riskframe.functions.draws import splitmix64
from riskframe.llm.text import Words, run_indices, run_sums

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Byte classes. A non-ASCII character counts as one lowercase letter; its UTF-8 continuation bytes are ignored.
_KINDS = _UNCOUNTED, _LOWER, _UPPER, _DIGIT, _SYMBOL, _STOP, _OTHER = range(7)
_KIND_OF_BYTE = np.full(256, _OTHER, np.uint8)
for _kind, _members in {
    _UNCOUNTED: [*b" \t\n\v\f\r", *range(0x80, 0xC0)],
    _LOWER: [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)],
    _UPPER: range(ord("A"), ord("Z") + 1),
    _DIGIT: b"0123456789",
    _SYMBOL: SYMBOLS,
    _STOP: b".!?",
}.items():
    _KIND_OF_BYTE[list(_members)] = _kind


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words that belong to an n-gram of ``REPEAT_WINDOW`` words occurring more than once in the same text."""
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    _, ngram_ids, counts = np.unique(
        splitmix64(hashes, run_indices(words.counts)[window_starts]),
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        window_starts[counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


class Lines:
    """Statistics for the non-blank lines of non-null texts. Text ``t`` has ``counts[t]`` such lines."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        n_words = np.diff(words.starts.searchsorted(line_offsets))
        non_blank = np.flatnonzero(n_words)
        self.n_words = n_words[non_blank]
        self.counts = np.diff(line_offsets[non_blank].searchsorted(words.offsets))
        self.numbers = (
            non_blank
            - np.repeat(line_offsets.searchsorted(words.offsets[:-1]), self.counts)
        ).astype(np.int32)

        byte_kinds = _KIND_OF_BYTE.take(words.data)
        bins = (
            np.repeat(np.arange(len(n_words)) * len(_KINDS), np.diff(line_offsets))
            + byte_kinds
        )
        self._kinds = np.bincount(bins, minlength=len(n_words) * len(_KINDS)).reshape(
            -1, len(_KINDS)
        )[non_blank]
        self.word_chars, self.n_symbols = (
            self._kinds[:, _LOWER:].sum(axis=1),
            self._kinds[:, _SYMBOL],
        )
        self.n_repeat_words = run_sums(_in_repeated_window(words), self.n_words)

        buffers = [None, pa.py_buffer(line_offsets), pa.py_buffer(words.data)]
        raw_lines = pa.Array.from_buffers(pa.large_binary(), len(n_words), buffers)
        dedup_keys = raw_lines.dictionary_encode().indices.to_numpy()[
            non_blank
        ] + run_indices(self.counts) * len(n_words)
        self.is_duplicate = np.ones(len(non_blank), bool)
        self.is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False

        last_word = np.cumsum(self.n_words) - 1
        self._word_starts = byte_kinds[words.starts]
        self._first = self._word_starts[last_word - self.n_words + 1]
        self._last = byte_kinds[words.ends[last_word] - 1]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return run_sums(values, self.counts)

    def features(self) -> np.ndarray:
        """Return one feature vector per line, with values scaled to roughly [0, 1]."""
        ratios = np.column_stack(
            [
                self._kinds[:, _UPPER:] / np.maximum(self.word_chars, 1)[:, None],
                run_sums(self._word_starts == _UPPER, self.n_words) / self.n_words,
                run_sums(self._word_starts > _UPPER, self.n_words) / self.n_words,
                self.n_repeat_words / self.n_words,
            ]
        )
        # Ratios are more informative for long lines, and the first and last characters for short ones.
        log_length = np.log1p(np.minimum(self.n_words, 64))[:, None] / np.log1p(64)
        anomaly_flags = np.column_stack(
            [self._first != _UPPER, self._last != _STOP, self.is_duplicate]
        )
        length_flags = self.n_words[:, None] <= [1, 3, 8, 16, np.inf]
        return np.hstack(
            [
                log_length,
                length_flags,
                anomaly_flags * (1 - log_length),
                ratios,
                np.sqrt(ratios) * log_length,
            ]
        )
