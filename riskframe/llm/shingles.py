"""Convert texts to bags (multisets) of word shingles and compute their exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.functions.draws import splitmix64
from riskframe.llm.text import Words, run_indices, positions_in_runs
from riskframe.tasks import to_lists

_COLUMNS_PER_PRODUCT = 4096


class Bags(NamedTuple):
    """Shingle multisets, stored as a text index, 64-bit hash and occurrence count per distinct shingle of each text."""

    texts: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of lowercase ``width``-word shingles. A shorter text is one shingle, unless it has no words."""
        words = Words(pc.utf8_lower(texts))
        _, hashes = words.windows(width)
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        for bag in np.split(hashes, np.cumsum(sizes)[:-1]):
            bag.sort()
        text_indices = run_indices(sizes)
        run_starts = np.flatnonzero(
            (np.diff(text_indices, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
        )
        return cls(
            text_indices[run_starts],
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            sizes,
        )

    def occurrences(self) -> pa.Array:
        """Expand each bag into a set with one element per shingle occurrence, preserving intersection sizes."""
        return to_lists(
            splitmix64(
                np.repeat(self.shingles, self.counts), positions_in_runs(self.counts)
            ).view(np.int64),
            self.sizes,
        )


def similarities(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix between the non-empty sets in ``left`` and ``right``.

    Intersection sizes are computed by multiplying incidence matrices over the elements that occur on both sides.
    """
    sizes = [
        pc.list_value_length(side).to_numpy().astype(np.int64) for side in (left, right)
    ]
    elements = [pc.list_flatten(side) for side in (left, right)]
    common = pc.unique(elements[1].filter(pc.is_in(elements[1], elements[0])))
    coords = []
    for side_sizes, side_elements in zip(sizes, elements):
        columns = pc.index_in(side_elements, common).fill_null(-1).to_numpy()
        sort_order = columns.argsort(kind="stable")
        coords.append((run_indices(side_sizes)[sort_order], columns[sort_order]))

    def build_incidence_matrix(side: int, start: int, stop: int) -> np.ndarray:
        (rows, columns), matrix = coords[side], np.zeros(
            (len(sizes[side]), stop - start), np.float32
        )
        block = slice(*columns.searchsorted([start, stop]))
        matrix[rows[block], columns[block] - start] = 1
        return matrix

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        stop = min(start + _COLUMNS_PER_PRODUCT, len(common))
        intersections += (
            build_incidence_matrix(0, start, stop)
            @ build_incidence_matrix(1, start, stop).T
        )
    return intersections / (sizes[0][:, None] + sizes[1] - intersections)
