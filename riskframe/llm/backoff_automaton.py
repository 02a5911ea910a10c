"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Every n-gram seen in training is an arc, and every lower-order n-gram is also a state. If a state has no arc for a
token, its failure arc drops the oldest word of the context and applies the backoff weight.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskframe.functions.draws import splitmix64

ROOT = 0

# Heaps' law: the number of distinct words following a context grows roughly as this power of the context's count.
_HEAPS_EXPONENT = 0.75
_LANE_LENGTH = 128


class NgramTrie:
    """Trie of the distinct n-grams in a token stream, indexed by length and then by code. Node 0 is the empty n-gram.

    ``positions`` holds each token's offset in its text; n-grams never cross text boundaries. A node's code is
    ``prefix * n_symbols + last symbol``, its suffix is the node without its first token, and its count is the number
    of occurrences that end on a token selected by ``count_mask``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        count_mask: np.ndarray,
        order: int,
    ):
        vocabulary, symbols = np.unique(tokens, return_inverse=True)
        self.symbols = symbols.astype(np.int32)
        self.n_symbols = len(vocabulary)
        self.codes = np.arange(-1, self.n_symbols)
        self.suffixes = np.zeros(len(self.codes), np.int32)
        self.fingerprints = np.append(np.uint64(0), vocabulary)
        self.counts = np.bincount(
            self.symbols[count_mask] + 1, minlength=len(self.codes)
        ).astype(np.int32)
        self.level_starts = [1, len(self.codes)]
        node_by_end = self.symbols + 1
        for length in range(2, order + 1):
            self._add_level(
                vocabulary,
                node_by_end,
                np.flatnonzero(positions >= length - 1),
                count_mask,
            )

    def _add_level(
        self,
        vocabulary: np.ndarray,
        node_by_end: np.ndarray,
        ends: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Extend the n-grams ending at the indices ``ends`` by one token, and update ``node_by_end`` in place."""
        codes = node_by_end[ends - 1] * np.int64(self.n_symbols) + self.symbols[ends]
        codes, nodes = np.unique(codes, return_inverse=True)
        suffixes = np.empty(len(codes), np.int32)
        suffixes[nodes] = node_by_end[ends]
        node_by_end[ends] = nodes + len(self.codes)
        prefixes, last = np.divmod(codes, self.n_symbols)
        self.fingerprints = np.append(
            self.fingerprints, splitmix64(self.fingerprints[prefixes], vocabulary[last])
        )
        self.counts = np.append(
            self.counts,
            np.bincount(nodes[mask[ends]], minlength=len(codes)).astype(np.int32),
        )
        self.codes, self.suffixes = np.append(self.codes, codes), np.append(
            self.suffixes, suffixes
        )
        self.level_starts.append(len(self.codes))


@dataclass(frozen=True)
class BackoffAutomaton:
    """Automaton with arcs sorted by ``state * n_symbols + symbol`` and one failure arc per state. Weights are log10.

    The root's failure arc consumes the token as an out-of-vocabulary word.
    """

    order: int
    n_symbols: int
    arc_codes: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def of(
        cls,
        trie: NgramTrie,
        counts: np.ndarray,
        n_tokens: int,
        n_types: int,
        prior: float,
    ) -> "BackoffAutomaton":
        """Build the part of the model reachable by the n-grams in ``trie``, from their global training ``counts``.

        Unigrams use add-one smoothing, with one pseudo-count reserved for unknown words. A longer context ``h`` is
        smoothed towards its suffix ``g`` with a Dirichlet prior: ``P(w|h) = (c(hw) + a P(w|g)) / (c(h) + a)``, where
        ``a = prior * c(h) ** 0.75``. The outgoing probabilities of each state sum to one.
        """
        _, *level_ends = trie.level_starts
        n_states = trie.level_starts[-2]
        context_counts = np.maximum(counts[:n_states], 1)
        pseudo_counts = prior * context_counts**_HEAPS_EXPONENT
        totals = context_counts + pseudo_counts
        backoffs = pseudo_counts / totals
        backoffs[ROOT] = 1 / (n_tokens + n_types + 1)
        probabilities = (counts + 1) * backoffs[ROOT]
        for level in (slice(*bounds) for bounds in pairwise(level_ends)):
            states = trie.codes[level] // trie.n_symbols
            lower_order_probs = probabilities[trie.suffixes[level]]
            probabilities[level] = (
                counts[level] / totals[states] + backoffs[states] * lower_order_probs
            )
        # Keep the root's code, -1, as a leading sentinel that never matches, so binary search always gives a valid index.
        arcs = np.flatnonzero(np.append(True, counts[1:] > 0)).astype(np.int32)
        return cls(
            order=len(level_ends),
            n_symbols=trie.n_symbols,
            arc_codes=trie.codes[arcs],
            arc_targets=np.where(arcs < n_states, arcs, trie.suffixes[arcs]),
            arc_weights=np.log10(probabilities[arcs]),
            failure_targets=trie.suffixes[:n_states],
            failure_weights=np.log10(backoffs),
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol in each of ``states`` and return the next states and the summed arc weights."""
        states, weights, active = (
            states.astype(np.int64),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(active):
            codes = states[active] * self.n_symbols + symbols[active]
            # Sort the lookup keys to improve cache locality in the binary search.
            sort_order = codes.argsort()
            active = active[sort_order]
            codes = codes[sort_order]
            arcs = self.arc_codes.searchsorted(codes, "right") - 1
            current_states = states[active]
            found = self.arc_codes[arcs] == codes
            weights[active] += np.where(
                found, self.arc_weights[arcs], self.failure_weights[current_states]
            )
            states[active] = np.where(
                found, self.arc_targets[arcs], self.failure_targets[current_states]
            )
            active = active[~found & (current_states != ROOT)]
        return states, weights

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol in a stream, given the symbols before it.

        The stream is split into chunks (lanes) for vectorisation. A state depends on at most ``order - 1`` tokens, so
        starting each lane from the root that many tokens early reproduces the final state of the previous lane.
        """
        starts = np.arange(0, len(symbols), _LANE_LENGTH)
        states = np.full(len(starts), ROOT)
        weights = np.empty((_LANE_LENGTH, len(starts)))
        for offset in range(1 - self.order, 0):
            states[1:], _ = self.step(states[1:], symbols[starts[1:] + offset])
        for offset in range(_LANE_LENGTH):
            states, weights[offset] = self.step(
                states, symbols.take(starts + offset, mode="clip")
            )
        return weights.T.ravel()[: len(symbols)]
