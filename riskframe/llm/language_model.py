"""Document scoring with a distributed n-gram model of the corpus that need not fit on one machine.

Documents are hash-partitioned into blocks of bounded size, and n-grams by fingerprint into the same number of shards.

1. Each block sends each of its distinct n-grams, with its count in the block's training text, to the n-gram's shard.
2. Each shard sums the counts and returns the totals to every sender, in request order.
3. Each block uses the totals to build the automaton states and arcs reachable from its texts, then scores the texts.

An all-to-all exchange between blocks and shards would make the message count quadratic in the corpus size. Messages are
routed through a butterfly network instead (Zhao and Canny, 2014): each node merges requests from a bounded number of
senders and forwards them to a bounded number of receivers, and responses follow the reverse path. This also limits
skew, as a frequent word or passage reaches a node only once per sender. With the defaults, one hop handles 64 GB of
text and two handle 512 TB.

The model is unpruned: it contains every n-gram of every training text. Fingerprints have 63 bits for words and 56 for
longer n-grams, so even with 10^13 n-grams only one lookup in 7,000 hits a hash collision.
"""

import math
from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.functions.draws import splitmix64
from riskframe.llm.backoff_automaton import BackoffAutomaton, NgramTrie
from riskframe.llm.text import Words, positions_in_runs, run_sums, iter_text_slices
from riskframe.session import task_slots
from riskframe.tasks import map_cogroups, map_groups

BLOCK_BYTES = 8 << 20

# The small messages at this fan-out take 20% more bytes than large ones; an extra hop would nearly double the total.
FAN_OUT = 8192

_NODES_PER_TASK = 32
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 32
_START, _END = splitmix64(np.arange(2), 0)

# Single-token keys are odd; all other keys use only these high bytes.
_HIGH_BYTES_MASK = ~np.uint64(0xFF)

_REQUEST_SCHEMA = "receiver int, sender int, key_gaps binary, counts binary"
_RESPONSE_SCHEMA = "receiver int, sender int, counts binary"
_SCORE_SCHEMA = (
    "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "perplexity double"
)


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so unused high bytes do not inflate the shuffle."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1)
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _unpack(payloads: pa.ChunkedArray) -> list[np.ndarray]:
    planes = (
        np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8).reshape(8, -1)
        for payload in payloads
    )
    return [np.ascontiguousarray(plane.T).view("<u8").ravel() for plane in planes]


class _Block:
    """A block's texts as one token stream, with its n-grams. Their sort order by ``keys`` is independent of row order."""

    def __init__(self, docs: pa.Table, order: int):
        tokenized = (
            Words(pc.ascii_lower(texts))
            for chunk in docs["text"].chunks
            for texts in iter_text_slices(chunk)
        )
        word_hashes, n_words = map(
            np.concatenate, zip(*((words.hashes, words.counts) for words in tokenized))
        )
        self.lengths = n_words + 2
        self.starts = np.cumsum(self.lengths) - self.lengths
        text_boundaries = np.repeat(np.append(0, np.cumsum(n_words)), 2)[1:-1]
        tokens = np.insert(
            word_hashes, text_boundaries, np.tile([_START, _END], len(docs))
        )
        is_training = np.repeat(~docs["held_out"].to_numpy(), self.lengths)
        self.trie = NgramTrie(
            tokens,
            np.minimum(positions_in_runs(self.lengths), order).astype(np.int8),
            is_training,
            order,
        )
        self.keys, unigrams = self.trie.fingerprints, slice(*self.trie.level_starts[:2])
        self.keys[unigrams] = np.where(
            self.keys[unigrams] == _START,
            _START & _HIGH_BYTES_MASK,
            self.keys[unigrams] | 1,
        )
        self.keys[unigrams.stop :] &= _HIGH_BYTES_MASK

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding start tokens."""
        values[self.starts] = 0
        return run_sums(values, self.lengths, np.result_type(values, np.int64))


class _Hop(NamedTuple):
    """One routing stage towards the shards. Resolves the base-``radix`` node id digit with place value ``stride``.

    The most significant digit is resolved first, so a node's sorted keys always map to ascending receivers.
    """

    n_nodes: int
    radix: int
    stride: int

    def requests(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Encode the sorted ``keys`` of ``sender`` and their ``counts`` as one request per receiver."""
        shards = ((keys >> 32) * self.n_nodes >> 32).astype(np.int32)
        receivers = (
            sender
            + (shards // self.stride % self.radix - sender // self.stride % self.radix)
            * self.stride
        )
        starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        runs = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        return pa.table(
            {
                "receiver": receivers[starts],
                "sender": np.full(len(runs), sender, np.int32),
                "key_gaps": [
                    _pack(
                        keys[run]
                        - np.append(np.uint64(0), keys[run][:-1] & _HIGH_BYTES_MASK)
                    )
                    for run in runs
                ],
                "counts": [_pack(counts[run]) for run in runs],
            }
        )

    def dealt(self, df: DataFrame, node_col: str) -> GroupedData:
        """Repartition and group ``df`` by ``node_col``. With many nodes, each task processes several sequentially."""
        n_partitions = max(
            self.radix, task_slots(df.sparkSession), self.n_nodes // _NODES_PER_TASK
        )
        return df.repartitionById(n_partitions, node_col).groupBy(node_col)


def _plan_hops(n_blocks: int, fan_out: int) -> list[_Hop]:
    """Return the fewest hops that connect at least ``n_blocks`` nodes with at most ``fan_out`` receivers per node."""
    n_hops = next(n for n in count(1) if fan_out**n >= n_blocks)
    radix = next(n for n in count(1) if n**n_hops >= n_blocks)
    return [
        _Hop(radix**n_hops, radix, radix**digit) for digit in reversed(range(n_hops))
    ]


def _build_requests(docs: pa.Table, order: int, hop: _Hop) -> pa.Table:
    block = _Block(docs, order)
    sort_indices = block.keys.argsort()
    return hop.requests(
        docs["block"][0].as_py(),
        block.keys[sort_indices],
        block.trie.counts[sort_indices],
    )


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    keys = [
        (deltas & _HIGH_BYTES_MASK).cumsum() | deltas & ~_HIGH_BYTES_MASK
        for deltas in _unpack(requests["key_gaps"])
    ]
    return (
        np.concatenate(keys),
        np.concatenate(_unpack(requests["counts"])),
        [len(chunk) for chunk in keys],
    )


def _forward_requests(requests: pa.Table, hop: _Hop) -> pa.Table:
    keys, counts, _ = _decode_requests(requests)
    keys, ngram_ids = np.unique(keys, return_inverse=True)
    return hop.requests(
        requests["receiver"][0].as_py(), keys, np.bincount(ngram_ids, counts)
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode the counts returned to one sender, in ascending key order."""
    return np.concatenate(_unpack(responses.sort_by("receiver")["counts"]))


def _build_responses(requests: pa.Table, onward: pa.Table | None = None) -> pa.Table:
    """Build responses from a shard's own totals or, on an intermediate node, the next hop's ``onward`` responses."""
    keys, counts, request_sizes = _decode_requests(requests)
    ngram_ids = np.unique(keys, return_inverse=True)[1]
    totals = (
        np.bincount(ngram_ids, counts) if onward is None else _decode_responses(onward)
    )
    payloads = map(_pack, np.split(totals[ngram_ids], np.cumsum(request_sizes)[:-1]))
    return requests.select(["receiver", "sender"]).append_column(
        "counts", pa.array(payloads, pa.binary())
    )


def _vocabulary_size(requests: pa.Table) -> pa.Table:
    keys, counts, _ = _decode_requests(requests)
    is_token = (keys & 1 == 1) & (counts > 0)
    return pa.table(
        {
            "n_tokens": [int(counts[is_token].sum())],
            "n_types": [len(pc.unique(keys[is_token]))],
        }
    )


def _exchange_counts(
    requests: DataFrame, hops: Sequence[_Hop]
) -> tuple[DataFrame, GroupedData]:
    """Route ``requests`` through ``hops``. Return the first hop's responses and the last hop's requests by shard."""
    hop, *next_hops = hops
    by_receiver = hop.dealt(requests, "receiver")
    if not next_hops:
        return map_groups(by_receiver, _build_responses, _RESPONSE_SCHEMA), by_receiver
    responses_df, shards = _exchange_counts(
        map_groups(
            by_receiver,
            lambda group: _forward_requests(group, next_hops[0]),
            _REQUEST_SCHEMA,
        ),
        next_hops,
    )
    return (
        map_cogroups(
            by_receiver,
            hop.dealt(responses_df, "sender"),
            _build_responses,
            _RESPONSE_SCHEMA,
        ),
        shards,
    )


def _score(docs: pa.Table, responses: pa.Table, order: int, prior: float) -> pa.Table:
    block = _Block(docs, order)
    vocab_stats = responses["vocabulary"][0].as_py()
    counts = np.empty(len(block.keys), np.int64)
    counts[block.keys.argsort()] = _decode_responses(responses)
    automaton = BackoffAutomaton.of(block.trie, counts, prior=prior, **vocab_stats)
    scores = block.per_text(automaton.traverse(block.trie.symbols))
    n_tokens = block.lengths - 1
    word_counts = counts[block.trie.symbols + 1]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": n_tokens,
            "n_known": block.per_text(word_counts > 0),
            "train_tokens": np.full(len(docs), vocab_stats["n_tokens"]),
            "base_score": block.per_text(
                np.log10((word_counts + 1) / (sum(vocab_stats.values()) + 1))
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / n_tokens),
        }
    )


def score_with_ngrams(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 8.0,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows that are not ``held_out``, then score every row.

    Texts are tokenized into ASCII-lowercased words plus one end token. The result has one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under an add-one smoothed unigram model), ``score`` (under the n-gram model) and ``perplexity``.
    A higher ``prior`` gives long contexts less weight; see :meth:`BackoffAutomaton.of`.

    A null text is treated as empty and has only the end token. A null ``held_out`` is treated as true. Ids are passed
    through and may be null, and duplicate rows are counted and scored once per occurrence. Without training rows all
    scores are 0, and empty input gives an empty result. A task holds about ``block_bytes`` of text, or a single text
    if that is larger, and a node sends to at most ``fan_out`` others; neither setting affects the scores.
    """
    if order < 1 or prior <= 0 or fan_out < 2:
        raise ValueError(
            "order must be at least 1, prior positive and fan_out at least 2"
        )
    input_df = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    n_bytes = (
        input_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    hops = _plan_hops(
        max(task_slots(docs.sparkSession), math.ceil(n_bytes / block_bytes)), fan_out
    )
    first_hop = hops[0]

    # Salt with the partition id to spread duplicate rows; unlike a random salt, it is stable across task retries.
    block_id = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(first_hop.n_nodes)
    ).cast("int")
    blocks = first_hop.dealt(input_df.withColumn("block", block_id), "block")
    responses_df, shards = _exchange_counts(
        map_groups(
            blocks,
            lambda block: _build_requests(block, order, first_hop),
            _REQUEST_SCHEMA,
        ),
        hops,
    )
    vocab_stats_df = map_groups(
        shards, _vocabulary_size, "n_tokens long, n_types long"
    ).agg(
        F.struct(F.sum("n_tokens").alias("n_tokens"), F.sum("n_types").alias("n_types"))
    )
    return map_cogroups(
        blocks,
        first_hop.dealt(
            responses_df.withColumn("vocabulary", vocab_stats_df.scalar()), "sender"
        ),
        lambda block, responses: _score(block, responses, order, prior),
        f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, {_SCORE_SCHEMA}",
    )
