import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm.backoff_automaton import ROOT, BackoffAutomaton, NgramTrie
from riskframe.llm.language_model import _plan_hops, _decode_requests, score_with_ngrams
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
    with_colliding_columns,
    split_words,
)

START, END = object(), object()
ROWS = [*((n, prose(n % 25, 150 + n), "en", "web") for n in range(40)), *EDGE_CASE_ROWS]


def reference_scores(rows, is_held_out, order, prior=8.0):
    def tokenize(text):
        return [START, *(word.encode().lower() for word in split_words(text)), END]

    def extract_ngrams(text):
        tokens = tokenize(text)
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(1, len(tokens) + 1)
        ]

    train_texts = [row[1] for row in rows if not is_held_out(row[0])]
    counts = Counter(
        ngram[i:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for i in range(len(ngram))
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    n_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (n_tokens + len(unigram_counts) + 1)
        weight = prior * counts[ngram[:-1]] ** 0.75
        backoff_prob = probability(ngram[1:])
        return (
            (counts[ngram] + weight * backoff_prob) / (counts[ngram[:-1]] + weight)
            if weight
            else backoff_prob
        )

    for doc_id, text, *_ in rows:
        target_ngrams = extract_ngrams(text)[1:]
        yield {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(target_ngrams),
            "n_known": sum(counts[ngram[-1:]] > 0 for ngram in target_ngrams),
            "train_tokens": n_tokens,
            "base_score": sum(
                math.log10(probability(ngram[-1:])) for ngram in target_ngrams
            ),
            "score": sum(math.log10(probability(ngram)) for ngram in target_ngrams),
        }


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [
        (1, 1 << 20, 1024),
        (2, 1 << 20, 1024),
        (3, 40_000, 1024),
        (5, 1 << 20, 1024),
        (3, 40_000, 5),
        (3, 40_000, 3),
    ],
)
def test_scores_match_recursive_reference(spark, order, block_bytes, fan_out):
    docs_df = with_colliding_columns(documents(spark, ROWS))
    scored_df = score_with_ngrams(
        docs_df,
        F.col("doc_id") % 3 == 0,
        order,
        block_bytes=block_bytes,
        fan_out=fan_out,
    )
    expected = reference_scores(
        ROWS, lambda doc_id: doc_id is None or doc_id % 3 == 0, order
    )
    assert_same_rows(
        scored_df.drop("perplexity").toArrow(), pa.Table.from_pylist(list(expected))
    )


def test_keys_route_to_shard_with_bounded_fan_out_for_millions_of_blocks():
    hops, keys = _plan_hops(12_500_000, 1024), np.unique(
        np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    )
    assert len(hops) == 3 and 12_500_000 <= hops[0].n_nodes < 13_000_000
    node = 7_654_321
    for hop in hops:
        requests = hop.requests(node, keys, np.ones(len(keys)))
        assert len(requests) <= 1024 and np.array_equal(
            _decode_requests(requests)[0], keys
        )
        sample_request = requests.slice(len(requests) // 2, 1)
        node, keys = (
            sample_request["receiver"][0].as_py(),
            _decode_requests(sample_request)[0],
        )
    assert {(int(key) >> 32) * hops[0].n_nodes >> 32 for key in keys} == {node}


def test_transition_probabilities_sum_to_one_for_each_state():
    # Each text is the start token (0), word tokens (3 to 7) and the end token (1). The last text contains the
    # unknown word (2) and is excluded from the counts.
    texts = [
        [0, *words, 1] for words in np.random.default_rng(0).integers(3, 8, (30, 6))
    ] + [[0, 2, 1]]
    depths = np.concatenate([np.arange(len(text)) for text in texts])
    trie = NgramTrie(
        np.concatenate(texts).astype(np.uint64),
        depths,
        np.arange(len(depths)) < len(depths) - 3,
        3,
    )
    automaton = BackoffAutomaton.of(
        trie, trie.counts, n_tokens=30 * 7, n_types=6, prior=2.0
    )
    states = [
        ROOT,
        *np.unique(automaton.arc_targets[automaton.arc_codes % trie.n_symbols != 1]),
    ]
    _, log_probs = automaton.step(
        np.repeat(states, 7), np.tile(np.arange(1, 8), len(states))
    )
    np.testing.assert_allclose((10**log_probs).reshape(-1, 7).sum(axis=1), 1)


def test_word_order_affects_ngram_score_but_not_base_score(spark):
    phrase = "the cat sat on the mat"
    texts = [f"{prose(n, 5)} {phrase}" for n in range(20)] + [
        phrase,
        " ".join(sorted(phrase.split())),
    ]
    fluent, scrambled = collect_records(
        score_with_ngrams(documents(spark, texts), F.col("doc_id") >= 20), "doc_id"
    )[20:]
    assert fluent["base_score"] == pytest.approx(scrambled["base_score"])
    assert fluent["score"] > fluent["base_score"] > scrambled["score"]
    assert fluent["perplexity"] == pytest.approx(10 ** (-fluent["score"] / 7))


def test_texts_and_requests_are_shuffled_once(spark, small_dir, capsys):
    scored_df = score_with_ngrams(
        spark.read.parquet(f"{small_dir}/documents.parquet"), F.col("doc_id") % 3 == 0
    )
    scored_df.collect()
    scored_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") >= 3


def test_handles_empty_training_set(spark):
    (row,) = collect_records(score_with_ngrams(documents(spark, ["a b"]), F.lit(True)))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
        row["score"],
    ) == (3, 0, 0, 0, 0)
    assert collect_records(score_with_ngrams(documents(spark, []), F.lit(False))) == []
