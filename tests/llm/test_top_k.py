import math
import random

import pytest

from riskframe.llm.top_k import quantize_vectors, top_k
from riskframe.sources.storage import small_table
from tests.llm.corpus import (
    collect_records,
    count_row_occurrences,
    with_colliding_columns,
)


def make_vectors_df(spark, rows):
    return small_table(spark, rows, "id long, terms array<long>, weights array<long>")


def brute_force_top_k(queries, corpus, k):
    for query_id, *query in queries:
        query_weights = dict(zip(*query))
        hits = [
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                vector_id,
            )
            for vector_id, *vector in corpus
            if vector_id != query_id
        ]
        yield from (
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(sorted(hits)[:k], start=1)
        )


@pytest.mark.parametrize(
    ("k", "postings_per_task"), [(5, 1 << 20), (3, 400), (500, 4_000)]
)
def test_top_k_matches_brute_force(spark, k, postings_per_task):
    rng, corpus = random.Random(0), []
    for vector_id in rng.sample(range(-500, 500), 150):
        terms = rng.sample([-1, 2**50, *range(20)], rng.randint(0, 6))
        corpus.append((vector_id, terms, [rng.randint(-2, 2) for _ in terms]))
    corpus += [
        (vector_id, [1, 2], [2, 2]) for vector_id in range(1_000, 1_075)
    ] + corpus[:3]
    queries = corpus[3:225:7]
    hits_df = top_k(
        make_vectors_df(spark, queries * 2),
        make_vectors_df(spark, corpus),
        k,
        postings_per_task=postings_per_task,
    )
    assert sorted(count_row_occurrences(hits_df).elements()) == sorted(
        brute_force_top_k(queries, corpus, k)
    )


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.001],
        [],
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    embeddings_df = with_colliding_columns(
        small_table(spark, enumerate(embeddings), "vec_id long, embedding array<float>")
    )
    assert collect_records(
        quantize_vectors(embeddings_df, "vec_id", "embedding", 256), "id"
    ) == [
        {"id": 0, "terms": [0, 1], "weights": [128, -1]},
        {"id": 1, "terms": [], "weights": []},
    ]


def test_handles_invalid_rows_and_empty_input(spark):
    valid_row = (1, [0], [3_000_000_001])
    df = make_vectors_df(
        spark,
        [
            valid_row,
            (None, [0], [1]),
            (2, None, [1]),
            (3, [0], [None]),
            (4, [0, 1], [1]),
        ],
    )
    assert count_row_occurrences(top_k(df, df, 5, exclude_own_id=False)) == {
        (1, 1, 1, 3_000_000_001**2): 1
    }
    empty_df = make_vectors_df(spark, [])
    assert [
        collect_records(top_k(*input_dfs, 5))
        for input_dfs in ((df, df), (empty_df, df), (df, empty_df))
    ] == [[], [], []]


def test_raises_on_int64_score_overflow(spark):
    df = make_vectors_df(spark, [(1, [0], [2**40]), (2, [0], [2**40])])
    with pytest.raises(Exception, match="exceed 64 bits"):
        top_k(df, df, 1).collect()
