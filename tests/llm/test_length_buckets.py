from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.length_buckets import collate, optimal_boundaries, plan_batches
from riskframe.llm.tokenizer import Tokenizer
from tests.helpers import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
    with_colliding_columns,
)

ROWS = [*((n, prose(n, 3 + n % 90), "en", "web") for n in range(300)), *EDGE_CASE_ROWS]
SIZES = {"max_length": 200, "n_buckets": 4, "token_budget": 1_000}


def total_padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@pytest.fixture(scope="module")
def plan(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        return plan_batches(
            with_colliding_columns(documents(spark, ROWS)), Tokenizer.load(), **SIZES
        )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=12),
    st.integers(1, 5),
)
@settings(deadline=None, database=None, max_examples=300)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = lengths = sorted(histogram)
    boundaries = optimal_boundaries(
        lengths, list(map(histogram.get, lengths)), n_buckets
    )
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_are_full_and_within_token_budget(plan):
    rows = collect_records(plan, "batch_id", "slot")
    batches = defaultdict(list)
    boundaries = optimal_boundaries(
        *zip(*sorted(Counter(row["n_tokens"] for row in rows).items())), 4
    )
    for row in rows:
        assert (
            row["padded_length"]
            == min(b for b in boundaries if b >= row["n_tokens"])
            == boundaries[row["bucket"]]
        )
        assert row["slot"] == len(batches[row["batch_id"]])
        batches[row["batch_id"]].append(row["padded_length"])
    assert list(batches) == list(range(len(batches)))
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 1_000 for lengths in batches.values()
    )
    partial_batch_lengths = [
        lengths[0] for lengths in batches.values() if sum(lengths) + lengths[0] <= 1_000
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_collated_batches_decode_to_original_texts(spark, plan):
    tokenizer = Tokenizer.load()
    tokens_by_doc = defaultdict(list)
    batches = {
        batch["batch_id"]: batch
        for batch in collect_records(collate(plan, documents(spark, ROWS), tokenizer))
    }
    for row in collect_records(plan, "token_start"):
        ids = batches[row["batch_id"]]["input_ids"][row["slot"]]
        assert ids[row["n_tokens"] :] == [tokenizer.size] * (
            row["padded_length"] - row["n_tokens"]
        )
        tokens_by_doc[row["doc_id"], row["digest"], row["copy"]] += ids[
            : row["n_tokens"]
        ]
    decoded = Counter(
        (doc_id, tokenizer.decode(ids)) for (doc_id, *_), ids in tokens_by_doc.items()
    )
    assert decoded == Counter(row[:2] for row in ROWS if row[1])
    assert (
        sum(map(len, tokens_by_doc.values()))
        == tokenizer.count(pa.array(row[1] for row in ROWS)).sum()
    )


def test_plan_is_independent_of_row_order(spark, plan):
    reordered_plan = plan_batches(
        documents(spark, ROWS[::-1]).repartition(3), Tokenizer.load(), **SIZES
    )
    assert collect_records(reordered_plan, "batch_id", "slot") == collect_records(
        plan, "batch_id", "slot"
    )


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    for rows in ([], [None, ""]):
        assert plan_batches(documents(spark, rows), Tokenizer.load()).count() == 0
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(
            documents(spark, []), Tokenizer.load(), max_length=100, token_budget=99
        )
