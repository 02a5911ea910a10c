from collections import Counter, defaultdict
from functools import partial
from itertools import cycle

import pytest

from riskframe.llm import mixing
from riskframe.llm.mixing import plan_mix
from riskframe.operators.joins import balanced_join
from tests.helpers import setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
    count_row_occurrences,
    with_colliding_columns,
    split_words,
)

# Rows are skewed towards one source. U+FF5E sorts before the emoji by code point, but after it in UTF-16.
SOURCES = ["big"] * 12 + ["Zeta", "alpha", "alpha", "～", "😀", None, None]
ROWS = [
    (n, prose(n, 5 + n % 40), "en", source)
    for n, source in zip(range(400), cycle(SOURCES))
]


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        share = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if share * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {source: share * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def mix(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        return plan_mix(
            documents(spark, ROWS).repartition(5),
            (3, 1, 2),
            budget_share=1.5,
            max_epochs=2,
        )


def test_source_usage_is_within_one_document_of_target(mix):
    by_source = defaultdict(list)
    for row in collect_records(mix.usage()):
        by_source[row["source"]].append(row)
    source_order = [*sorted(set(SOURCES) - {None}), None]
    sizes = {
        source: sum(len(split_words(row[1])) for row in ROWS if row[3] == source)
        for source in source_order
    }
    targets = reference_targets(
        sizes, dict(zip(source_order, cycle((3, 1, 2)))), 1.5 * sum(sizes.values()), 2
    )
    for source, rows in by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert abs(sum(row["taken"] for row in rows) - targets[source]) < max(
            row["size"] for row in rows
        )
        epochs = [row["taken"] / row["size"] for row in rows]
        assert max(epochs) <= min(2, min(epochs) + 1)
    assert (
        0
        <= sum(targets.values())
        - sum(row["taken"] for rows in by_source.values() for row in rows)
        < 45
    )


def test_mix_is_ordered_by_virtual_finish_time(spark, mix):
    targets = {row["source"]: row["target"] for row in collect_records(mix.usage())}
    rows = collect_records(mix.take(documents(spark, ROWS)), "position")
    word_counts = Counter()
    finish_times = []
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
        finish_times.append(word_counts[row["source"]] / targets[row["source"]])
    assert [row["position"] for row in rows] == list(
        range(len(rows))
    ) and finish_times == sorted(finish_times)
    first_ids = [row["doc_id"] for row in rows if row["source"] == "big"][:50]
    assert first_ids != sorted(first_ids)


def test_mix_depends_on_seed_but_not_input_order(spark, mix):
    same_seed_df, other_seed_df = (
        plan_mix(documents(spark, ROWS[::-1]), (3, 1, 2), 1.5, 2, seed).usage()
        for seed in (17, 18)
    )
    assert (
        collect_records(mix.usage(), "doc_id")
        == collect_records(same_seed_df, "doc_id")
        != collect_records(other_seed_df, "doc_id")
    )


def test_named_weights_exclude_unlisted_sources(spark):
    usage_df = plan_mix(
        documents(spark, ROWS), {"big": 3, None: 1}, budget_share=0.2
    ).usage()
    targets = {
        row["source"]: row["target"]
        for row in collect_records(usage_df.where("taken > 0"))
    }
    assert set(targets) == {"big", None} and targets["big"] == pytest.approx(
        3 * targets[None]
    )


def test_edge_case_rows_with_words_are_sampled_twice(spark):
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    mix = plan_mix(docs_df, [1], budget_share=5, max_epochs=2)
    sampled_df = mix.take(docs_df, position=None)
    assert sampled_df.dtypes == docs_df.dtypes and mix.usage().count() == len(
        EDGE_CASE_ROWS
    )
    assert count_row_occurrences(
        sampled_df, "doc_id", "text", "lang", "source"
    ) == Counter(row for row in EDGE_CASE_ROWS * 2 if split_words(row[1]))


def test_counts_every_copy_of_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr(
        mixing, "balanced_join", partial(balanced_join, rows_per_lane=100)
    )
    docs_df = with_colliding_columns(
        documents(
            spark,
            [(1, "two words", "en", "a")] * 5_000 + [(None, "one", "en", None)] * 2_000,
        )
    )
    mix = plan_mix(docs_df, (3, 1), budget_share=1, max_epochs=2)
    assert count_row_occurrences(
        mix.usage(), "doc_id", "source_size", "target", "taken"
    ) == {
        (1, 10_000, 9_000, 2): 4_500,
        (1, 10_000, 9_000, 0): 500,
        (None, 2_000, 3_000, 2): 1_000,
        (None, 2_000, 3_000, 1): 1_000,
    }
    sampled_rows = collect_records(
        mix.take(docs_df).select("doc_id", "position"), "position"
    )
    assert [row["position"] for row in sampled_rows] == list(range(7_500))
    assert Counter(row["doc_id"] for row in sampled_rows) == {1: 4_500, None: 3_000}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), [1]).usage().count() == 0
    assert count_row_occurrences(
        plan_mix(documents(spark, [None]), [1]).usage(), "size", "target", "taken"
    ) == {(0, 0.0, 0): 1}
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), [1, -1])
