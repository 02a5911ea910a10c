import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from riskframe.llm import jobs, near_duplicates
from riskframe.llm.bag_minhash import EMPTY_SLOT, bag_signatures
from riskframe.llm.components import connected_components
from riskframe.llm.near_duplicates import NearDuplicates
from riskframe.operators.joins import look_up
from tests.helpers import make_df, read, setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    collect_records,
    count_row_occurrences,
    with_colliding_columns,
    split_words,
)


def brute_force_clusters(texts):
    """For each text, return the index of the first text in its near-duplicate cluster."""
    bags, inverted_index, cluster_ids = [], defaultdict(set), list(range(len(texts)))
    for index, text in enumerate(texts):
        words = split_words(text.lower())
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            )
        )
        for candidate in set().union(
            *(inverted_index[shingle] for shingle in bags[-1])
        ):
            overlap = sum(
                min(bags[candidate][s], bags[-1][s])
                for s in bags[candidate].keys() & bags[-1].keys()
            )
            if 5 * overlap >= 4 * (
                bags[candidate].total() + bags[-1].total() - overlap
            ):
                merged_ids = sorted((cluster_ids[candidate], cluster_ids[index]))
                cluster_ids = [
                    merged_ids[0] if cluster_id == merged_ids[1] else cluster_id
                    for cluster_id in cluster_ids
                ]
        for shingle in bags[-1]:
            inverted_index[shingle].add(index)
    return cluster_ids


def compute_signatures(*bags, n_slots):
    bag_indices = np.repeat(np.arange(len(bags)), list(map(len, bags)))
    elements, weights = np.array([entry for bag in bags for entry in bag.items()]).T
    return bag_signatures(
        bag_indices, elements.astype(np.uint64), weights, len(bags), n_slots
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 3}, {1: 4}),
        ({1: 1_000_000, 2: 5}, {1: 300_000, 3: 200_000}),
        (dict.fromkeys(range(90), 1), dict.fromkeys(range(10, 100), 1)),
        ({n: n for n in range(1, 40)}, {n: 40 - n for n in range(1, 40)}),
    ],
)
def test_signature_agreement_approximates_weighted_jaccard(one, other):
    similarity = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    agreement = np.equal(*compute_signatures(one, other, n_slots=8_192)).mean()
    assert abs(agreement - similarity) < 4 * np.sqrt(
        similarity * (1 - similarity) / 8_192
    )


def test_union_signature_is_elementwise_minimum():
    rng = random.Random(0)
    bags = [
        Counter({rng.randrange(9): rng.randint(1, 70) for _ in range(5)})
        for _ in range(60)
    ]
    *signatures, empty_signature = compute_signatures(*bags, {}, n_slots=64)
    union_signatures = compute_signatures(
        *(left | right for left, right in zip(bags, bags[1:])), n_slots=64
    )
    assert (
        np.array_equal(union_signatures, np.minimum(signatures[:-1], signatures[1:]))
        and (empty_signature == EMPTY_SLOT).all()
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = np.random.default_rng(0).permutation(200)
    edges_df = make_df(
        spark,
        one=[*path[:-1], *[1_500] * 300, 5_000],
        other=[*path[1:], *range(1_000, 1_300), 5_000],
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = count_row_occurrences(
            connected_components(edges_df.repartition(4), edges_per_contraction=20)
        )
    assert actual == Counter(
        [
            *((n, 0) for n in range(1, 200)),
            *((n, 1_000) for n in [*range(1_001, 1_300), 1_500]),
        ]
    )


def make_overlapping_texts():
    rng = random.Random(1)
    base = prose("base", 150)
    passage = prose("passage", 120)
    edit_chain = [prose("chain", 100)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], 8 * step + 4))
    return [
        *[prose("copied")] * 30,
        *(
            replace_words(base, *rng.sample(range(150), rng.randint(1, 5)))
            for _ in range(120)
        ),
        *(f"{passage} {prose(n, rng.randint(5, 60))}" for n in range(60)),
        *edit_chain,
        # The same shingles with very different frequencies.
        *("a b c d e " * repeats for repeats in (10, 12, 40)),
        # One pair exactly at the similarity threshold and one just below it.
        *(
            " ".join(f"{letter}{n}" for n in range(size + 4))
            for letter, size in zip("xxyy", (100, 80, 100, 79))
        ),
        prose("copied").upper(),
        *map(prose, range(1_000, 1_020)),
    ]


@pytest.mark.parametrize("as_if_large", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(near_duplicates, "look_up", partial(look_up, max_bytes=-1))
        monkeypatch.setattr(near_duplicates, "_COPIES_PER_TASK", 3)
    texts = make_overlapping_texts()
    deduplicator = (
        NearDuplicates(tile_shingles=4_000) if as_if_large else NearDuplicates()
    )
    actual = collect_records(deduplicator.classes(documents(spark, texts)), "doc_id")
    assert [row["class_id"] for row in actual] == brute_force_clusters(texts)
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in actual)


def test_stored_document_clusters_match_brute_force(spark, medium_dir):
    docs_pdf = read(f"{medium_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )
    actual = collect_records(jobs.near_duplicate_classes(spark, medium_dir), "doc_id")
    assert [row["class_id"] for row in actual] == docs_pdf.doc_id[
        brute_force_clusters(docs_pdf.text.fillna(""))
    ].tolist()


def test_deduplication_keeps_one_row_per_cluster(spark):
    duplicates = [(None, prose("shared"), "en", "odd"), (3_000, "ONE", "en", "odd")]
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    deduplicated_df = NearDuplicates().drop(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_row_occurrences(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == dict.fromkeys(EDGE_CASE_ROWS[:-1], 1)


def test_empty_input_has_no_clusters(spark):
    assert collect_records(NearDuplicates().classes(documents(spark, []))) == []
