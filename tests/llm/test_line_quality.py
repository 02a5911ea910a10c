from collections import Counter
from itertools import product

import numpy as np
import pytest

from riskframe.llm.crf import LinearChainCrf
from riskframe.llm.line_quality import (
    LineQualityFilter,
    strip_boilerplate,
    document_examples,
    page_examples,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
    count_row_occurrences,
    with_colliding_columns,
    split_words,
)


def junk(seed):
    """Generate synthetic low-quality text containing markup artifacts."""
    return prose(seed).replace(" ", [" | ", "### ", "!! "][seed % 3])


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 2 * len(repeated_indices) > len(words),
    }


@pytest.fixture(scope="module")
def pages(spark):
    menu = "<nav><ul><li>Home</li><li>About</li><li>Log in</li></ul></nav>"
    articles = (prose(seed) if seed % 5 else junk(seed) for seed in range(100, 140))
    return make_df(
        spark,
        html=[
            f"{menu}<article><p>{text}</article><footer>&copy; 2024</footer>"
            for text in articles
        ],
    )


@pytest.fixture(scope="module")
def line_filter(spark, pages):
    docs_df = documents(
        spark, [prose(seed) if seed % 4 else junk(seed) for seed in range(80)]
    )
    labels_df = make_df(
        spark,
        doc_id=[*range(80), None, 1],
        quality=[*(int(seed % 4 > 0) for seed in range(80)), 1, None],
    )
    return LineQualityFilter.fit(
        document_examples(docs_df, labels_df), page_examples(pages)
    )


def test_crf_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 0, 1, 5, 2])
    crf = LinearChainCrf(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(12, 2))
    labels = rng.integers(0, 3, 12)
    expected_labels, expected_loss = [], 0
    for indices in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        scores = {
            path: sum(
                features[index] @ crf.emissions[:, label]
                for index, label in zip(indices, path)
            )
            + sum(
                crf.transitions[transition]
                for transition in zip((0, *path), (*path, 0))
            )
            for path in product(range(3), repeat=len(indices))
        }
        expected_labels += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(np.array(list(scores.values()), float))
            - scores[tuple(labels[indices])]
        )
    loss, gradient = crf.log_loss(features, labels, lengths)
    assert crf.decode(
        features, lengths
    ).tolist() == expected_labels and loss == pytest.approx(expected_loss)

    delta = 1e-6 * rng.normal(size=gradient.shape)
    perturbed = LinearChainCrf(crf.emissions + delta[:2], crf.transitions + delta[2:])
    assert perturbed.log_loss(features, labels, lengths)[0] - loss == pytest.approx(
        (gradient * delta).sum(), rel=1e-4
    )


def test_edge_case_counts_match_reference(spark, line_filter):
    assessed = collect_records(
        line_filter.assess(
            with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, junk(1)]))
        )
    )
    assert len(assessed) == len(EDGE_CASE_ROWS) + 1
    for row in assessed:
        assert reference_counts(row["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["content_share"] >= 0.5)


def test_filters_documents_by_content_share(spark, line_filter):
    texts = [
        f"Home\nAbout\n{prose(500, 200)}\n{junk(505)}",
        f"{prose(502, 40)}\n{junk(503)}\n{junk(504)}",
        *map(prose, range(510, 520)),
        *map(junk, range(520, 530)),
    ]
    docs_df = documents(spark, texts)
    assessed = collect_records(
        line_filter.assess(docs_df).withColumn("content", strip_boilerplate()), "doc_id"
    )
    assert [row["kept"] for row in assessed] == [True, False] + [True] * 10 + [
        False
    ] * 10
    assert assessed[0]["content"] == prose(500, 200) and assessed[0][
        "content_share"
    ] == 200 / len(split_words(texts[0]))
    assert count_row_occurrences(line_filter.apply(docs_df)) == count_row_occurrences(
        docs_df.where("doc_id = 0 OR doc_id BETWEEN 2 AND 11")
    )


def test_page_examples_label_content_and_boilerplate_from_html(spark):
    html = "<head><title>T</title></head><script>'<main>'</script>Menu<!-- <p>no -->"
    html += "<MAIN id=1>A <b>b</b><br>c</main>End"
    (page,) = collect_records(
        page_examples(make_df(spark, html=[html, html, "<p>No main element", None]))
    )
    lines = [
        pair
        for pair in zip(page["text"].split("\n"), page["is_content"], strict=True)
        if pair[0]
    ]
    assert lines == [("Menu", False), ("A b", True), ("c", True), ("End", False)]


def test_falls_back_to_base_rules_without_training_examples(spark, pages):
    empty_df = documents(spark, [])
    examples_df = document_examples(empty_df, make_df(spark, doc_id=[1], quality=[1]))
    untrained = LineQualityFilter.fit(examples_df, page_examples(pages.limit(0)))
    assert count_row_occurrences(
        untrained.apply(documents(spark, [junk(1), "short"])), "doc_id"
    ) == {(0,): 1}
    assert untrained.assess(empty_df).count() == 0
