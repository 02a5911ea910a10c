import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.language_id import LanguageIdentifier, PresenceKernel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    collect_records,
    count_row_occurrences,
    with_colliding_columns,
)


def make_multilingual_rows(seeds, n_words):
    return [
        (None, prose(seed, n_words, lang), lang, None)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        with_colliding_columns(
            documents(spark, make_multilingual_rows(range(60), 40) + EDGE_CASE_ROWS)
        )
    )


def test_presence_dot_product_counts_shared_ngrams():
    def extract_ngrams(text):
        return {
            f" {text.lower()}   "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 2)
        }

    texts = ["Banana band", "ÉA 😀 ana", "b", ""]
    presence = (
        PresenceKernel(max_ngram=3, hash_bits=20)
        .presence(pa.array(texts))
        .astype(np.float32)
    )
    assert (presence @ presence.T).tolist() == [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]


def test_matches_exact_kernel_ridge_when_all_rows_are_landmarks(spark):
    train = make_multilingual_rows(range(3), 8)
    held_out = make_multilingual_rows(range(3, 5), 8)
    presence = PresenceKernel().presence(pa.array(row[1] for row in train + held_out))
    normalized = presence / np.sqrt(presence.sum(axis=1, keepdims=True))
    kernel = normalized @ normalized[:9].T
    one_hot = np.array(
        [[row[2] == lang for lang in sorted(SYLLABLES)] for row in train]
    )
    expected = kernel[9:] @ np.linalg.solve(kernel[:9] + 0.5 * np.eye(9), one_hot)

    model = LanguageIdentifier.fit(
        documents(spark, train).repartition(3), n_landmarks=2_048, ridge=0.5
    )
    score_by_text = {
        row["text"]: row["score"]
        for row in collect_records(model.predict(documents(spark, held_out)))
    }
    np.testing.assert_allclose(
        [score_by_text[row[1]] for row in held_out], expected.max(axis=1), atol=1e-4
    )


def test_classifies_unseen_documents_using_full_text(spark, identifier):
    german_with_english_prefix = (
        None,
        f"{prose(0, 3) * 3_000} {prose(1, 2_000, 'de')}",
        "de",
        None,
    )
    rows = collect_records(
        identifier.predict(
            documents(
                spark,
                [
                    *make_multilingual_rows(range(100, 130), 10),
                    german_with_english_prefix,
                ],
            )
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.3 < row["score"] <= 1 for row in rows
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_records(
        identifier.predict(with_colliding_columns(documents(spark, EDGE_CASE_ROWS)))
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in SYLLABLES
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )
    assert collect_records(identifier.predict(documents(spark, []))) == []


def test_fit_handles_no_usable_rows_and_rejects_too_many_languages(spark):
    untrained = LanguageIdentifier.fit(
        documents(spark, [(1, "text", None, None), (2, "42", "en", None)])
    )
    assert count_row_occurrences(
        untrained.predict(documents(spark, ["text"])), "lang_pred", "score"
    ) == {("und", 0): 1}
    with pytest.raises(ValueError, match="more languages"):
        LanguageIdentifier.fit(
            documents(spark, make_multilingual_rows([0], 5)), n_landmarks=2
        )
