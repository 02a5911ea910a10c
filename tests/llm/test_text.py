import base64

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.text import Words, iter_text_slices
from riskframe.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from riskframe.llm.training import bounded_sample, minimize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    count_row_occurrences,
    split_words,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("ab's1|. \t\n\r\x0b\x1c\x00é \u0085 　😀", max_size=40), min_size=1
)


@pytest.fixture(scope="module")
def whole_text_encoding():
    lines = Tokenizer.load().ranks.splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_words_are_found(texts):
    actual = Words(pa.array(texts))
    expected = [word for text in texts for word in split_words(text)]
    assert [
        bytes(actual.data[start:end]).decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(actual.hashes))
        == len(set(zip(expected, actual.hashes)))
    )


@given(EDGE_CASE_TEXT_STRATEGY)
@settings(deadline=None, database=None)
def test_word_splitting_matches_reference_regex(texts):
    assert_words_are_found(texts)


def test_long_words_are_hashed_without_truncation():
    assert_words_are_found(
        [
            *EDGE_CASE_TEXTS[1:],
            *(f"{'y' * n}a {'y' * n}b {'y' * n}a\0" for n in range(80)),
        ]
    )


def test_slices_preserve_text_boundaries_and_order():
    parts = list(iter_text_slices(pa.array(EDGE_CASE_TEXTS), max_bytes=2_000))
    assert [text for part in parts for text in part.to_pylist()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert all(
        len(part) == 1 or len("".join(part.to_pylist()).encode()) <= 2_000
        for part in parts
    )


@given(EDGE_CASE_TEXT_STRATEGY)
@settings(deadline=None, database=None)
def test_distinct_word_encoding_matches_whole_text_encoding(whole_text_encoding, texts):
    expected = list(map(whole_text_encoding.encode_ordinary, texts))
    assert Tokenizer.load().encode(pa.array(texts)).to_pylist() == expected
    assert Tokenizer.load().count(pa.array(texts)).tolist() == list(map(len, expected))


def test_encode_decode_round_trip():
    texts = [*EDGE_CASE_TEXTS, "字" * 50_000, " " * 300_000, "<|endoftext|> | |"]
    tokenizer = Tokenizer.load()
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert list(map(tokenizer.decode, encoded)) == [text or "" for text in texts]
    assert max(max(ids, default=0) for ids in encoded) < tokenizer.size


def test_missing_vocabulary_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer.load()


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)]
        )

    np.testing.assert_allclose(
        minimize(rosenbrock, np.zeros(2), tolerance=1e-12), [1, 1], atol=1e-4
    )


def test_bounded_sample_respects_limits_regardless_of_partitioning_and_duplicates(
    spark,
):
    docs_df = documents(
        spark,
        [prose(seed, 20)[:100].ljust(100) for seed in range(50)] + [None, "x" * 5_000],
    )
    byte_limited_sample = count_row_occurrences(
        bounded_sample(docs_df, 30, 1_050, seed=1)
    )
    assert len(
        byte_limited_sample
    ) == 10 and byte_limited_sample == count_row_occurrences(
        bounded_sample(docs_df.union(docs_df).repartition(3), 30, 1_050, seed=1)
    )
    assert bounded_sample(docs_df, 7, 1_050, seed=1).count() == 7
