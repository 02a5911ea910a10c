"""Integration tests that run the corpus jobs against the stored tables."""

import zlib
from pathlib import Path

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskframe.cli import main
from riskframe.llm import jobs
from riskframe.llm.tokenizer import Tokenizer
from tests.helpers import assert_same_rows, to_pandas, read
from tests.llm.corpus import split_words


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read(f"{medium_dir}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


@pytest.fixture(scope="module")
def half_labelled(large_dir, tmp_path_factory):
    """Return a data directory with labels for even ids only, along with the held-out labels for odd ids."""
    data_dir = tmp_path_factory.mktemp("half")
    labels = read(f"{large_dir}/labels.parquet")
    for name in ("documents.parquet", "pages.parquet"):
        (data_dir / name).symlink_to(Path(large_dir, name))
    labels[labels.doc_id % 2 == 0].to_parquet(data_dir / "labels.parquet", index=False)
    return str(data_dir), labels[labels.doc_id % 2 == 1]


def test_line_quality_matches_held_out_labels(spark, half_labelled):
    data_dir, held_out_labels = half_labelled
    scored = (
        to_pandas(jobs.line_quality(spark, data_dir))
        .merge(held_out_labels)
        .query("not base_failed")
    )
    keep_rate = scored.groupby("quality").kept.mean()
    assert keep_rate[0] < 0.02 and keep_rate[1] > 0.995


def test_graded_quality_matches_held_out_labels(spark, half_labelled):
    data_dir, held_out_labels = half_labelled
    scored = to_pandas(jobs.graded_quality(spark, data_dir)).merge(held_out_labels)
    toxic, junk, clean = (
        scored.query(expr)
        for expr in ("toxic == 1", "toxic == quality == 0", "quality > toxic")
    )
    assert (
        toxic.kept.mean() < 0.05
        and junk.kept.mean() < 0.05
        and clean.kept.mean() > 0.98
    )
    assert (
        toxic.expected_grade.mean()
        < junk.expected_grade.mean()
        < clean.expected_grade.mean()
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir, docs):
    result = to_pandas(jobs.language_labels(spark, medium_dir), "doc_id")
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (result.lang_pred == docs.lang)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()


def test_ngram_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, medium_dir, docs
):
    result = to_pandas(jobs.ngram_scores(spark, medium_dir), "doc_id")
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs.doc_id
    ]
    assert result.n_tokens.tolist() == [
        len(split_words(text)) + 1 for text in docs.text
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_source_mix_fills_word_budget(spark, medium_dir, docs):
    result = to_pandas(jobs.source_mix(spark, medium_dir), "doc_id")
    assert result["size"].tolist() == [len(split_words(text)) for text in docs.text]
    assert 0 <= 1.5 * result["size"].sum() - result.taken.sum() < result["size"].max()


def test_length_batches_preserve_token_count(spark, medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].combine_chunks()
    result = to_pandas(jobs.length_batches(spark, medium_dir))
    assert (
        result.n_tokens.sum()
        == Tokenizer.load().count(texts).sum()
        > 0.85 * result.padded_length.sum()
    )


def test_nearest_vectors_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(jobs.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(jobs.nearest_vectors(spark, medium_dir).toArrow(), expected)


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    chosen = pq.read_table(f"{small_dir}/conversations.parquet")
    # Synthesize the rejected turns by uppercasing the assistant responses in the same conversations.
    uppercased = pc.if_else(
        pc.equal(chosen["role"], "assistant"),
        pc.utf8_upper(chosen["text"]),
        chosen["text"],
    )
    pq.write_table(chosen, tmp_path / "chosen_turns.parquet")
    pq.write_table(
        chosen.drop_columns("text").append_column("text", uppercased),
        tmp_path / "rejected_turns.parquet",
    )
    main(
        ["preference_pairs", str(tmp_path), "--result", str(tmp_path / "pairs")], [jobs]
    )
    answered = (
        chosen.to_pandas()
        .groupby("conv_id")
        .role.agg(lambda roles: "assistant" in set(roles))
    )
    statuses = read(tmp_path / "pairs").sort_values("conv_id").status
    assert statuses.tolist() == [
        "ok" if has_answer else "identical" for has_answer in answered
    ]
