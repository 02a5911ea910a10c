from collections import Counter

import corpus_pipeline
from tests.helpers import to_pandas, read
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    count_row_occurrences,
    with_colliding_columns,
)

# Synthetic inputs: a fake credential, a low-quality text and a near-duplicate pair.
SECRET = "token = 0123456789abcdef0123"
INJECTED_TEXTS = [
    f"{prose(0)} {SECRET}",
    prose(1).replace(" ", " | "),
    prose(2, 200),
    replace_words(prose(2, 200), 50),
]


def run_stages(spark, small_dir, output_dir, rows):
    docs_df = with_colliding_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, small_dir)
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(str(output_dir / name))
        docs_df = results[name] = spark.read.parquet(str(output_dir / name))
    return results.values()


def test_each_stage_applies_its_transformation(spark, small_dir, tmp_path):
    filtered_df, deduplicated_df, redacted_df, mixed_df, batches_df = run_stages(
        spark, small_dir, tmp_path, INJECTED_TEXTS + EDGE_CASE_ROWS
    )
    expected_ids = [
        0,
        2,
        3,
        1_010,
        None,
        2_000,
        2_001,
        2_001,
        2_002,
        2_002,
        -(2**63),
        2**63 - 1,
    ]
    assert count_row_occurrences(filtered_df, "doc_id") == Counter(zip(expected_ids))
    assert count_row_occurrences(filtered_df, "doc_id") - count_row_occurrences(
        deduplicated_df, "doc_id"
    ) == Counter(zip([3, 2_001, 2**63 - 1]))

    columns = ("doc_id", "text", "n_chars")
    redacted_text = f"{prose(0)} [SECRET]"
    assert redacted_df.count() == deduplicated_df.count()
    assert count_row_occurrences(redacted_df, *columns) - count_row_occurrences(
        deduplicated_df, *columns
    ) == {(0, redacted_text, len(redacted_text)): 1}
    assert (
        set(count_row_occurrences(mixed_df, *columns))
        <= set(count_row_occurrences(redacted_df, *columns))
        and max(count_row_occurrences(mixed_df, *columns).values()) == 2
    )
    assert count_row_occurrences(
        batches_df.where("token_start = 0"), "doc_id"
    ) == count_row_occurrences(mixed_df, "doc_id")


def test_every_stage_handles_empty_input(spark, small_dir, tmp_path):
    assert [
        result_df.count() for result_df in run_stages(spark, small_dir, tmp_path, [])
    ] == [0] * 5


def test_run_writes_every_stage_output(spark, small_dir, tmp_path):
    batches_pdf = to_pandas(corpus_pipeline.run(spark, small_dir, str(tmp_path)))
    ids = [set(read(tmp_path / name).doc_id) for name, _ in corpus_pipeline.STAGES]
    assert (
        set(read(f"{small_dir}/documents.parquet").doc_id)
        > ids[0]
        > ids[1]
        == ids[2]
        >= ids[3]
        == ids[4]
    )
    assert (
        set(batches_pdf.doc_id) == ids[4]
        and batches_pdf.groupby("batch_id").padded_length.sum().max() <= 65_536
    )
