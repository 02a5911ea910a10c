"""Pipeline from raw documents to training batches: filter, deduplicate, redact secrets, mix sources, batch by length.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Stages process
all rows of ``docs``, and all but the last preserve the input columns, including extra ones. All columns are nullable,
and empty input produces empty output. :func:`run` writes each stage's output before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.jobs import (
    MIX_BUDGET_SHARE,
    MIX_MAX_EPOCHS,
    MIX_WEIGHTS,
    train_line_filter,
)
from riskframe.llm.length_buckets import plan_batches
from riskframe.llm.mixing import plan_mix
from riskframe.llm.near_duplicates import NearDuplicates
from riskframe.llm.secret_ledger import SecretLedger
from riskframe.llm.tokenizer import Tokenizer
from riskframe.session import ensure_parallelism
from riskframe.sources.storage import Outputs, unique_temp_path
from riskframe.sources.tables import read_table

# Spark config key for the path of a persistent secret ledger, which lets later runs scan only new texts.
LEDGER_CONFIG_KEY = "spark.riskframe.secretLedger"


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or mostly boilerplate. Duplicate rows are kept."""
    return train_line_filter(spark, sf_dir).apply(ensure_parallelism(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id (nulls last). Texts without words are never grouped."""
    return NearDuplicates().drop(ensure_parallelism(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. All rows are kept, including duplicates, and null texts stay null."""
    ledger = SecretLedger(
        spark,
        spark.conf.get(LEDGER_CONFIG_KEY, None) or unique_temp_path(spark, "ledger"),
    )
    return ledger.redact(docs, "n_chars" if "n_chars" in docs.columns else None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix. Texts without words are dropped.

    Null is treated as a separate source, and duplicate input rows count as one document.
    """
    return plan_mix(
        ensure_parallelism(docs), MIX_WEIGHTS, MIX_BUDGET_SHARE, MIX_MAX_EPOCHS
    ).take(docs, position=None)


def batch_by_length(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its batch and slot. Splits long texts, drops empty ones and keeps duplicates."""
    return plan_batches(ensure_parallelism(docs), Tokenizer.load())


STAGES = [
    ("quality_rules", keep_content),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing one Parquet table per stage, named after it, under ``output_dir``.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
