"""Corpus jobs: filter, deduplicate, score, mix and batch the documents in a data directory.

Each job is a function of ``(spark, data_dir)`` that processes a full table. The inputs are ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``html``), ``embeddings``
(``vec_id``, ``embedding``), and ``chosen_turns`` and ``rejected_turns`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.language_id import LanguageIdentifier
from riskframe.llm.language_model import score_with_ngrams
from riskframe.llm.length_buckets import plan_batches
from riskframe.llm.line_quality import (
    LineQualityFilter,
    document_examples,
    page_examples,
)
from riskframe.llm.mixing import Weights, plan_mix
from riskframe.llm.near_duplicates import NearDuplicates
from riskframe.llm.ordinal_quality import OrdinalQualityModel, grades_from_flags
from riskframe.llm.preferences import format_preferences
from riskframe.llm.secret_ledger import SecretLedger
from riskframe.llm.secret_rules import BASE_RULES
from riskframe.llm.tokenizer import Tokenizer
from riskframe.llm.top_k import quantize_vectors, top_k
from riskframe.session import ensure_parallelism
from riskframe.sources.storage import exists, unique_temp_path
from riskframe.sources.tables import read_table

__all__ = [
    "line_quality",
    "graded_quality",
    "language_labels",
    "ngram_scores",
    "near_duplicate_classes",
    "secret_findings",
    "source_mix",
    "length_batches",
    "preference_pairs",
    "nearest_vectors",
]

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2

NEAREST_VECTORS_SQL = (
    resources.files(__package__)
    .joinpath("sql/nearest_vectors.sql")
    .read_text(encoding="utf-8")
)


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes (CRC32) to ``fold``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def train_line_filter(
    spark: SparkSession, data_dir: str, **rules: float
) -> LineQualityFilter:
    """Train a line filter on the labelled ``documents`` in ``data_dir``, and on ``pages`` if that table exists."""
    examples = document_examples(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    has_pages = exists(spark, f"{data_dir}/pages.parquet")
    layout_examples = (
        page_examples(read_table(spark, data_dir, "pages")) if has_pages else None
    )
    return LineQualityFilter.fit(examples, layout_examples, **rules)


def line_quality(
    spark: SparkSession, data_dir: str, min_content_share: float = 0.5
) -> DataFrame:
    """Classify each line as content or boilerplate, and flag documents to keep if they are mostly content."""
    line_filter = train_line_filter(
        spark, data_dir, min_content_share=min_content_share
    )
    return line_filter.assess(_load_documents(spark, data_dir)).drop("text")


def graded_quality(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Grade documents on an ordinal scale (toxic, junk, clean), and flag them to keep if they are likely clean."""
    grades_df = grades_from_flags(read_table(spark, data_dir, "labels"))
    model = OrdinalQualityModel.fit(read_table(spark, data_dir, "documents"), grades_df)
    return model.score(
        _load_documents(spark, data_dir), min_probability=min_probability
    ).drop("text")


def language_labels(
    spark: SparkSession, data_dir: str, held_out_fold: int = 2, n_folds: int = 4
) -> DataFrame:
    """Predict each document's language, holding one fold out of training so that accuracy can be measured."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(held_out_fold, n_folds)
    )
    return (
        LanguageIdentifier.fit(docs.where("NOT held_out"))
        .predict(docs)
        .drop("text", "lang")
    )


def ngram_scores(
    spark: SparkSession,
    data_dir: str,
    order: int = 3,
    held_out_fold: int = 2,
    n_folds: int = 7,
) -> DataFrame:
    """Score each document with an n-gram model trained on all documents outside the held-out fold."""
    return score_with_ngrams(
        read_table(spark, data_dir, "documents"),
        _in_fold(held_out_fold, n_folds),
        order,
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one document per cluster to keep."""
    return NearDuplicates(threshold).classes(_load_documents(spark, data_dir))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass the ``ledger_dir`` of a previous run to scan incrementally.

    ``spans`` lists all findings as ``kind:start:end``. Findings from the base rules are also counted by kind and
    hashed into ``base_sha256``, which can be used to compare runs.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    ledger = SecretLedger(spark, ledger_dir or unique_temp_path(spark, "ledger"))
    kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        "blob_id",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = MIX_WEIGHTS,
    budget_share: float = MIX_BUDGET_SHARE,
    max_epochs: float = MIX_MAX_EPOCHS,
) -> DataFrame:
    """Mix sources by weight, and report the number of words sampled from each document and their position."""
    return plan_mix(
        _load_documents(spark, data_dir, "source"), weights, budget_share, max_epochs
    ).usage()


def length_batches(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    max_length: int = 4096,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenise all documents and batch the sequences by length to minimise padding, without dropping tokens."""
    return plan_batches(
        _load_documents(spark, data_dir),
        Tokenizer.load(vocabulary),
        max_length,
        token_budget=token_budget,
    )


def preference_pairs(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Format chosen and rejected conversations as one prompt and two completions with loss masks."""
    chosen_df, rejected_df = (
        read_table(spark, data_dir, name) for name in ("chosen_turns", "rejected_turns")
    )
    return format_preferences(chosen_df, rejected_df, Tokenizer.load(vocabulary))


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` quantised embeddings by inner product for each id that is a multiple of ``query_every``."""
    vectors_df = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale
    )
    return top_k(
        vectors_df.where(F.col("id") % query_every == 0), vectors_df, k
    ).withColumnRenamed("id", "vec_id")
