"""Ingestion jobs for account data: CSV extracts, the source table, exported splits and separately stored labels."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import nan_to_null
from riskframe.operators import features, profiling
from riskframe.operators.joins import skew_aware_anti_join, salted_full_outer_join
from riskframe.operators.splitting import split_rows
from riskframe.schema import FEATURES
from riskframe.session import run_concurrently, ensure_parallelism
from riskframe.sources import extracts
from riskframe.sources.csv_sets import CsvSets
from riskframe.sources.storage import Outputs, materialize
from riskframe.sources.tables import read_cohort, read_table

__all__ = [
    "anti_join_drop",
    "class_distribution",
    "column_profile",
    "csv_validation_report",
    "duplicate_rows",
    "export_train_test_files",
    "ingest_account_csv",
    "join_features_label",
    "normalize_schema",
    "row_sample",
    "split_tables_round_trip",
]


def read_validated_extracts(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Return every extract line with its validation status, checkpointed so that a job parses it only once.

    Reads the ``account_csv_lines`` table unless ``csv_path`` points to CSV files or a directory of them.
    """
    if csv_path:
        lines_df = extracts.read_extract_files(spark, csv_path)
    else:
        lines_df = ensure_parallelism(read_table(spark, data_dir, "account_csv_lines"))
    return materialize(extracts.without_accepted_text(extracts.check_lines(lines_df)))


def ingest_account_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the CSV extracts into the typed ``accounts`` table and write invalid lines to ``quarantine``.

    A rerun overwrites both tables. Duplicate lines and ids are retained. Returns the typed table.
    """
    outputs = Outputs(spark, output_dir)
    validated_df = read_validated_extracts(spark, data_dir, csv_path)
    accounts_df, _ = run_concurrently(
        spark,
        [
            lambda: outputs.table(
                "accounts", extracts.accepted_lines(validated_df).drop("file_name")
            ),
            lambda: outputs.table("quarantine", extracts.rejected_lines(validated_df)),
        ],
    )
    return accounts_df


def csv_validation_report(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Count the ignored, malformed, accepted, incomplete and duplicate lines in each extract before ingestion."""
    return extracts.validation_report(
        read_validated_extracts(spark, data_dir, csv_path)
    )


def export_train_test_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = 0.2,
    seed: int = 17,
    csv_path: str | None = None,
) -> DataFrame:
    """Export a stratified split of the CSV extracts as ``train_data`` and ``test_data`` and return their rows.

    Rejected and unlabelled lines go to separate tables. Columns are profiled; duplicates are counted but not removed.
    """
    outputs = Outputs(spark, output_dir)
    validated_df = read_validated_extracts(spark, data_dir, csv_path)
    accepted_df = extracts.accepted_lines(validated_df)
    labelled_df = features.filter_labelled(accepted_df).drop("file_name")
    values_df = labelled_df.drop("line_id")
    csv_sets = CsvSets(spark, outputs.root, splits=("train", "test"))

    def export_splits() -> None:
        split_result = split_rows(
            labelled_df, test_size, None, seed=seed, key="line_id"
        )
        outputs.figures("split_sizes", split_result.sizes)
        csv_sets.write(split_result.rows.drop("line_id"))

    reports = {
        "column_profile": profiling.column_profile(values_df),
        "duplicates": profiling.duplicate_rows(values_df).selectExpr(
            "coalesce(sum(n_extra), 0) AS n_duplicate_rows"
        ),
    }
    run_concurrently(
        spark,
        [
            export_splits,
            lambda: outputs.table("quarantine", extracts.rejected_lines(validated_df)),
            lambda: outputs.table(
                "unlabelled", features.filter_unlabelled(accepted_df)
            ),
            lambda: outputs.reports(reports),
        ],
    )
    return csv_sets.read()


def normalize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the source table to consistent column names, one row per account and nulls for missing values."""
    return features.normalize_schema(read_table(spark, data_dir, "card_accounts"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the populated and missing value counts for each column of the source table."""
    return profiling.column_profile(read_table(spark, data_dir, "card_accounts"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated accounts in the source table with their occurrence counts."""
    return profiling.duplicate_rows(read_table(spark, data_dir, "card_accounts"))


def row_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 17
) -> DataFrame:
    """Return a small random sample of the source table for inspection."""
    return profiling.row_sample(
        read_table(spark, data_dir, "card_accounts"), size, seed
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, class counts and default rate of the train, validation and test splits."""
    return profiling.class_distribution(read_cohort(spark, data_dir))


def split_tables_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suffix: str = "raw",
) -> DataFrame:
    """Export the three splits as CSV and return the rows read back from the files."""
    csv_sets = CsvSets(spark, Outputs(spark, output_dir).root, suffix)
    csv_sets.write(read_cohort(spark, data_dir))
    return csv_sets.read()


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(
        read_table(spark, data_dir, "account_feed").select("event_id", "id", *FEATURES)
    )


def join_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join snapshots and outcomes on account id, flagging unmatched rows."""
    outcomes_df = read_table(spark, data_dir, "account_outcomes").select("id", "target")
    return salted_full_outer_join(
        _read_snapshots(spark, data_dir),
        outcomes_df,
        "id",
        ("has_features", "has_outcome"),
    )


def anti_join_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots of accounts that have no outcome yet."""
    return skew_aware_anti_join(
        _read_snapshots(spark, data_dir),
        read_table(spark, data_dir, "account_outcomes"),
    )
