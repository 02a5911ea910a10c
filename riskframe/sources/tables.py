"""Readers for the input tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import nan_to_null
from riskframe.schema import FEATURE_FIELDS
from riskframe.sources.storage import is_folder

_FEATURES = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FEATURE_FIELDS
)

STREAM_SCHEMAS = {
    "account_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "account_feed": f"event_id bigint, id bigint, event_at timestamp_ntz, arrived_at timestamp_ntz, {_FEATURES}",
    "model_scores": "model_name string, id bigint, split string, target int, score double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without applying any transformations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw train, val and test splits from ``split_accounts``, converting NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "split_accounts"))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that processes each file once."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file source only accepts directories and globs, so a single file needs a glob that matches only that file.
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
