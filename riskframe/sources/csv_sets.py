"""Lossless reading and writing of train, validation and test splits as CSV files with headers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.columns import stack
from riskframe.schema import SPLITS, require_columns, require_splits, filter_splits
from riskframe.session import run_concurrently
from riskframe.sources.storage import exists, read_json, write_json

_SCHEMA_FILE = "_schema.json"


class CsvSets:
    """One directory of CSV part files per split, with the label as the last column and a sidecar schema file.

    Directories are named ``<split>_set_<suffix>`` if ``suffix`` is given, and ``<split>_data`` otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        suffix: str | None = None,
        splits: Sequence[str] = SPLITS,
    ):
        require_splits(*splits)
        if suffix and "/" in suffix:
            raise ValueError(
                f"A suffix is part of a folder's name and cannot hold a slash: {suffix!r}."
            )
        self.spark = spark
        self.path = path
        self.suffix = suffix
        self.splits = tuple(splits)

    def folder(self, split: str) -> str:
        require_splits(split)
        return (
            f"{self.path}/{split}_set_{self.suffix}"
            if self.suffix
            else f"{self.path}/{split}_data"
        )

    def has(self, split: str) -> bool:
        """Return whether the split has been completely written."""
        return exists(self.spark, f"{self.folder(split)}/{_SCHEMA_FILE}")

    def write(self, df: DataFrame) -> None:
        """Overwrite each split with the rows of ``df`` that have the matching ``split`` value."""
        require_columns(df, ["split", "target"], "the CSV export")
        run_concurrently(
            self.spark, [partial(self._write_set, df, split) for split in self.splits]
        )

    def _write_set(self, df: DataFrame, split: str) -> None:
        columns = [name for name in df.columns if name not in ("split", "target")]
        split_df = filter_splits(df, split).select(*columns, "target")
        split_df.write.csv(self.folder(split), mode="overwrite", header=True)
        write_json(
            self.spark,
            f"{self.folder(split)}/{_SCHEMA_FILE}",
            split_df.schema.jsonValue(),
        )

    def read_set(self, split: str) -> DataFrame:
        """Read one split. The read fails if a file's header or values do not match the stored schema."""
        if not self.has(split):
            raise FileNotFoundError(
                f"The {split} set is missing: no finished export at {self.folder(split)}."
            )
        schema = StructType.fromJson(
            read_json(self.spark, f"{self.folder(split)}/{_SCHEMA_FILE}")
        )
        return self.spark.read.csv(
            self.folder(split),
            schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )

    def read(self) -> DataFrame:
        """Read all splits into one DataFrame, with ``split`` as the second column."""
        split_dfs = [
            self.read_set(split).withColumn("split", F.lit(split))
            for split in self.splits
        ]
        key_column, *other_columns, split_column = split_dfs[0].columns
        return stack(split_dfs).select(key_column, split_column, *other_columns)
