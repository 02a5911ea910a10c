"""Parquet tables with idempotent batch writes.

Each batch is a ``batch=<number>`` directory and is committed once its marker exists. Every ``fan_in``-th batch compacts
the last ``fan_in`` batches, every ``fan_in ** 2``-th batch the last ``fan_in ** 2``, and so on. A reader therefore
opens a logarithmic number of directories, and each row is rewritten a logarithmic number of times.

Nothing is renamed or deleted, so these tables are safe on object stores. Directories superseded by compaction are no
longer read and may be removed. Each table supports a single writer application.
"""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources.storage import list_folders_with_marker, read_json, write_json

BATCH = "batch"

_COMMIT_MARKER = "_FINISHED"

# Reduces existing rows and updates, each tagged with its batch id, to the current rows.
Merge = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class UpsertTable:
    """A merge-on-read table in which later rows update earlier ones according to ``merge``.

    An upsert writes its own rows and readers merge them, so its cost scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Merge,
        fan_in: int = 16,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._merge = merge
        self._fan_in = fan_in
        self._writing = threading.Lock()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def _current_batches(self) -> dict[int, dict]:
        """Return the commit marker of each batch not superseded by compaction, latest first."""
        committed_ids = (
            int(name.removeprefix(f"{BATCH}="))
            for name in list_folders_with_marker(self.spark, self.path, _COMMIT_MARKER)
        )
        markers, earliest_id = {}, None
        for batch_id in sorted(committed_ids, reverse=True):
            if earliest_id is None or batch_id < earliest_id:
                markers[batch_id] = read_json(
                    self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}"
                )
                earliest_id = markers[batch_id]["since"]
        return markers

    def _read(self, markers: dict[int, dict]) -> DataFrame:
        if not markers:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        schema = StructType.fromJson(markers[max(markers)]["schema"]).add(BATCH, "long")
        return self.spark.read.load(
            list(map(self._folder, markers)), "parquet", schema, basePath=self.path
        )

    def exists(self) -> bool:
        return bool(list_folders_with_marker(self.spark, self.path, _COMMIT_MARKER))

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows`` as ``batch_id``, by default the next id. Ids up to the last committed one are ignored."""
        with self._writing:
            markers = self._current_batches()
            next_id = max(markers, default=-1) + 1
            if (batch_id := next_id if batch_id is None else batch_id) < next_id:
                return
            compaction_span = 1
            while (batch_id + 1) % (compaction_span * self._fan_in) == 0:
                compaction_span *= self._fan_in
            to_compact = {
                prior_id: marker
                for prior_id, marker in markers.items()
                if prior_id > batch_id - compaction_span
            }
            if to_compact:
                rows = self._merge(
                    rows.withColumn(BATCH, F.lit(batch_id)).unionByName(
                        self._read(to_compact)
                    )
                ).drop(BATCH)
            rows.write.parquet(
                self._folder(batch_id), mode="overwrite", partitionBy=self.partition_by
            )
            earliest_id = min(
                (marker["since"] for marker in to_compact.values()), default=batch_id
            )
            marker = {"since": earliest_id, "schema": rows.schema.jsonValue()}
            write_json(self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}", marker)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = _identity
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` runs before the merge and may drop entire keys."""
        return self._merge(key_filter(self._read(self._current_batches()))).drop(BATCH)


class AppendTable(UpsertTable):
    """An append-only table containing the rows of all committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 16,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, _identity, fan_in, partition_by)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self.upsert(rows, batch_id)


def latest_by(*keys: str, newest: Sequence[Column] = ()) -> Merge:
    """Return a merge function that keeps the latest rows per key, ordered by ``newest``, then descending batch id."""

    def merge(rows: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(*newest, F.desc(BATCH))
        )
        return rows.withColumn("_age", recency_rank).where("_age = 1").drop("_age")

    return merge
