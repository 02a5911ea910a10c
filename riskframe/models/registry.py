"""The model registry: one row per model name, with its latest note and its validation results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.metrics import metric_expr
from riskframe.operators.evaluation import confusion_counts
from riskframe.operators.joins import look_up
from riskframe.sources.batch_tables import BATCH, UpsertTable

_NOTE_COLUMNS = ("saved_at", "note_id", "metadata")
_COLUMN_TYPES = {
    "model_name": "string",
    "saved_at": "timestamp_ntz",
    "note_id": "bigint",
    "metadata": "string",
    "n_notes": "bigint",
    "val_rows": "bigint",
    "val_f1_score": "double",
    "result_batches": "array<string>",
}


def _merge(rows: DataFrame) -> DataFrame:
    """Keep each model's latest note (by save time) and latest results (by when they were first merged)."""
    return (
        rows.groupBy("model_name")
        .agg(
            F.max(F.struct(*_NOTE_COLUMNS)).alias("note"),
            F.max("n_notes").alias("n_notes"),
            F.expr(
                f"max_by(struct(val_rows, val_f1_score), if(val_rows IS NULL, NULL, {BATCH})) AS results"
            ),
            F.array_distinct(F.flatten(F.collect_list("result_batches"))).alias(
                "result_batches"
            ),
        )
        .select("model_name", "note.*", "n_notes", "results.*", "result_batches")
    )


class ModelRegistry:
    """Tracks model notes and validation results.

    Merges are idempotent and may arrive in any order or batching. Model names are matched exactly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._models = UpsertTable(spark, f"{path}/models", _merge)
        self._note_ids = UpsertTable(
            spark, f"{path}/note_ids", lambda rows: rows.drop(BATCH).distinct()
        )

    def _upsert(self, updates: DataFrame) -> None:
        missing_cols = {
            name: F.lit(None) for name in _COLUMN_TYPES if name not in updates.columns
        }
        self._models.upsert(
            updates.withColumns(missing_cols).select(
                *(F.col(n).cast(dtype) for n, dtype in _COLUMN_TYPES.items())
            )
        )

    def merge_notes(self, notes: DataFrame) -> None:
        """Upsert ``(note_id, model_name, saved_at, metadata)`` rows.

        A late-arriving older note counts towards ``n_notes`` but does not replace the latest note.
        """
        self._note_ids.upsert(notes.select("model_name", "note_id"))
        latest_notes = notes.groupBy("model_name").agg(
            F.max(F.struct(*_NOTE_COLUMNS)).alias("note")
        )
        note_ids = self._note_ids.read(
            lambda df: look_up(
                df, latest_notes.select("model_name"), ["model_name"], "semi"
            )
        )
        note_counts = note_ids.groupBy("model_name").agg(F.count("*").alias("n_notes"))
        self._upsert(
            latest_notes.join(note_counts, "model_name").select(
                "model_name", "note.*", "n_notes"
            )
        )

    def merge_results(self, scored: DataFrame, batch_id: str | None = None) -> None:
        """Replace the results of every model that has usable validation rows in ``scored``.

        A replayed batch is ignored, even if other batches were merged in between. Batches are identified by
        ``batch_id``, which defaults to an order-independent hash of the validation rows.
        """
        val_df = scored.where("split = 'val'")
        if batch_id is None:
            row_hash = F.xxhash64(F.to_json(F.struct(*sorted(val_df.columns)))).cast(
                "decimal(20)"
            )
            batch_id = "{}:{}".format(
                *val_df.agg(F.count("*"), F.sum(row_hash)).first()
            )
        results = confusion_counts(val_df, ["model_name"]).selectExpr(
            "model_name",
            "n_rows AS val_rows",
            f"{metric_expr('f1_score')} AS val_f1_score",
        )
        if self._models.exists():
            already_merged = self._models.read().where(
                F.array_contains("result_batches", batch_id)
            )
            results = results.join(already_merged, "model_name", "anti")
        model_names = scored.select("model_name").distinct()
        self._upsert(
            model_names.join(
                results.withColumn("result_batches", F.lit([batch_id])),
                "model_name",
                "left",
            )
        )

    def read(self) -> DataFrame:
        return (
            self._models.read()
            .drop("saved_at", "result_batches")
            .fillna({"n_notes": 0, "val_rows": 0})
        )
