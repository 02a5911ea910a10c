"""Incremental secret scanning backed by a ledger of blobs, using only built-in Spark SQL functions.

A blob is a text addressed by its SHA-256, so all paths and historical versions with the same content share one. The
ledger records which rule versions each blob has been scanned with, and their findings. Each run scans only the
(blob, rule version) pairs missing from the ledger, appends them, and joins the findings back to every row. The ledger
stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.secret_rules import RULES, Rule, redact_findings
from riskframe.operators.joins import fits_broadcast, look_up
from riskframe.sources.storage import exists, materialize

_FINDINGS_SCHEMA = "array<struct<start: int, priority: int, end: int, kind: string>>"
_ENTRY_SCHEMA = "blob_id binary, rule_versions array<string>, spans array<struct<rule_version: string, start: int, end: int>>"


def blob_id(text: Column | str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class SecretLedger:
    """A Parquet ledger of scan results at ``path``, read and updated for the given ``rules``.

    The ledger is append-only, and a single row records both that a blob was scanned and its findings. A failed run
    therefore leaves no inconsistent state, and two runs can safely scan the same blob.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("A ledger needs at least one rule.")
        self.spark = spark
        self.path = path
        self.rules = list(dict.fromkeys(rules))
        self._versions = F.lit([rule.version for rule in self.rules])

    def entries(self) -> DataFrame:
        """Return one row per blob scan: ``blob_id``, the ``rule_versions`` applied and the ``spans`` they matched."""
        if exists(self.spark, self.path):
            return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.path)
        return self.spark.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_ENTRY_SCHEMA}>>"))
        )

    def pending(self, versions: DataFrame) -> DataFrame:
        """Return each ``blob_id`` in ``versions`` that still needs scanning, with its missing ``rule_versions``."""
        requested = versions.select(
            blob_id().alias("blob_id"), F.lit(True).alias("wanted")
        )
        combined = requested.unionByName(
            self.entries().drop("spans"), allowMissingColumns=True
        )
        missing = F.array_except(
            self._versions, F.flatten(F.collect_set("rule_versions"))
        )
        blobs = combined.groupBy("blob_id").agg(
            missing.alias("rule_versions"), F.bool_or("wanted").alias("wanted")
        )
        return blobs.where("wanted AND size(rule_versions) > 0").drop("wanted")

    def update(self, versions: DataFrame) -> None:
        """Scan the :meth:`pending` blobs and append the results. Blobs are deduplicated, so each is scanned once."""
        pending = materialize(self.pending(versions))
        if pending.isEmpty():
            return
        texts = versions.select(blob_id().alias("blob_id"), "text")
        if exists(self.spark, self.path) and fits_broadcast(pending):
            # Filter with a broadcast join first so that only the few pending blobs are shuffled.
            blobs = texts.join(F.broadcast(pending), "blob_id").dropDuplicates(
                ["blob_id"]
            )
        else:
            blobs = texts.dropDuplicates(["blob_id"]).join(pending, "blob_id")
        self._scan(blobs).write.parquet(self.path, mode="append")

    def findings(self) -> DataFrame:
        """Return each ``blob_id`` matched by the current rules, with its ``findings``."""
        spans = self.entries().select("blob_id", F.inline("spans"))
        spans = spans.withColumn(
            "priority",
            F.array_position(self._versions, F.col("rule_version")).cast("int"),
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in self.rules]), F.col("priority")
        ).alias("kind")
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "priority", "end", kind))
        )
        return (
            spans.where("priority > 0")
            .groupBy("blob_id")
            .agg(sorted_findings.alias("findings"))
        )

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger from the ``text`` of ``versions``, and add ``blob_id`` and ``findings`` to each row.

        A finding has the ``start`` and exclusive ``end`` of a full match in code points, and its rule's ``kind`` and
        ``priority`` (1-based position in ``rules``). Findings are sorted by start and priority, and may overlap.

        Every input row is returned once, including duplicates, with its other columns (paths, revisions, ids)
        unchanged. Null text is treated as the empty blob, which has no findings. Empty input produces empty output.
        """
        row = (
            F.col("row")
            .withField("blob_id", F.lower(F.hex("blob_id")))
            .withField("findings", F.col("findings"))
        )
        return self._with_findings(versions).select(row.alias("row")).select("row.*")

    def redact(
        self, versions: DataFrame, length_column: str | None = None
    ) -> DataFrame:
        """Like :meth:`scan`, but return only the original columns, with every finding masked in ``text``.

        If given, ``length_column`` is set to the new length of each redacted text. Other rows are unchanged.
        """
        text = redact_findings(F.col("row.text"), F.col("findings"))
        row = F.col("row").withField("text", text)
        if length_column:
            length = F.when(F.size("findings") > 0, F.length(text)).otherwise(
                F.col("row")[length_column]
            )
            row = row.withField(length_column, length)
        return self._with_findings(versions).select(row.alias("row")).select("row.*")

    def _with_findings(self, versions: DataFrame) -> DataFrame:
        self.update(versions)
        rows = versions.select(blob_id().alias("blob_id"), F.struct("*").alias("row"))
        joined = look_up(rows, self.findings(), ["blob_id"])
        return joined.withColumn(
            "findings", F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
        )

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Build ledger entries for ``blobs``. The input is already partitioned by blob, so no shuffle is needed."""

        def apply_rule(rule: Rule) -> Column:
            matches = F.when(
                F.array_contains("rule_versions", rule.version),
                rule.matches(F.col("text")),
            )
            version = F.lit(rule.version).alias("rule_version")
            return F.transform(
                matches,
                lambda match, i: F.struct(
                    version, i.alias("number"), match.alias("match")
                ),
            )

        all_matches = F.flatten(F.array_compact(F.array(*map(apply_rule, self.rules))))
        cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy(
            "number"
        )
        span = F.struct(
            "rule_version", (F.col("end") - F.col("match.length")).alias("start"), "end"
        )
        return (
            blobs.select("blob_id", "rule_versions", F.inline_outer(all_matches))
            .withColumn(
                "end",
                F.sum(F.col("match.gap") + F.col("match.length"))
                .over(cumulative_window)
                .cast("int"),
            )
            .groupBy("blob_id", "rule_versions")
            .agg(F.collect_list(F.when(F.col("match.counts"), span)).alias("spans"))
        )
