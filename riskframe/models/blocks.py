"""Training data stored as a DataFrame of NumPy blocks, for iterative learners.

Every learner follows the same loop: send the current model to the executors, aggregate partial results (histograms,
gradients) from the blocks, and update the model. Rows stay on the executors, in a cached reliable checkpoint. Large or
numerous partial results are merged by tree aggregation, so the data collected to the driver does not grow with the
table.
"""

import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain
from operator import add
from typing import Any, Self

import numpy as np
from pyspark import Accumulator, TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_vector
from riskframe.functions.draws import uniforms
from riskframe.models.base import Fit
from riskframe.models.binning import fit_bin_edges, to_bins
from riskframe.operators.numbering import with_duplicate_index
from riskframe.operators.splitting import balanced_weights
from riskframe.schema import require_columns
from riskframe.session import (
    run_concurrently,
    shuffle_partitions,
    full_shuffle_partitions,
    task_slots,
)
from riskframe.sources.storage import materialize
from riskframe.tasks import (
    Batches,
    deserialize_payloads,
    repartition_and_sort_groups,
    unpack_records,
    coalesce_batches,
    map_batches,
    serialize_payload,
    sorted_groups,
    to_matrix,
    pack_records_by_key,
)

BLOCK_ROWS = 131_072
MIN_SHARD_ROWS = 8_192
SHARDS_PER_SLOT = 3
MAX_SHARD_BLOCKS = 8

MERGE_FAN_IN = 64
MAX_COLLECTED_BYTES = 24 << 20
# Limit on the unmerged per-shard results collected to the driver across all passes over one table.
MAX_TOTAL_COLLECTED_BYTES = 2 * MAX_COLLECTED_BYTES

_PAYLOAD_SCHEMA = "key long, origin long, content binary"


@dataclass
class Block:
    """A batch of up to about :data:`BLOCK_ROWS` training rows.

    Attributes:
        values: one array per feature, holding raw values (NaN for missing) or, after binning, bin indices.
        key: a hash of each row's content and duplicate index, which seeds all random draws for that row.
        fits: indices of the models trained on this block.
        state: per-row learner state kept between passes.
    """

    values: np.ndarray
    target: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    fits: range
    state: dict = field(default_factory=dict)

    @property
    def in_first_lane(self) -> bool:
        """Whether the block is in the first lane, which holds each row once and so emits model-independent results."""
        return 0 in self.fits

    def outside(self, fold: int | None) -> "Block":
        """Return the rows that are not in the held-out ``fold``, or all rows if it is None."""
        if fold is None:
            return self
        indices = np.flatnonzero(self.fold != fold)
        columns = (
            array.take(indices, axis=-1)
            for array in (self.values, self.target, self.fold, self.key)
        )
        return Block(*columns, self.fits, self.state)

    def held_back(self, fraction: float, seed: int) -> np.ndarray:
        """Return a mask of the validation rows, which are excluded from training and used for early stopping."""
        return uniforms(self.key, seed, -1) < fraction


BlockMapper = Callable[[Block], Iterable[tuple[int, Any]]]


def _pack_blocks(
    batches: Batches,
    block_rows: int,
    lanes: int,
    n_fits: int,
    edges: np.ndarray | None,
    start: Callable | None,
) -> Batches:
    for batch in coalesce_batches(batches, block_rows):
        values = np.ascontiguousarray(to_matrix(batch["vector"]).T)
        columns = (batch[name].to_numpy() for name in ("target", "fold", "key"))
        fits = range(batch["lane"][0].as_py(), n_fits, lanes)
        block = Block(
            values if edges is None else to_bins(values, edges), *columns, fits
        )
        yield serialize_payload(start(block) if start else block)


def _map_with_timing(
    reporter: Callable, seconds: Accumulator, fit_of: Callable[[int], int], rows: Any
) -> Iterator[tuple]:
    """Yield the results of ``reporter``, attributing the time spent producing and consuming each one to its model."""
    elapsed = Counter()
    start_time = time.perf_counter()
    for key, result in reporter(rows):
        yield key, result
        elapsed[fit_of(key)] += (now := time.perf_counter()) - start_time
        start_time = now
    seconds.add(elapsed)


def _map_and_combine(
    batches: Batches, reporter: BlockMapper, combine: Callable
) -> Batches:
    totals = {}
    for block in deserialize_payloads(batches):
        for key, result in reporter(block):
            totals[key] = combine(totals[key], result) if key in totals else result
    partition_id = TaskContext.get().partitionId()
    return (
        serialize_payload(total, key=key, origin=partition_id)
        for key, total in totals.items()
    )


def _merge(
    batches: Batches, merged_origins: int, combine: Callable, finish: Callable
) -> Batches:
    for group, partials in sorted_groups(batches, "group"):
        key, origin = divmod(group, merged_origins)
        yield serialize_payload(
            finish(key, reduce(combine, deserialize_payloads(partials))),
            key=key,
            origin=origin,
        )


def _identity(_: int, total: Any) -> Any:
    return total


def training_rows(
    train: DataFrame, features: Sequence[str], fits: Sequence[Fit]
) -> DataFrame:
    """Select ``(vector, target, fold)``, the only columns available to a learner."""
    require_columns(train, [*features, "target"], "training")
    fold = "fold" if any(fit.held_out is not None for fit in fits) else "0"
    return train.selectExpr(
        f"{as_vector(features)} AS vector",
        "tinyint(target)",
        f"smallint({fold}) AS fold",
    )


def keyed_by_content(rows: DataFrame) -> DataFrame:
    """Add a hash ``key`` to :func:`training_rows`, independent of ids and row order. Duplicates get distinct keys."""
    # Hash in single precision so that rounding differences in a fitted scaler do not change the random draws.
    key_expr = "xxhash64(CAST(vector AS ARRAY<FLOAT>), target, fold, copy) AS key"
    return with_duplicate_index(rows).selectExpr(*rows.columns, key_expr)


class ClassCounts:
    """Row counts of :func:`training_rows` by fold and class."""

    def __init__(self, rows: DataFrame):
        self._counts = rows.groupBy("fold", "target").count().collect()
        if not self._counts or any(
            target not in (0, 1) for _, target, _ in self._counts
        ):
            raise ValueError(
                "Training needs at least one row, and a target of 0 or 1 on every row."
            )
        self.n_rows = int(self.outside(None).sum())

    def outside(self, fold: int | None) -> np.ndarray:
        return np.array(
            [
                sum(n for f, t, n in self._counts if t == c and f != fold)
                for c in (0, 1)
            ],
            float,
        )

    def weights(self, held_out: int | None, balanced: bool) -> np.ndarray:
        return (
            np.array(balanced_weights(self.outside(held_out)))
            if balanced
            else np.ones(2)
        )


class Blocks:
    """Serialized blocks cached on the executors for repeated passes. By default each partition is a shard."""

    def __init__(self, blocks_df: DataFrame, n_shards: int | None = None):
        self.spark = blocks_df.sparkSession
        self._blocks = materialize(blocks_df).persist()
        self.shards = n_shards or self._blocks.rdd.getNumPartitions()
        self._seconds = self.spark.sparkContext.accumulator(
            Counter(), AddingAccumulatorParam(Counter())
        )
        self._collected_bytes = 0.0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def seconds(self, fit_idx: int) -> float:
        """Return the task time spent so far on the given model."""
        return self._seconds.value[fit_idx]

    def gather(
        self,
        reporter: BlockMapper,
        finish: Callable[[int, Any], Any] = _identity,
        combine: Callable[[Any, Any], Any] = add,
        report_bytes: float = 0,
        fit_of: Callable[[int], int] | None = int,
    ) -> dict[int, Any]:
        """Map ``reporter`` over all blocks in one pass, reduce by key with ``combine``, then apply ``finish`` per key.

        ``report_bytes`` estimates the size of one shard's partial results. Large results are merged and finalized on
        the executors, as are small ones once earlier passes have used up the driver's collection budget.
        ``fit_of`` maps a key to the model whose :meth:`seconds` it counts toward; use None for work all models share.
        """
        if self.shards == 1:
            reporter = partial(_map_and_finalize, reporter, finish)
        if fit_of:
            reporter = partial(_map_with_timing, reporter, self._seconds, fit_of)
        partials_df = self._reports(reporter, combine)
        n_origins = self.shards
        budget_bytes = min(
            MAX_COLLECTED_BYTES, MAX_TOTAL_COLLECTED_BYTES - self._collected_bytes
        )
        while n_origins > 1 and (
            n_origins > MERGE_FAN_IN or n_origins * report_bytes > budget_bytes
        ):
            n_origins = math.ceil(n_origins / MERGE_FAN_IN)
            grouped_df = partials_df.withColumn(
                "group", F.expr(f"key * {n_origins} + origin % {n_origins}")
            )
            merge = partial(
                _merge,
                merged_origins=n_origins,
                combine=combine,
                finish=finish if n_origins == 1 else _identity,
            )
            partials_df = map_batches(
                repartition_and_sort_groups(
                    grouped_df, task_slots(self.spark), "group", "origin"
                ),
                merge,
                _PAYLOAD_SCHEMA,
            )
        if n_origins > 1:
            self._collected_bytes += n_origins * report_bytes
        return self._collect(
            partials_df, combine, finish if n_origins > 1 else _identity
        )

    def _reports(self, reporter: BlockMapper, combine: Callable) -> DataFrame:
        return map_batches(
            self._blocks,
            partial(_map_and_combine, reporter=reporter, combine=combine),
            _PAYLOAD_SCHEMA,
        )

    @staticmethod
    def _collect(
        partials_df: DataFrame, combine: Callable, finish: Callable
    ) -> dict[int, Any]:
        table, totals = partials_df.toArrow(), {}
        for key, result in zip(table["key"].to_pylist(), deserialize_payloads([table])):
            totals[key] = combine(totals[key], result) if key in totals else result
        return {key: finish(key, total) for key, total in sorted(totals.items())}


class TrainingSet(Blocks):
    """The rows of ``train`` packed into blocks and partitioned for training the models in ``fits``.

    Rows are hash-partitioned by content into *shards*, so models do not depend on ids or row order. If the shards
    leave task slots idle, they are replicated into *lanes*, each of which trains a subset of the models.

    If ``max_bins`` is set, values are replaced by their bin indices according to ``edges``. Binning and the ``start``
    callback, which initializes a block's state, both run before the blocks are checkpointed.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        fits: Sequence[Fit],
        max_bins: int | None = None,
        start: Callable[[Block], Block] | None = None,
    ):
        rows = training_rows(train, features, fits)
        self.spark = train.sparkSession
        self.classes, self.edges = run_concurrently(
            self.spark,
            [
                lambda: ClassCounts(rows),
                lambda: (
                    None
                    if max_bins is None
                    else fit_bin_edges(train, features, max_bins)
                ),
            ],
        )
        self.n_rows = self.classes.n_rows

        slots = task_slots(self.spark)
        n_blocks = math.ceil(self.n_rows / BLOCK_ROWS)
        self.lanes = lanes = max(1, min(len(fits), slots // n_blocks))
        min_shards = max(
            min(n_blocks, SHARDS_PER_SLOT * slots),
            min(slots // lanes, self.n_rows // MIN_SHARD_ROWS),
        )
        self.shards = max(math.ceil(n_blocks / MAX_SHARD_BLOCKS), min_shards)
        replicated_df = keyed_by_content(rows).selectExpr(
            "*", f"explode(sequence(0, {lanes - 1})) AS lane"
        )
        if slots < n_blocks and self.shards <= shuffle_partitions(self.spark):
            # At this size, the shuffle that indexes duplicates distributes rows evenly enough to skip a second one.
            sharded_df = replicated_df.coalesce(self.shards)
        else:
            partition_id = F.expr(f"lane * {self.shards} + pmod(key, {self.shards})")
            sharded_df = repartition_and_sort_groups(
                replicated_df.withColumn("part", partition_id),
                lanes * self.shards,
                "part",
                "key",
            )
        pack = partial(
            _pack_blocks,
            block_rows=BLOCK_ROWS,
            lanes=lanes,
            n_fits=len(fits),
            edges=self.edges,
            start=start,
        )
        super().__init__(map_batches(sharded_df, pack, "content binary"), self.shards)

    def update(self, func: Callable[[Block], Block]) -> None:
        """Replace each block with ``func(block)``. Checkpoints the result to keep the lineage short across updates."""
        old_df = self._blocks
        new_df = self.map_blocks(
            lambda block: [serialize_payload(func(block))], "content binary"
        )
        self._blocks = materialize(new_df).persist()
        old_df.unpersist()

    def map_blocks(self, func: Callable[[Block], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the output rows as a DataFrame."""
        return map_batches(
            self._blocks,
            lambda batches: chain.from_iterable(
                map(func, deserialize_payloads(batches))
            ),
            schema,
        )

    def regroup(
        self,
        sender: Callable[[Block], Iterable[tuple[np.ndarray, np.ndarray]]],
        record_dtype: np.dtype,
        receiver: Callable[[int, np.ndarray], Batches],
        schema: str,
        fit_of: Callable[[int], int],
    ) -> DataFrame:
        """Shuffle the records from ``sender`` by key and apply ``receiver`` to each group, which must fit in a task."""
        seconds = self._seconds

        def pack_records(block: Block) -> Batches:
            return (
                pack_records_by_key(keys, records)
                for keys, records in sender(block)
                if len(keys)
            )

        def process_groups(batches: Batches) -> Iterator[tuple]:
            for key, chunks in sorted_groups(batches, "key"):
                yield from (
                    (key, rows)
                    for rows in receiver(key, unpack_records(chunks, record_dtype))
                )

        def process_partition(batches: Batches) -> Batches:
            return (
                rows
                for _, rows in _map_with_timing(
                    process_groups, seconds, fit_of, batches
                )
            )

        shuffled_df = self.map_blocks(
            pack_records, "key long, content binary"
        ).repartition(full_shuffle_partitions(self.spark), "key")
        return map_batches(
            shuffled_df.sortWithinPartitions("key"), process_partition, schema
        )


def _map_and_finalize(
    reporter: BlockMapper, finish: Callable, block: Block
) -> Iterator[tuple[int, Any]]:
    return ((key, finish(key, result)) for key, result in reporter(block))
