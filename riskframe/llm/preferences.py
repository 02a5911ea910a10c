"""Format conversations as preference training pairs: a common prefix as the prompt, and two masked completions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import run_sums, iter_text_slices, struct_of
from riskframe.llm.tokenizer import Tokenizer
from riskframe.operators.joins import look_up
from riskframe.tasks import make_arrow_udf, to_lists

TURNS_PER_PART = 1024
SIDES = ("chosen", "rejected")

_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Format each turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    The two markers are special tokens with the first two ids after the vocabulary. Text is never encoded to these
    ids, even if it contains a literal marker. Loss is computed on the text and end marker of ``trained_role`` turns.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    HEADER_SEGMENTS = 2

    def segments(self, turns: Column) -> Column:
        """Split ``turns`` into ordered segments with ``text``, an optional ``marker`` index and a ``trained`` flag."""

        def make_segment(
            text: Column | str, marker: int | None, trained: Column | bool
        ) -> Column:
            return F.struct(
                F.lit(text).alias("text"),
                F.lit(marker).cast("int").alias("marker"),
                F.lit(trained).alias("trained"),
            )

        def segment_turn(turn: Column) -> Column:
            trained = turn["role"] == self.trained_role
            return F.array(
                make_segment(self.turn_start, 0, False),
                make_segment(F.concat(turn["role"], F.lit("\n")), None, False),
                make_segment(turn["text"], None, trained),
                make_segment(self.turn_end, 1, trained),
                make_segment("\n", None, False),
            )

        return F.flatten(F.transform(turns, segment_turn))


def _render_segments(segments: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Return the text, token ids and loss mask for each list of segments. Tokens never cross segment boundaries."""
    n_segments, (texts, markers, trained) = (
        pc.list_value_length(segments).to_numpy(),
        segments.flatten().flatten(),
    )
    encoded = [tokenizer.encode(batch) for batch in iter_text_slices(texts, 4 << 20)]
    encoded.append(
        pa.array([[tokenizer.size], [tokenizer.size + 1]], pa.list_(pa.int32()))
    )
    ids = pa.concat_arrays(encoded).take(
        pc.coalesce(pc.add(markers, len(texts)), np.arange(len(texts)))
    )
    lengths = pc.list_value_length(ids).to_numpy()
    n_tokens = run_sums(lengths, n_segments)
    return struct_of(
        text=pc.binary_join(to_lists(texts, n_segments), pa.scalar("", texts.type)),
        ids=to_lists(ids.flatten(), n_tokens),
        mask=to_lists(
            pa.array(np.repeat(trained.to_numpy(zero_copy_only=False), lengths)),
            n_tokens,
        ),
    )


def _build_messages(
    turns: DataFrame, side: str, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    message = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.expr(f"greatest(turn, 0) div {int(turns_per_part)}")
    return turns.select("conv_id", part.alias("part"), message.alias(side))


def _find_divergence_points(messages: DataFrame) -> DataFrame:
    """Find the first part where each conversation's sides differ, unless it is the last. Only hashes are shuffled."""
    chosen, rejected = (
        F.sort_array(F.collect_set(F.when(F.isnotnull(side), F.xxhash64(side))))
        for side in SIDES
    )
    parts = messages.groupBy("conv_id", "part").agg(
        (chosen != rejected).alias("differs")
    )
    bounds = parts.groupBy("conv_id").agg(
        F.expr("min(if(differs, part, NULL)) AS fork"), F.max("part").alias("last")
    )
    return bounds.where("fork < last").select(F.struct("conv_id").alias("key"), "fork")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two DataFrames of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation and render them.

    The longest common prefix, ``n_shared_turns`` turns long, is rendered and encoded once as ``prompt`` and
    ``prompt_ids``, and is excluded from the loss. If the next turn has the same role on both sides, the prompt ends
    with that turn's header. The rest of each side is its completion: ``chosen``, ``chosen_ids``, ``chosen_mask``, and
    likewise for ``rejected``. Prompt and completion together always form the full conversation. ``status`` indicates
    whether the pair is usable for training:

    - ``ok``: both completions have a trained token, and the sides diverge at a trained turn.
    - ``identical``: neither side has a completion.
    - ``one_sided``: one side is missing, or ends while the other continues.
    - ``different_prompts``: the sides diverge at a turn that is not trained.
    - ``continued``: a later part of a pair that has already diverged.

    The result has one row per ``conv_id`` and ``part``. Turn numbers below ``turns_per_part`` are in part 0. Longer
    conversations are split across rows so that they are never collected into a single one. Nothing is truncated.

    Input rows are deduplicated. Turns with the same number are ordered by role and text, and turns with a null number
    go last in part 0. A null role becomes ``template.unknown_role``, a null text becomes empty, and null is a valid
    ``conv_id``. Other columns are ignored, and empty input produces empty output.
    """
    sides = (
        _build_messages(turns, side, template, turns_per_part)
        for turns, side in zip((chosen, rejected), SIDES)
    )
    messages = DataFrame.unionByName(*sides, allowMissingColumns=True)
    parts = messages.groupBy("conv_id", "part").agg(
        *(F.sort_array(F.collect_set(side)).alias(side) for side in SIDES)
    )
    parts = look_up(
        parts.withColumn("key", F.struct("conv_id")),
        _find_divergence_points(messages),
        ["key"],
    )

    diverged = F.coalesce(F.col("part") > F.col("fork"), F.lit(False))
    matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    parts = parts.withColumn(
        "shared",
        F.when(diverged, 0).otherwise(F.array_position(matches, False) - 1).cast("int"),
    )
    n_shared = F.col("shared")
    chosen_role, rejected_role = (F.get(side, n_shared)["role"] for side in SIDES)
    status = (
        F.when(diverged, "continued")
        .when(chosen_role.isNull() & rejected_role.isNull(), "identical")
        .when(chosen_role.isNull() | rejected_role.isNull(), "one_sided")
        .when(
            (chosen_role == template.trained_role) & (chosen_role == rejected_role),
            "ok",
        )
        .otherwise("different_prompts")
    )
    n_header_segments = F.when(
        ~diverged & (chosen_role == rejected_role), template.HEADER_SEGMENTS
    ).otherwise(0)
    n_prompt_segments = (
        F.size(template.segments(F.slice("chosen", 1, n_shared))) + n_header_segments
    )
    segmented = parts.select(
        "conv_id",
        "part",
        status.alias("status"),
        n_shared.alias("n_shared_turns"),
        n_prompt_segments.alias("in_prompt"),
        *(template.segments(F.col(side)).alias(side) for side in SIDES),
    )

    schema = "struct<text string, ids array<int>, mask array<boolean>>"
    render_udf = make_arrow_udf(
        chosen.sparkSession,
        lambda segments: _render_segments(segments, tokenizer),
        schema,
    )
    rendered = segmented.withColumns(
        {
            "prompt": render_udf(F.slice("chosen", 1, F.col("in_prompt"))),
            **{
                side: render_udf(F.slice(side, F.col("in_prompt") + 1, F.size(side)))
                for side in SIDES
            },
        }
    )
    return rendered.selectExpr(
        *("conv_id", "part", "status", "n_shared_turns", "prompt.text AS prompt"),
        *(f"{side}.text AS {side}" for side in SIDES),
        "prompt.ids AS prompt_ids",
        *(
            f"{side}.{field} AS {side}_{field}"
            for side in SIDES
            for field in ("ids", "mask")
        ),
    )
