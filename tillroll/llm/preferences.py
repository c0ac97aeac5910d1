"""Build preference training examples from pairs of chosen and rejected conversations.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, in which only the assistant's tokens contribute to the loss.
"""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.words import sanitize_text

SIDES = ("chosen", "rejected")
_SEGMENTS_PER_CALL = 256


class ChatTemplate(NamedTuple):
    """The format of a turn: ``before_role + role + after_role + text + after_text``."""

    before_role: str
    after_role: str
    after_text: str
    trained_role: str = "assistant"
    missing_role: str = "unknown"


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_row: int = 4096,
) -> DataFrame:
    """Build preference pairs from two DataFrames of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, ``part``, ``prompt_turns``, the rendered ``prompt``, ``chosen`` and
    ``rejected`` texts, and a ``_segments`` column per side: the same text split into segments, with
    a ``trained`` flag on those included in the loss. The prompt plus a completion is that side's
    full conversation. ``is_usable`` is true if both sides have a trained segment, so it is false
    for identical conversations and for those missing from one input.

    ``part`` is 0 unless turn numbers reach ``turns_per_row``. Such conversations span multiple
    rows, whose texts can be concatenated in ``part`` order.

    Turns match if their number, role and text are equal. Duplicate rows are dropped. Turns with the
    same number are sorted by role and text, and null turn numbers sort first. A null text is
    treated as empty, a null role defaults to the template's ``missing_role``, and a null
    ``conv_id`` is a regular key. Texts may have any length, other columns are ignored, and empty
    inputs return no rows.
    """
    turns_df = _format_turns(chosen_df, "chosen", template, turns_per_row).union(
        _format_turns(rejected_df, "rejected", template, turns_per_row)
    )
    parts_df = turns_df.groupBy("key").agg(
        *(
            F.sort_array(
                F.collect_set(F.when(F.col("side") == side, F.col("turn")))
            ).alias(side)
            for side in SIDES
        )
    )

    turn_matches = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    first_diff = F.array_position(turn_matches, False).cast("int")
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    has_diverged = F.bool_or(first_diff > 0).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prompt_turns = (
        F.when(F.col("has_forked"), 0)
        .when(first_diff > 0, first_diff - 1)
        .otherwise(F.size("chosen"))
    )
    split_df = parts_df.join(
        parts_df.select("key", has_diverged.alias("has_forked")), "key"
    ).withColumn("prompt_turns", prompt_turns)

    def render_completion(side: str) -> Column:
        return _segments(
            F.slice(side, F.col("prompt_turns") + 1, F.size(side)), template
        )

    rendered_df = split_df.select(
        "key.*",
        "prompt_turns",
        _segments(F.slice("chosen", 1, "prompt_turns"), template).alias(
            "prompt_segments"
        ),
        *(render_completion(side).alias(f"{side}_segments") for side in SIDES),
    )
    has_trained_segment = [
        F.array_contains(f"{side}_segments.trained", True) for side in SIDES
    ]
    return rendered_df.select(
        "conv_id",
        "part",
        "prompt_turns",
        *(
            F.array_join(f"{name}_segments.text", "").alias(name)
            for name in ("prompt", *SIDES)
        ),
        *(f"{side}_segments" for side in SIDES),
        (has_trained_segment[0] & has_trained_segment[1]).alias("is_usable"),
    )


def tokenize_preferences(examples_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prompt_ids``, plus token IDs (``_ids``) and a loss mask (``_mask``) for each side.

    Segments are encoded separately so that no token spans a loss mask boundary.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            encoded = [
                _encode_segments(tokenizer, segments) for segments in batch.flatten()
            ]
            yield pa.StructArray.from_arrays(encoded, ["prompt", *SIDES])

    prompt = F.array(
        F.struct(F.col("prompt").alias("text"), F.lit(False).alias("trained"))
    )
    schema = "struct<ids: array<int>, mask: array<boolean>>"
    encode_udf = F.arrow_udf(
        encode, ", ".join(f"{name} {schema}" for name in ("prompt", *SIDES))
    )
    segments = F.struct(prompt, *(f"{side}_segments" for side in SIDES))
    outputs = [
        ("prompt", "ids"),
        *((side, field) for side in SIDES for field in ("ids", "mask")),
    ]
    return examples_df.select(
        F.struct("*").alias("row"), encode_udf(segments).alias("tokens")
    ).select(
        "row.*",
        *(
            F.col("tokens")[name][field].alias(f"{name}_{field}")
            for name, field in outputs
        ),
    )


def _format_turns(
    df: DataFrame, side: str, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    number = F.col("turn").cast("long")
    part = F.floor(F.greatest(number, F.lit(0)) / turns_per_row)
    role = F.coalesce(F.make_valid_utf8("role"), F.lit(template.missing_role))
    turn = F.struct(
        number.alias("number"), role.alias("role"), sanitize_text("text").alias("text")
    )
    key = F.struct("conv_id", part.alias("part"))
    return df.select(key.alias("key"), F.lit(side).alias("side"), turn.alias("turn"))


def _segments(turns: Column, template: ChatTemplate) -> Column:
    """Render two segments per turn: the role header (always masked) and the text plus suffix."""

    def build_segment(is_trained: Column, *parts: Column) -> Column:
        return F.struct(F.concat(*parts).alias("text"), is_trained.alias("trained"))

    def render_turn(turn: Column) -> Column:
        role = turn["role"]
        return F.array(
            build_segment(
                F.lit(False),
                F.lit(template.before_role),
                role,
                F.lit(template.after_role),
            ),
            build_segment(
                role == template.trained_role, turn["text"], F.lit(template.after_text)
            ),
        )

    return F.flatten(F.transform(turns, render_turn))


def _encode_segments(tokenizer: Tokenizer, segments: pa.ListArray) -> pa.StructArray:
    texts, is_trained = segments.flatten().flatten()
    ids = [np.zeros(0, np.int32)]
    for start in range(0, len(texts), _SEGMENTS_PER_CALL):
        batch = texts[start : start + _SEGMENTS_PER_CALL].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ids.extend(np.array(encoding.ids, np.int32) for encoding in encodings)
    lengths = np.array([len(segment_ids) for segment_ids in ids[1:]], np.int64)
    offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets(segments.value_lengths().to_numpy())
    ]
    columns = np.concatenate(ids), np.repeat(
        is_trained.to_numpy(zero_copy_only=False), lengths
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])
