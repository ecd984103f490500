"""Deduplicate chat logs and render them for training.

A chat service logs the full history with every request, so one chat appears as many
conversations, each a prefix of the next. Rolling hashes over the turns identify these snapshots,
and an anti-join keeps only the conversations that no other one extends. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    row_number,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from edulake.scratch import materialize

# Maximum turn numbers per part, which limits how much of a conversation a task holds at once.
TURNS_PER_PART = 4096

_PART_KEYS = ["conv_id", "segment"]
_HASH_COLUMNS = ["hash_0", "hash_1"]
_END_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text (ChatML by default), and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is dropped if its roles and texts are a prefix of a longer one, regardless of turn
    numbering. Among identical conversations, the smallest id is kept. Returns ``conv_id``, ``part``,
    ``n_turns``, ``text`` and ``trained_spans``: the zero-based ``start`` and ``end`` code point offsets
    of each text from the trained role, including its end marker. Each conversation produces one row
    with ``part`` 0, plus further parts if its turn numbers cross a multiple of ``turns_per_part``.

    Rows with a null ``conv_id`` are dropped, and duplicate rows count once. Null text is treated as
    empty, and a null role defaults to ``template.unknown_role``. A turn with a null number sorts last
    in the part whose turn range starts at 0. Distinct turns with the same number are all kept, ordered
    deterministically by content. Other columns are ignored.
    """
    role = coalesce("role", lit(template.unknown_role))
    text = coalesce("text", lit(""))
    turn_number = col("turn").cast("long")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(call_function("div", turn_number, lit(turns_per_part)), lit(0)).alias(
            "segment"
        ),
        coalesce(turn_number, lit(_END_TURN_SENTINEL)).alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    parts = (
        turns.join(_find_maximal_parts(turns), _PART_KEYS)
        .groupBy(*_PART_KEYS, "part")
        .agg(
            array_sort(
                collect_set(struct("turn", F.hex("digest"), "role", "text"))
            ).alias("turns")
        )
    )
    return parts.select("conv_id", "part", *_render_turns(col("turns"), template))


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return the numbered parts of the conversations to keep. Shuffles digests rather than text."""
    distinct_turns = turns.select(*_PART_KEYS, "turn", "digest").distinct()
    numbered = _with_running_totals(
        distinct_turns.withColumn("turns", lit(1)), ["turns"], F.sum, add
    )

    # A prefix's 128-bit hash is the previous prefix's hash XOR the hash of the next turn and its position.
    turn_hashes = {
        name: xxhash64(lit(name), "turns_before", "digest") for name in _HASH_COLUMNS
    }
    hashed = materialize(numbered).withColumns(turn_hashes)
    rolling_hashes = _with_running_totals(
        hashed, _HASH_COLUMNS, bit_xor, Column.bitwiseXOR
    )
    prefix_hashes = rolling_hashes.select(
        *[col(f"{name}_before").alias(name) for name in _HASH_COLUMNS]
    ).distinct()

    conv_hashes = hashed.groupBy("conv_id").agg(
        *[bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    )
    maximal = (
        conv_hashes.groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(prefix_hashes, _HASH_COLUMNS, "left_anti")
    )
    parts = hashed.select(*_PART_KEYS).distinct().join(maximal, "conv_id", "left_semi")
    return parts.withColumn(
        "part", row_number().over(Window.partitionBy("conv_id").orderBy("segment")) - 1
    )


def _with_running_totals(
    turns: DataFrame,
    columns: list[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``<name>_before`` for each column: its aggregate over the conversation's preceding turns.

    One window runs over the turns within a part and another over the per-part totals, so that even
    a very long conversation is distributed across tasks.
    """

    def agg_preceding(name: str, partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(agg_func(name).over(window), lit(0))

    part_totals = turns.groupBy(*_PART_KEYS).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    prior_totals = part_totals.select(
        *_PART_KEYS,
        *[
            agg_preceding(name, ["conv_id"], "segment").alias(f"{name}_before")
            for name in columns
        ],
    )
    within_part = turns.withColumns(
        {
            f"{name}_within": agg_preceding(name, _PART_KEYS, "turn", "digest")
            for name in columns
        }
    )
    return (
        within_part.join(prior_totals, _PART_KEYS)
        .withColumns(
            {
                f"{name}_before": combine(col(f"{name}_before"), col(f"{name}_within"))
                for name in columns
            }
        )
        .drop(*[f"{name}_within" for name in columns])
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.end_of_turn))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(render_body(turn))
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return [
        size(turns).alias("n_turns"),
        array_join(
            transform(
                turns, lambda turn: concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        aggregate(turns, initial, accumulate_spans)["spans"].alias("trained_spans"),
    ]
