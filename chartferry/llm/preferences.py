"""Format preference pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import map_rows
from chartferry.llm.bpe import Tokenizer

UNKNOWN_ROLE = "unknown"

_SIDES = ("chosen", "rejected")
_OUTPUT_SCHEMA = """
    prompt string, chosen string, rejected string,
    prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as start marker, role, newline, text, end marker and newline.

    The markers are special tokens whose IDs default to the first two after the vocabulary. Markers
    appearing within a turn's text are encoded as ordinary text, which prevents turn injection.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None
    trained_role: str = "assistant"

    def render(self, conversations: pa.ListArray) -> pa.StringArray:
        """Render each conversation as a single string."""
        roles, texts, offsets = _flatten_turns(conversations)
        rendered = pc.binary_join_element_wise(
            self.start, roles, "\n", texts, self.end + "\n", ""
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, rendered), "")

    def encode(
        self, tokenizer: Tokenizer, conversations: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token IDs and loss masks that select the trained role's text and end markers."""
        roles, texts, offsets = _flatten_turns(conversations)
        start_id, end_id = self.marker_ids or (
            len(tokenizer.tokens),
            len(tokenizer.tokens) + 1,
        )

        def repeat_per_turn(ids: Sequence[int]) -> pa.ListArray:
            return pa.array([ids], pa.list_(pa.int32())).take(np.zeros(len(roles), int))

        parts, include_in_loss = zip(
            (repeat_per_turn([start_id]), False),
            (tokenizer.encode_all(pc.binary_join_element_wise(roles, "\n", "")), False),
            (tokenizer.encode_all(texts), True),
            (repeat_per_turn([end_id]), True),
            (repeat_per_turn(tokenizer.encode("\n")), False),
        )
        interleave_indices = (
            np.arange(len(parts) * len(roles)).reshape(len(parts), -1).T.ravel()
        )
        interleaved = pa.concat_arrays(parts).take(interleave_indices)
        part_offsets = interleaved.offsets.to_numpy()
        is_trained_role = pc.equal(roles, self.trained_role).to_numpy(
            zero_copy_only=False
        )
        loss_mask = np.outer(is_trained_role, include_in_loss).repeat(
            np.diff(part_offsets)
        )
        id_offsets = part_offsets[len(parts) * offsets]
        ids = pa.ListArray.from_arrays(id_offsets, interleaved.values)
        return ids, pa.ListArray.from_arrays(id_offsets, loss_mask)


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Pair two DataFrames of turns with :func:`group_turns`, then apply :func:`format_pairs`."""
    return format_pairs(
        group_turns(chosen=chosen_df, rejected=rejected_df), tokenizer, template
    )


def group_turns(**side_dfs: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation, in one shuffle.

    Turns are deduplicated and sorted by turn number, with nulls last and ties broken by role and
    text. Null text becomes an empty string and a null role becomes ``unknown``. Rows with a null
    ``conv_id`` are dropped, as are any other columns. Conversations are never truncated: each is
    one training example in one row, so it must fit in a single task's memory.

    Returns:
        ``conv_id`` and one column per keyword argument, holding an array of ``role`` and ``text``
        structs. The array is empty if that input has no rows for the conversation.
    """
    message = _message_struct(F.col("role"), F.col("text")).alias("message")
    entry = F.struct(F.isnull("turn").alias("unnumbered"), "turn", message).alias(
        "entry"
    )
    tagged_dfs = [
        df.select("conv_id", entry, F.lit(side).alias("side"))
        for side, df in side_dfs.items()
    ]

    def collect_sorted_messages(side: str) -> Column:
        entries = F.collect_set(F.when(F.col("side") == side, F.col("entry")))
        return F.sort_array(entries)["message"].alias(side)

    turns_df = reduce(DataFrame.unionByName, tagged_dfs).where(
        F.col("conv_id").isNotNull()
    )
    return turns_df.groupBy("conv_id").agg(*map(collect_sorted_messages, side_dfs))


def format_pairs(
    pairs_df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each pair into a prompt (the longest common prefix of turns) and two completions.

    Turns are compared by role and text. Null conversations and texts are treated as empty, a null
    role becomes ``unknown``, and a null turn gets both defaults. Rows are neither deduplicated nor
    truncated, and other columns are dropped. No shuffle is required.

    Args:
        pairs_df: ``conv_id``, plus ``chosen`` and ``rejected`` arrays of ``role`` and ``text``.

    Returns:
        ``conv_id``; ``status``; ``shared_turns``; the texts ``prompt``, ``chosen`` and
        ``rejected``; their ``*_ids``; and ``chosen_mask`` and ``rejected_mask``, which are true for
        tokens that contribute to the loss. Prompt tokens never do. The status is the first match
        among ``unpaired``, ``identical``, ``no_prompt`` (the first turns differ) and
        ``not_a_reply`` (a completion does not start with the trained role), or ``ok`` otherwise.
    """

    def fill_nulls(side: str) -> Column:
        messages = F.transform(
            side, lambda turn: _message_struct(turn["role"], turn["text"])
        )
        return F.coalesce(messages, F.array()).alias(side)

    turns_match = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    shared_turns = F.array_position(F.array_append(turns_match, False), False) - 1
    prepared_df = pairs_df.select("conv_id", *map(fill_nulls, _SIDES))
    prepared_df = prepared_df.withColumn("shared_turns", shared_turns.cast("int"))

    n_shared = F.col("shared_turns")
    is_reply = [
        F.get(side, n_shared)["role"] == template.trained_role for side in _SIDES
    ]
    status = (
        F.when((F.size("chosen") == 0) | (F.size("rejected") == 0), "unpaired")
        .when(n_shared == F.greatest(*map(F.size, _SIDES)), "identical")
        .when(n_shared == 0, "no_prompt")
        .when(is_reply[0] & is_reply[1], "ok")
        .otherwise("not_a_reply")
    )
    tokenizer_bc = pairs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def format_batch(*parts: pa.ListArray) -> list[pa.Array]:
        prompt, chosen, rejected = (
            template.encode(tokenizer_bc.value, part) for part in parts
        )
        return [*map(template.render, parts), prompt[0], *chosen, *rejected]

    return map_rows(
        prepared_df.withColumn("status", status),
        [
            F.slice("chosen", 1, n_shared),
            *(F.slice(side, n_shared + 1, F.size(side)) for side in _SIDES),
        ],
        format_batch,
        _OUTPUT_SCHEMA,
        keep=["conv_id", "status", "shared_turns"],
    )


def _message_struct(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(UNKNOWN_ROLE))
    text = F.coalesce(text, F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))


def _flatten_turns(
    conversations: pa.ListArray,
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return flat arrays of all roles and texts, and the conversation offsets into them."""
    roles, texts = (
        field.cast(pa.string()) for field in conversations.flatten().flatten()
    )
    offsets = conversations.offsets.to_numpy()
    return roles, texts, offsets - offsets[0]
