from itertools import compress, takewhile
from random import Random

import pytest
from pyspark.sql import functions as F

from chartferry.llm import jobs
from chartferry.llm.preferences import ChatTemplate, format_pairs, format_preferences
from tests.support import make_df, get_physical_plan, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("[", "]")
START, END = 50256, 50257

# Synthetic chat turns.
ASK = ("user", "Is it raining?")
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")
PAIRS = {
    1: ([("system", "Be brief."), ASK, YES], [("system", "Be brief."), ASK, NO]),
    2: (
        [ASK, YES, ASK, YES, ("user", "Sure?"), NO],
        [ASK, YES, ASK, NO, ("user", "Sure?"), NO],
    ),
    3: ([ASK, YES], [ASK, YES]),
    4: ([ASK, YES], []),
    5: ([ASK, YES], [("user", "Is it dry?"), YES]),
    6: ([ASK, YES], [ASK]),
    7: ([(None, None), ("assistant", "] [user")], [(None, ""), ("assistant", None)]),
    8: (
        [ASK, YES] * 2000 + [ASK, ("assistant", "very " * 100_000)],
        [ASK, YES] * 2000 + [ASK, NO],
    ),
}


@pytest.fixture(scope="module")
def examples(spark, tokenizer):
    chosen = [
        (conv_id, n, *turn)
        for conv_id, pair in PAIRS.items()
        for n, turn in enumerate(pair[0])
    ]
    rejected = [
        (conv_id, 5 * n, *turn)
        for conv_id, pair in PAIRS.items()
        for n, turn in enumerate(pair[1])
    ]
    chosen += [chosen[0], (None, 0, *ASK), (9, None, *YES)]
    chosen += [(9, 0, "user", "b"), (9, 0, "user", "a")]
    rejected += [(9, 0, "user", "a"), (9, 1, "user", "b"), (9, 2, *NO)]
    conflicting_columns = {"side": F.lit(1), "prompt": F.lit(2), "chosen": F.lit(3)}
    input_dfs = [
        make_df(spark, TURNS_SCHEMA, rows[::-1]).withColumns(conflicting_columns)
        for rows in (chosen, rejected)
    ]
    return {
        row.conv_id: row
        for row in format_preferences(*input_dfs, tokenizer, TEMPLATE).collect()
    }


def decode_tokens(token_ids, tokenizer):
    return b"".join(
        map([*tokenizer.tokens, b"[", b"]"].__getitem__, token_ids)
    ).decode()


def test_shared_turns_are_rendered_once(examples):
    assert examples[1].prompt == "[system\nBe brief.]\n[user\nIs it raining?]\n"
    assert examples[1].chosen == "[assistant\nYes.]\n"
    assert examples[1].rejected == "[assistant\nNo.]\n"


def test_reports_status_and_common_prefix_length_per_pair(examples):
    assert {
        conv_id: (row.status, row.shared_turns) for conv_id, row in examples.items()
    } == {
        1: ("ok", 2),
        2: ("ok", 3),
        3: ("identical", 2),
        4: ("unpaired", 0),
        5: ("no_prompt", 0),
        6: ("not_a_reply", 1),
        7: ("ok", 1),
        8: ("ok", 4001),
        9: ("ok", 2),
    }


def test_token_ids_decode_to_rendered_text(examples, tokenizer):
    for row in examples.values():
        for column in ("prompt", "chosen", "rejected"):
            assert decode_tokens(row[f"{column}_ids"], tokenizer) == row[column]
        assert len(row.chosen_mask) == len(row.chosen_ids)
        assert len(row.rejected_mask) == len(row.rejected_ids)


def test_loss_mask_selects_only_assistant_replies_and_end_tokens(examples, tokenizer):
    row = examples[2]
    assert (
        decode_tokens(compress(row.chosen_ids, row.chosen_mask), tokenizer)
        == "Yes.]No.]"
    )
    assert (
        decode_tokens(compress(row.rejected_ids, row.rejected_mask), tokenizer)
        == "No.]No.]"
    )


def test_fills_nulls_and_encodes_literal_markers_as_text(examples):
    row = examples[7]
    assert (row.prompt, row.rejected) == ("[unknown\n]\n", "[assistant\n]\n")
    assert (row.chosen_ids.count(START), row.chosen_ids.count(END)) == (1, 1)


def test_empty_input_produces_no_examples(spark, tokenizer):
    empty_df = make_df(spark, TURNS_SCHEMA, [])
    assert format_preferences(empty_df, empty_df, tokenizer).count() == 0


def test_format_pairs_does_not_shuffle(spark, tokenizer):
    turns_type = "array<struct<role: string, text: string>>"
    rows = [(1, [ASK, YES], [ASK, NO], "x")] * 2
    rows += [
        (None, None, [ASK], "x"),
        (3, [None, YES], [(None, None), NO], None),
        (4, [], [], ""),
    ]
    pairs_df = make_df(
        spark,
        f"conv_id long, chosen {turns_type}, rejected {turns_type}, status string",
        rows,
    )
    result_df = format_pairs(pairs_df, tokenizer, TEMPLATE)
    assert "Exchange" not in get_physical_plan(result_df)
    assert rows_of(result_df.select("conv_id", "status", "prompt", "rejected")) == [
        *[(1, "ok", "[user\nIs it raining?]\n", "[assistant\nNo.]\n")] * 2,
        (None, "unpaired", "", "[user\nIs it raining?]\n"),
        (3, "ok", "[unknown\n]\n", "[assistant\nNo.]\n"),
        (4, "unpaired", "", ""),
    ]


def test_job_matches_reference_formatting_on_random_pairs(
    spark, merging_encoder, tmp_path
):
    def render_reference(turns):
        text = ""
        token_ids = []
        mask = []
        encode = merging_encoder.encode_ordinary
        for role, content in turns:
            text += f"<|im_start|>{role}\n{content}<|im_end|>\n"
            header_ids = [START, *encode(role + "\n")]
            body_ids = [*encode(content), END]
            token_ids += header_ids + body_ids + encode("\n")
            mask += (
                [False] * len(header_ids)
                + [role == "assistant"] * len(body_ids)
                + [False]
            )
        return text, token_ids, mask

    rng = Random(0)
    turns = [ASK, YES, NO, ("system", ""), ("assistant", " é\n")]
    prefixes = [rng.choices(turns, k=rng.randrange(4)) for _ in range(150)]
    pairs = [
        [prefix + rng.choices(turns, k=rng.randint(1, 3)) for _ in "ab"]
        for prefix in prefixes
    ]
    for side, table in enumerate(["conversations", "rejected_conversations"]):
        rows = [
            (i, n, *turn)
            for i, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        make_df(spark, TURNS_SCHEMA, rows[::-1]).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    actual_rows = sorted(jobs.preference_examples(spark, tmp_path).collect())
    for row, (chosen, rejected) in zip(actual_rows, pairs, strict=True):
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        assert (row.prompt, row.prompt_ids) == render_reference(chosen[:prefix_len])[:2]
        assert (row.chosen, row.chosen_ids, row.chosen_mask) == render_reference(
            chosen[prefix_len:]
        )
        assert (row.rejected, row.rejected_ids, row.rejected_mask) == render_reference(
            rejected[prefix_len:]
        )
