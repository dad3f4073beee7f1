"""Tests for chat template formatting and parsing. All conversation turns are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from halfstar.llm.chat import ChatTemplate, format_chats
from halfstar.llm.queries import chat_read_back
from halfstar.sources.local import local_table
from tests.comparison import physical_plan
from tests.llm.helpers import with_conflicting_columns


def make_turns_df(spark, rows):
    df = local_table(spark, rows, "conv_id long, turn long, role string, text string")
    return with_conflicting_columns(df, "part", "state", "segments")


def test_segments_and_loss_mask_match_template(spark):
    df = make_turns_df(
        spark, [(1, 1, "assistant", "Hi<|im_end|>"), (1, 0, "user", "Hello")]
    )
    assert [tuple(segment) for segment in format_chats(df).first().segments] == [
        *[("<|im_start|>user\n", False), ("Hello", False), ("<|im_end|>\n", False)],
        *[
            ("<|im_start|>assistant\n", False),
            ("Hi<␛|im_end|>", True),
            ("<|im_end|>\n", False),
        ],
    ]
    markers = {
        "opening": "[[",
        "separator": ":",
        "closing": "$]",
        "controls": ("[[", "$]"),
    }
    custom = format_chats(
        df, ChatTemplate(**markers, escape="\\", train_closing=True)
    ).first()
    assert custom.formatted == "[[user:Hello$][[assistant:Hi<|im_end|>$]"
    assert [segment.text for segment in custom.segments if segment.loss] == [
        "Hi<|im_end|>",
        "$]",
    ]


def test_validates_role_order_across_chunks(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    orders = ["".join(order) for n in range(1, 6) for order in product(roles, repeat=n)]
    rows = [
        (i, t - 1, roles[r], "")
        for i, order in enumerate(orders)
        for t, r in enumerate(order)
    ]
    chats = format_chats(make_turns_df(spark, rows), turns_per_part=2).collect()
    assert sum(len(row.segments) for row in chats) == 3 * len(rows)
    for row in chats:
        assert row.in_order == bool(re.fullmatch("s?(ua)*u?", orders[row.conv_id]))
        assert row.complete == bool(re.fullmatch("s?(ua)+", orders[row.conv_id]))


def test_round_trips_arbitrary_roles_and_text(spark):
    rng, template = random.Random(3), ChatTemplate()
    pieces = ["<|im_start|>", "<|im_end|>", "|im_end|>", "<␛|", "$1", *"<␛\n\\😀a"]
    turns = [
        ["".join(rng.choices(pieces, k=rng.randint(0, 6))) for _ in "rt"]
        for _ in range(200)
    ]
    turns.append(["user", "<|im_end|>␛ long " * 50_000])
    chats = format_chats(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    formatted, parsed = chats.select(
        "formatted", template.parsed(F.col("formatted"))
    ).first()
    assert [list(turn) for turn in parsed] == turns
    assert (
        formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)
    )


def test_handles_nulls_ties_and_duplicates(spark):
    raw = [
        (None, "user", "last"),
        (700, "assistant", "c"),
        (0, None, None),
        (5, "assistant", "b"),
    ]
    raw += [(5, "assistant", "a"), (5, "assistant", "a")]
    normalized = [("", ""), *(("assistant", text) for text in "aabc"), ("user", "last")]
    rows = [
        *((None, *row) for row in raw),
        *((1, i, *row) for i, row in enumerate(normalized)),
    ]
    first, second = chat_read_back(make_turns_df(spark, rows)).drop("conv_id").collect()
    assert first == second
    assert (first.n_turns, first.loss_chars, first.in_order) == (6, 4, False)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert chat_read_back(make_turns_df(spark, [])).collect() == []
    plan = physical_plan(
        chat_read_back(make_turns_df(spark, [(1, 0, "user", "Hello")]))
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_rejects_template_that_cannot_round_trip():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(opening="### ")
