"""Tests for chat formatting. All chat turns are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriesflow.llm.chat_format import (
    SPECIAL_TOKENS,
    TOKENS_PER_PART,
    TURNS_PER_BLOCK,
    ChatTemplate,
    format_conversations,
)
from seriesflow.llm.queries import CONVERSATIONS_SCHEMA
from seriesflow.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *SPECIAL_TOKENS,
    *"\\<>/ \n😀",
    "turn>",
    "<\\turn>",
    "<|endoftext|>",
    "assistant",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def template(byte_tokenizer):
    return ChatTemplate(byte_tokenizer)


def format_turns(spark, template, turns, **options):
    turns_df = create_local_df(spark, turns, CONVERSATIONS_SCHEMA).withColumn(
        "block", F.lit("extra")
    )
    parts_df = format_conversations(turns_df.repartition(3), template, **options)
    return parts_df.orderBy("conv_id", "block", "part").collect()


def decode_turns(template, part):
    return template.parse(template.render(np.array(part.input_ids)))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.just("assistant") | adversarial_texts, adversarial_texts),
        min_size=1,
    )
)
def test_turns_round_trip_without_special_token_injection(template, turns):
    ids, mask, _ = template.assemble(*map(pa.array, zip(*turns)))
    text = template.render(ids)
    assert template.parse(text) == turns
    assert [text.count(token) for token in SPECIAL_TOKENS] == [len(turns)] * 3
    assert (ids >= template.turn_id - 1).sum() == 3 * len(turns)
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert template.unescape(template.render(ids[mask])) == assistant_text


def test_loss_mask_can_include_end_of_turn_token(byte_tokenizer):
    template = ChatTemplate(byte_tokenizer, trained_roles=["tool"], train_on_end=True)
    ids, mask, _ = template.assemble(
        pa.array(["user", "tool", "tool"]), pa.array(["a", "b", ""])
    )
    assert template.render(ids[mask]) == "b</turn></turn>"


def test_sorts_turns_and_preserves_edge_case_rows(spark, template):
    turns = [
        *[(1, index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)],
        *[(2, 10**9, "user", text) for text in "baa"],
        (2, None, "user", "last"),
        (2, 0, None, "first"),
        (None, 0, "user", "stray"),
    ]
    parts = format_turns(spark, template, turns)
    assert [(part.conv_id, decode_turns(template, part)) for part in parts] == [
        (None, [("user", "stray")]),
        (1, [("assistant", text or "") for text in EDGE_CASE_TEXTS]),
        (
            2,
            [
                ("", "first"),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("user", "last"),
            ],
        ),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_splits_long_conversation_into_bounded_parts_without_losing_turns(
    spark, template
):
    turns = [(1, index, "user", f"turn {index}") for index in range(3_000)]
    turns += [(1, 3_000, "user", "again")] * 2_000 + [(2, 0, "user", "short")]
    parts = format_turns(spark, template, turns, part_tokens=1_000)
    assert {part.block for part in parts} == set(range(5))
    assert max(len(part.input_ids) for part in parts) < 1_010
    assert [turn for part in parts for turn in decode_turns(template, part)] == [
        t[2:] for t in turns
    ]


def test_only_unsplit_conversations_are_flagged_as_whole(spark, template):
    turns = [(1, index, "user", "") for index in range(TURNS_PER_BLOCK)]
    turns += [(2, index, "user", "") for index in range(TURNS_PER_BLOCK + 1)]
    turns += [(3, index, "user", " a" * TOKENS_PER_PART) for index in range(2)]
    turns += [(4, 0, "user", " a" * TOKENS_PER_PART)]
    assert [part[:4] for part in format_turns(spark, template, turns)] == [
        (1, 0, 0, True),
        *[(2, block, 0, False) for block in (0, 1)],
        *[(3, 0, part, False) for part in (0, 1)],
        (4, 0, 0, True),
    ]


def test_empty_input_returns_no_rows(spark, template):
    assert format_turns(spark, template, []) == []
