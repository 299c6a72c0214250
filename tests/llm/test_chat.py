"""Tests for conversation reconstruction and formatting. All turns are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargoloom.llm.chat import format_conversations
from cargoloom.llm.chat_template import OTHER_MARKERS, ROLE_MARKERS, ChatTemplate
from tests.compare import physical_plan, collect_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

TEMPLATE = ChatTemplate()
EVENTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "seq": pa.int64(),
        "kind": pa.string(),
        "role": pa.string(),
        "text": pa.string(),
        "message_id": pa.string(),
    }
)
FRAGMENTS = [
    *OTHER_MARKERS,
    *sum(ROLE_MARKERS.values(), ()),
    "<s>",
    "/s>",
    "60",
    "&#38;",
    *"<[&#;\n",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def create_events_df(spark, *events: tuple):
    """Create a DataFrame of events in random order across several partitions. Omitted trailing fields are null."""
    shuffled_events = random.Random(1).sample(events, len(events))
    table = pa.Table.from_pylist(
        [dict(zip(EVENTS.names, event)) for event in shuffled_events], EVENTS
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def turns_by_conversation(parts: list[dict]) -> dict:
    text_by_conv_id = {}
    for part in sorted(parts, key=lambda part: (part["section"], part["part"])):
        text_by_conv_id[part["conv_id"]] = (
            text_by_conv_id.get(part["conv_id"], "") + part["formatted"]
        )
    return {
        conv_id: TEMPLATE.parse(formatted)
        for conv_id, formatted in text_by_conv_id.items()
    }


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(list(ROLE_MARKERS)) | TEXTS, TEXTS)))
def test_render_and_parse_round_trip_arbitrary_turns(turns):
    assert (
        TEMPLATE.parse(
            TEMPLATE.begin + "".join("".join(TEMPLATE.render(*turn)) for turn in turns)
        )
        == turns
    )


def test_ordinary_text_is_not_escaped():
    assert TEMPLATE.escape("a[i] < b && c &amp; <b>") == "a[i] < b && c &amp; <b>"


@pytest.mark.parametrize(
    "markers",
    [("", "!"), ("###", "!"), ("[INST", "[INST!"), ("|x|", "!"), ("[ROLE]", "!")],
)
def test_rejects_ambiguous_control_strings(markers):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(roles={"user": markers})


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events_df = create_events_df(
        spark,
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Wrong "),
        (1, 0, 4, "edit", None, "Hello 📦"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "ha"),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 8, "delta", None, " </"),
        (1, 1, 10, "delta", None, "s>"),
        (1, 2, 11, "message", "user", "Oops"),
        (1, 2, 12, "delete"),
        (1, 2, 13, "delta", None, "late"),
        (1, 1, 14, "thumbs_up", None, "ignored"),
    )
    [row] = collect_records(format_conversations(events_df))
    assert row["formatted"] == "<s>[INST]Hello 📦[/INST][REPLY]haha &#60;/s></s>"
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["haha &#60;/s>"]
    assert row["n_turns"] == 2


def test_handles_nulls_and_ties_as_documented(spark):
    events_df = create_events_df(
        spark,
        (None, 0, 1, "message", "user", "no conversation"),
        (1, None, None, "message", None, None),
        (1, 0, 1, "message", "tool", "second", "b"),
        (1, 0, 1, "message", "user", "first", "a"),
        (1, 1, 2, "delta", None, "b"),
        (1, 1, 2, "delta", None, "a"),
        (1, 1, 2, "message", "assistant", "tied "),
        (2, 0, 1, "delete"),
        (3, 0, 1, None, "user", "no kind"),
    )
    assert turns_by_conversation(collect_records(format_conversations(events_df))) == {
        None: [("user", "no conversation")],
        1: [("", ""), ("user", "first"), ("tool", "second"), ("assistant", "tied ab")],
    }


def test_splits_long_conversation_into_bounded_parts(spark):
    texts = [*EDGE_CASE_TEXTS, *[f"turn {number}" for number in range(3000)]]
    events_df = create_events_df(
        spark,
        *[
            (1, turn, turn, "message", "assistant", text)
            for turn, text in enumerate(texts)
        ],
    )
    parts = collect_records(format_conversations(events_df, part_chars=2000))
    assert turns_by_conversation(parts) == {
        1: [("assistant", text or "") for text in texts]
    }
    assert (
        max(part["n_turns"] for part in parts) <= 256
        and len({part["section"] for part in parts}) == 12
    )
    assert sum(part["formatted"].count("<s>") for part in parts) == 1


def test_handles_empty_input_and_uses_single_shuffle(spark):
    formatted_df = format_conversations(spark.createDataFrame(EVENTS.empty_table()))
    assert values(formatted_df) == []
    assert (
        physical_plan(
            format_conversations(create_events_df(spark, (1, 0, 1, "message")))
        ).count("hashpartitioning")
        == 1
    )
