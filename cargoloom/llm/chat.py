"""Reconstruct conversations from a chat service's event log and format them for training.

Each event has a `conv_id`, the `turn` and `message_id` of the message it applies to, a log sequence
number `seq`, a `kind`, a `role` and a `text`. The event kinds are:

    message      post the message with this text, which is empty if the content will be streamed
    delta        append this text to the message
    edit         replace the entire message with this text
    regenerate   discard the current attempt and start a new one with this text
    delete       mark the message as deleted until it is posted, edited or regenerated again
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.chat_template import ChatTemplate
from cargoloom.llm.workers import chunk_by_size, map_batches

MESSAGE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_CHARS_PER_BATCH = 2**21


class _Event(NamedTuple):
    conv_id: int | None
    section: int
    turn: int | None
    message_id: str | None
    seq: int | None
    kind: str
    role: str | None
    text: str | None


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_section: int = 256,
    part_chars: int = 2**20,
) -> DataFrame:
    """Render each conversation's final messages as `formatted` text, with `n_turns` and `loss_spans`.

    Loss spans are code point offsets that cover only the escaped text of `trained_roles`. The log is shuffled
    once and processed as a stream. Each conversation produces one row unless it is very long: each range of
    `turns_per_section` turn numbers forms a `section` that can be processed by a separate task, and a section is
    split at turn boundaries into parts of about `part_chars` characters. Concatenating rows by `section` and `part`
    gives the full conversation, which starts with the template's begin marker if section 0 has a message.

    Messages are ordered by `turn` and `message_id`, and their events by `seq`, with nulls first. Ties are broken
    by the order of `KINDS`, then by role and text. Redelivered events are deduplicated and unknown kinds are
    dropped. A message takes its last non-empty role, defaulting to the empty string, and null text is treated as
    empty. Events with a null `conv_id` form one conversation. Conversations with no remaining messages are omitted.
    """
    turn = F.col("turn").cast("long")
    normalized_events = events.filter(F.col("kind").isin(*KINDS)).select(
        F.col("conv_id").cast("long"),
        F.floor(F.greatest(turn, F.lit(0)) / turns_per_section).alias("section"),
        turn,
        F.col("message_id").cast("string"),
        F.col("seq").cast("long"),
        "kind",
        *[
            F.make_valid_utf8(F.col(name).cast("string")).alias(name)
            for name in ("role", "text")
        ],
    )
    precedence = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sorted_events = normalized_events.repartition(
        "conv_id", "section"
    ).sortWithinPartitions(
        "conv_id", "section", "turn", "message_id", "seq", precedence, "role", "text"
    )
    render = partial(
        _render_parts,
        template=template,
        trained_roles=frozenset(trained_roles),
        part_chars=part_chars,
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        event_stream = (
            _Event(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for parts in chunk_by_size(
            render(event_stream), lambda part: len(part["formatted"]), _CHARS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)

    return map_batches(sorted_events, format_partition, _PARTS_SCHEMA)


def _render_parts(
    events: Iterable[_Event],
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_chars: int,
) -> Iterator[dict]:
    for (conv_id, section), section_events in groupby(
        events, attrgetter("conv_id", "section")
    ):
        turns = (
            (role, template.render(role, text))
            for role, text in _resolve_messages(section_events)
        )
        for part, chunk in enumerate(
            chunk_by_size(turns, lambda turn: sum(map(len, turn[1])), part_chars)
        ):
            fragments = [template.begin if section == part == 0 else ""]
            length, spans = len(fragments[0]), []
            for role, (prefix, text, suffix) in chunk:
                start = length + len(prefix)
                if role in trained_roles:
                    spans.append({"start": start, "end": start + len(text)})
                fragments += prefix, text, suffix
                length = start + len(text) + len(suffix)
            yield dict(
                zip(
                    _PARTS_SCHEMA.names,
                    (conv_id, section, part, len(chunk), "".join(fragments), spans),
                )
            )


def _resolve_messages(events: Iterable[_Event]) -> Iterator[tuple[str, str]]:
    for _, message_events in groupby(events, attrgetter("turn", "message_id")):
        role, fragments, is_deleted = "", [], False
        for event, _ in groupby(message_events):
            role = event.role or role
            if event.kind == DELTA:
                fragments.append(event.text or "")
            else:
                fragments = [event.text or ""]
                is_deleted = event.kind == DELETE
        if not is_deleted:
            yield role, "".join(fragments)
