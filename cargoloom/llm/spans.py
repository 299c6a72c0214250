"""Finding, merging and replacing stretches of a text with SQL functions alone.

A span is a struct with a `kind`, a `start` and an exclusive `end`, counted in code points from zero.
The work grows with the text's length plus m log m for m spans, never with their product.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoloom.llm.columns import let, prefix_scan


class Detector(NamedTuple):
    """The matches of a regular expression that pass a check. One that fails is not tried again in part."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def find(self, text: Column) -> Column:
        """The leftmost matches that do not overlap, as spans that also hold their `text`."""

        def located(found: Column) -> Column:
            skipped = F.slice(F.split(text, self.pattern), 1, F.size(found))
            ends = prefix_scan(
                F.zip_with(
                    skipped, found, lambda gap, match: F.length(gap) + F.length(match)
                ),
                operator.add,
            )
            spans = F.zip_with(
                found,
                ends,
                lambda match, end: span(
                    self.kind, end - F.length(match), end, text=match
                ),
            )
            return F.when(F.size(found) > 0, spans).otherwise(F.array())

        matches = let(F.regexp_extract_all(text, F.lit(self.pattern), 0), located)
        return (
            F.filter(matches, lambda match: self.accepts(match["text"]))
            if self.accepts
            else matches
        )


def span(kind: Column | str, start: Column, end: Column, **more: Column) -> Column:
    """A span, with any further fields."""
    fields = {"kind": F.lit(kind), "start": start, "end": end, **more}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def drop_extra_fields(spans: Column) -> Column:
    """Spans without their further fields."""
    return F.transform(
        spans, lambda found: span(found["kind"], found["start"], found["end"])
    )


def sort_by_start(spans: Column) -> Column:
    """Spans in the order of the text. Those that start together keep their order."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def format_spans(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])
        ),
        ",",
    )


def merge_overlapping(spans: Column) -> Column:
    """Disjoint spans in the order of the text: the first of those that overlap is stretched over the others."""

    def merge(ordered: Column, reach: Column) -> Column:
        firsts = F.filter(
            ordered,
            lambda one, at: F.coalesce(
                one["start"] >= F.get(reach, at - 1), F.lit(True)
            ),
        )
        ends = F.filter(
            reach,
            lambda end, at: F.coalesce(
                F.get(ordered, at + 1)["start"] >= end, F.lit(True)
            ),
        )
        return F.zip_with(firsts, ends, lambda first, end: first.withField("end", end))

    return let(
        sort_by_start(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest), lambda reach: merge(ordered, reach)
        ),
    )


def split_around_spans(text: Column, disjoint: Column) -> Column:
    """The texts before, between and after merged spans.

    They are cut from UTF-32, in which a position is found at once; in UTF-8 each cut would scan from the start.
    Each gets a byte order mark for the decoder to take, which would otherwise take one that belongs to the text.
    """
    starts = F.concat(F.array(F.lit(0)), disjoint["end"])
    ends = F.concat(disjoint["start"], F.array(F.length(text)))

    def cut(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(BOM_UTF32_BE), F.substr(wide, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda wide: F.zip_with(starts, ends, lambda at, end: cut(wide, at, end)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of the merged spans replaced. Without spans it stays as it is, null included."""

    def rewrite(disjoint: Column) -> Column:
        insertions = F.transform(disjoint, lambda one: replacement(one))
        pieces = F.zip_with(
            split_around_spans(text, disjoint),
            insertions,
            lambda gap, new: F.concat_ws("", gap, new),
        )
        return F.array_join(pieces, "")

    return let(
        merge_overlapping(spans),
        lambda disjoint: F.when(F.size(disjoint) > 0, rewrite(disjoint)).otherwise(
            text
        ),
    )
