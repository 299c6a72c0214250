"""Removing personal data, and the terms that give it away (after Sánchez and Batet, 2016), in SQL functions alone.

The protected entities are those that direct identifiers stand for. A term t is a run of letters and digits,
in any case. Over all terms of the corpus, P(c) is the share that lies near a mention of entity c, and
P(c|t) the same among the occurrences of t. The term's *disclosure* is the part of the entity's information
content that it reveals, log(P(c|t) / P(c)) / -log P(c): 1 if it occurs nowhere else, 0 if it is unrelated.

Once a term has stood near an entity, its other occurrences in the texts that mention the entity count towards
P(c|t) too, however far away they are. Those that lie near another entity count for that one instead.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import (
    let,
    unpack_row_columns,
    text_or_empty,
    with_struct_fields,
)
from cargoloom.llm.identifiers import entity, find_identifiers
from cargoloom.llm.spans import (
    Detector,
    drop_extra_fields,
    split_around_spans,
    merge_overlapping,
    replace_spans,
    span,
)
from cargoloom.operators.rows import evaluate_once
from cargoloom.operators.skew import Lookup
from cargoloom.session import scratch_table

GENERALISED, REMOVED = "generalised", "removed"

_TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")


def masked_tail(term: Column) -> Column:
    """The class of all terms that begin with the same two characters: 90210 becomes 90*."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term reveals too much, and what takes its place.

    A term is near a mention if it is among the `window` terms on either side, up to the next identifier.
    It is risky if its disclosure reaches `threshold` and it was near the entity in `min_contexts` different
    surroundings; copies of a passage are one. One is the default, since most people are named once only,
    beside their address. A risky term gives way to its `broader` term, unless that is risky by the same
    measure, and is then removed.

    Every text is searched, unless `everywhere` is turned off to change only those with an identifier. Any
    rare word may stand beside an identifier once by chance, so a text without one loses a term only if that
    is *corroborated*: it was near the entity that it discloses in `min_contexts_elsewhere` surroundings.
    """

    threshold: float = 0.9
    window: int = 8
    min_contexts: int = 1
    broader: Callable[[Column], Column] = masked_tail
    everywhere: bool = True
    min_contexts_elsewhere: int = 2


def find_risky_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Each risky `term`, in lower case, with its greatest `disclosure`, and its `kind` of treatment."""
    return _find_risky_terms(docs, _texts_with_identifiers(docs), policy).drop(
        "is_corroborated"
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add `findings`, the spans of each whole `text` that are personal, and the text as `sanitised`.

    Findings come by kind (`email`, `ip`, `card`, `phone`, `generalised`, `removed`) and then by start. All
    but generalised terms are replaced by their kind in brackets. A null text has no findings and stays null.
    Only `text` is read; equal texts get equal results, and each of them adds to the counts.
    """
    holders = _texts_with_identifiers(docs)
    term_spans = Lookup(
        _term_spans(docs, holders, _find_risky_terms(docs, holders, policy), policy),
        ["digest"],
    )

    text = F.col("row.text").cast("string")
    rows = docs.select(
        F.struct("*").alias("row"),
        evaluate_once(found=find_identifiers(text_or_empty())),
    ).withColumns({"digest": _digest(text), "content": F.hash(F.to_json("row"))})
    marked = F.transform(
        "found",
        lambda one: span(
            one["kind"], one["start"], one["end"], new=_marker(one["kind"])
        ),
    )
    findings = F.concat(marked, F.coalesce("terms", F.array()))
    results = {
        "findings": drop_extra_fields(findings),
        "sanitised": replace_spans(text, findings, lambda one: one["new"]),
    }
    joined = term_spans.join(rows, spread_by=["content"], how="left").withColumns(
        results
    )
    return joined.select(*unpack_row_columns(docs, without=results), *results)


def _texts_with_identifiers(docs: DataFrame) -> DataFrame:
    texts = docs.select(text_or_empty().alias("text"))
    found = with_struct_fields(
        texts,
        F.struct(merge_overlapping(find_identifiers(F.col("text"))).alias("mentions")),
    )
    return scratch_table(found.filter(F.size("mentions") > 0))


def _find_risky_terms(
    docs: DataFrame, holders: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Terms and their broader terms are counted alike, as a `name` on one of two levels."""
    spellings = (
        docs.select(F.explode(_extract_terms(text_or_empty())).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    vocabulary = scratch_table(
        spellings.select(F.lower("spelling").alias("term"), "count")
    )
    all_terms = vocabulary.agg(F.sum("count")).first()[0] or 1
    names = _explode_term_levels(F.col("term"), policy)

    contexts = scratch_table(
        _mention_contexts(holders, policy.window).groupBy("entity", "terms").count()
    )
    near_entity = contexts.groupBy("entity").agg(
        F.sum(F.size("terms") * F.col("count")).alias("near_entity")
    )
    pairs = scratch_table(
        contexts.select(
            "entity",
            F.xxhash64("terms").alias("context"),
            "count",
            F.explode("terms").alias("term"),
        )
        .select("entity", "context", "count", names)
        .groupBy("entity", "level", "name")
        .agg(
            F.sum("count").alias("together"),
            F.count_distinct("context").alias("contexts"),
        )
        .filter(F.col("contexts") >= policy.min_contexts)
    )
    occurrences = (
        vocabulary.select("count", names)
        .groupBy("level", "name")
        .agg(F.sum("count").alias("occurrences"))
        .join(pairs.select("level", "name").distinct(), ["level", "name"], "left_semi")
    )
    pairs = scratch_table(_add_out_of_window_counts(pairs, holders, policy))
    pairs = Lookup(occurrences, ["level", "name"]).join(pairs, spread_by=["entity"])
    pairs = Lookup(near_entity, ["entity"]).join(pairs, spread_by=["name"])
    information = -F.log(F.col("near_entity") / all_terms)
    disclosure = F.try_divide(
        information + F.log(F.col("together") / F.col("occurrences")), information
    )
    risky = scratch_table(
        pairs.filter(disclosure >= policy.threshold)
        .groupBy("level", "name")
        .agg(
            F.max(disclosure).alias("disclosure"),
            (F.max("contexts") >= policy.min_contexts_elsewhere).alias(
                "is_corroborated"
            ),
        )
    )

    too_narrow = risky.filter("level = 1").select(
        F.col("name").alias("broader"), F.lit(REMOVED).alias("kind")
    )
    terms = risky.filter("level = 0").withColumn(
        "broader", policy.broader(F.col("name"))
    )
    return (
        Lookup(too_narrow, ["broader"], is_stored=True)
        .join(terms, spread_by=["name"], how="left")
        .withColumn("kind", F.coalesce("kind", F.lit(GENERALISED)))
        .select(F.col("name").alias("term"), "disclosure", "kind", "is_corroborated")
    )


def _mention_contexts(holders: DataFrame, window: int) -> DataFrame:
    """One row per mention: its `entity` and the `terms` near it. Two mentions of an entity share no term."""

    def context(between: Column, entities: Column, at: Column) -> Column:
        before, after = between[at], between[at + 1]
        claimed = F.when(F.get(entities, at - 1) == entities[at], window).otherwise(0)
        skipped = F.greatest(F.size(before) - window, claimed)
        near = F.concat(F.slice(before, skipped + 1, window), F.slice(after, 1, window))
        return F.struct(
            entities[at].alias("entity"), F.transform(near, F.lower).alias("terms")
        )

    def contexts(between: Column, entities: Column) -> Column:
        return F.transform(entities, lambda _, at: context(between, entities, at))

    between = F.transform(
        split_around_spans(F.col("text"), F.col("mentions")), _extract_terms
    )
    entities = F.transform("mentions", entity)
    return holders.select(
        F.inline(
            let(
                between,
                lambda terms: let(entities, lambda names: contexts(terms, names)),
            )
        )
    )


def _add_out_of_window_counts(
    pairs: DataFrame, holders: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Add to each pair's `together` how often the name stands near no mention in a text that mentions the entity.

    Texts that mention the same entities are one `circle`. A pair is followed from the side that is in fewer
    circles, so neither a text full of identifiers nor a common word is multiplied out.
    """
    name = ["level", "name"]
    pair = ["entity", "level", "name"]
    texts = holders.select(
        "*",
        evaluate_once(
            entities=F.sort_array(F.array_distinct(F.transform("mentions", entity)))
        ),
    )
    texts = texts.select(
        "*", evaluate_once(circle=_digest(F.array_join("entities", "")))
    )
    members = scratch_table(
        texts.select("circle", F.explode("entities").alias("entity")).distinct()
    )
    far = scratch_table(
        texts.select(
            "circle", F.explode(_out_of_window_terms(policy.window)).alias("spelling")
        )
        .select("circle", _explode_term_levels(F.lower("spelling"), policy))
        .groupBy("circle", *name)
        .agg(F.count("*").alias("together"))
    )

    of_entity = members.groupBy("entity").agg(F.count("*").alias("of_entity"))
    of_name = far.groupBy(name).agg(F.count("*").alias("of_name"))
    of_name = of_name.join(
        pairs.select(name).distinct().hint("merge"), name, "left_semi"
    )
    sized = Lookup(of_entity, ["entity"]).join(pairs.select(pair), spread_by=["name"])
    sized = Lookup(of_name, name).join(sized, spread_by=["entity"])

    members = members.hint("merge")
    far = far.hint("merge")
    by_entity = (
        sized.filter("of_entity <= of_name")
        .join(members, "entity")
        .join(far, ["circle", *name])
    )
    by_name = (
        sized.filter("of_entity > of_name")
        .join(far, name)
        .join(members, ["circle", "entity"])
    )
    return (
        pairs.unionByName(
            by_entity.unionByName(by_name).select(*pair, "together"),
            allowMissingColumns=True,
        )
        .groupBy(pair)
        .agg(F.sum("together").alias("together"), F.max("contexts").alias("contexts"))
    )


def _out_of_window_terms(window: int) -> Column:
    """The terms of a `text` that are near none of its `mentions`, with those that the mentions are made of."""

    def middle(terms: Column, at: Column) -> Column:
        head, tail = (
            F.when(is_bounded, window).otherwise(0)
            for is_bounded in (at > 0, at < F.size("mentions"))
        )
        return F.slice(
            terms, head + 1, F.greatest(F.size(terms) - head - tail, F.lit(0))
        )

    between = F.transform(
        split_around_spans(F.col("text"), F.col("mentions")), _extract_terms
    )
    return F.flatten(
        F.concat(
            F.transform(between, middle),
            F.transform(F.col("mentions.text"), _extract_terms),
        )
    )


def _term_spans(
    docs: DataFrame, holders: DataFrame, risky: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """By a text's `digest`, the spans of its risky `terms` with what is to stand there."""
    terms = Lookup(risky.drop("disclosure"), ["term"])
    places = _find_term_occurrences(holders, terms)
    if policy.everywhere:
        corroborated = Lookup(
            terms.rows.filter("is_corroborated"), ["term"], is_stored=True
        )
        places = places.unionByName(
            _find_term_occurrences(_texts_with_terms(docs, corroborated), corroborated)
        )
    new = F.when(F.col("kind") == GENERALISED, policy.broader(F.col("term"))).otherwise(
        _marker(F.col("kind"))
    )
    spans = F.collect_set(span(F.col("kind"), F.col("start"), F.col("end"), new=new))
    return places.groupBy("digest").agg(F.array_sort(spans).alias("terms"))


def _texts_with_terms(docs: DataFrame, terms: Lookup) -> DataFrame:
    """All texts that hold one of the terms. Telling whether they do costs far less than telling where."""
    texts = _with_digests(docs)
    held = texts.select(
        "digest", F.explode(_extract_terms(F.col("text"))).alias("term")
    ).withColumn("term", F.lower("term"))
    digests = Lookup(
        terms.join(held, spread_by=["digest"]).select("digest").distinct(), ["digest"]
    )
    # Copies collapse before a shuffle, which would send them all to one task.
    return digests.join(
        texts if digests.is_broadcast else texts.distinct(), spread_by=["digest"]
    )


def _find_term_occurrences(texts: DataFrame, terms: Lookup) -> DataFrame:
    """One row for each occurrence of one of the terms, with its text's `digest`, its `start` and its `end`."""
    places = _with_digests(texts).select(
        "digest", F.inline(_TERM_DETECTOR.find(F.col("text")))
    )
    places = places.select("digest", "start", "end", F.lower("text").alias("term"))
    return terms.join(places, spread_by=["digest", "start"])


def _with_digests(docs: DataFrame) -> DataFrame:
    return docs.select(text_or_empty().alias("text")).select(
        evaluate_once(digest=_digest(F.col("text"))), "text"
    )


def _explode_term_levels(term: Column, policy: DisclosurePolicy) -> Column:
    return F.posexplode(F.array(term, policy.broader(term))).alias("level", "name")


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_DETECTOR.pattern), 0)


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _marker(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))
