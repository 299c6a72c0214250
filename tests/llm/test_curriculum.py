"""Tests for curriculum-based source mixing."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from cargoloom.llm import plans
from cargoloom.llm.curriculum import plan_mix, assign_schedules_round_robin
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    documents,
    make_documents,
    count_shuffles_by,
    with_clashing_columns,
    words,
)


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 3.0 * sizes[source]
            )
    return targets


def create_corpus_df(spark, partitions: int = 3, **doc_counts: int):
    """Create a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        {"doc_id": doc_id, "source": source, "text": "word " * 10}
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows, partitions)


def create_schedules_df(spark, **weights_by_source: list[float]):
    rows = ", ".join(
        f"('{source}', array({', '.join(map(str, weights))}))"
        for source, weights in weights_by_source.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS schedules(source, weights)")


def test_sizes_and_targets_match_reference(spark, corpus):
    sizes = Counter()
    for row in corpus.rows:
        sizes[row["source"]] += len(words(row["text"]))
    targets = reference_targets(sizes)
    expected = [
        {
            "doc_id": row["doc_id"],
            "size": len(words(row["text"])),
            "source_size": sizes[row["source"]],
            "target": targets[row["source"]],
        }
        for row in corpus.rows
    ]
    mixed_rows = collect_records(plans.source_mix(spark, corpus.folder))
    rows_by_source = defaultdict(list)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in mixed_rows], expected
    )
    for row in mixed_rows:
        assert row["taken"] == len(row["positions"]) * row["size"] <= 3 * row["size"]
        rows_by_source[row["source_size"], row["target"]].append(row)
    for (_, target), rows in rows_by_source.items():
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        assert len(rows) < 50 or sum(row["taken"] for row in rows) == pytest.approx(
            target, rel=0.02
        )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, join_strategy
):
    docs = create_corpus_df(spark, a=2, b=10, c=80, unscheduled=8)
    report_df = plan_mix(
        docs, create_schedules_df(spark, a=[6], b=[2], c=[2], absent=[50])
    ).report()
    assert values(report_df.groupBy("source_size", "target").sum("taken")) == [
        (20, 60.0, 60),
        (80, 0.0, 0),
        (100, 300.0, 300),
        (800, 640.0, 640),
    ]


def test_positions_follow_inverse_cdf_of_weights(spark):
    docs = create_corpus_df(spark, rising=100, falling=100, late=50)
    mix = plan_mix(
        docs, create_schedules_df(spark, rising=[0, 2], falling=[2, 0], late=[0, 0, 2])
    )
    draws = collect_records(mix.in_training_order())
    assert [draw["position"] for draw in draws] == sorted(
        draw["position"] for draw in draws
    )
    cdfs = {
        "rising": lambda t: t**2,
        "falling": lambda t: 1 - (1 - t) ** 2,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
    }
    for source, count in (("rising", 100), ("falling", 100), ("late", 50)):
        cdf_values = [
            cdfs[source](draw["position"]) for draw in draws if draw["source"] == source
        ]
        assert cdf_values == pytest.approx([(i + 0.5) / count for i in range(count)])


def test_each_epoch_is_a_new_deterministic_permutation(spark):
    def get_training_order(partitions: int, seed: int) -> list[int]:
        mix = plan_mix(
            create_corpus_df(spark, partitions, a=40),
            create_schedules_df(spark, a=[1]),
            budget=2.5,
            seed=seed,
        )
        return [row["doc_id"] for row in collect_records(mix.in_training_order())]

    doc_ids = get_training_order(partitions=1, seed=0)
    assert (
        sorted(doc_ids[:40]) == sorted(doc_ids[40:80]) == list(range(40))
        and doc_ids[:40] != doc_ids[40:80]
    )
    assert len(doc_ids[80:]) == len(set(doc_ids[80:])) == 20
    assert (
        doc_ids
        == get_training_order(partitions=7, seed=0)
        != get_training_order(partitions=1, seed=1)
    )


def test_preserves_duplicate_rows_and_input_columns(spark):
    rows = [{"doc_id": 1, "text": "a b"}] * 2 + [
        {"text": "c"},
        {"doc_id": 2},
        {"doc_id": 3, "text": " "},
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sampled_df = plan_mix(
        docs, assign_schedules_round_robin(docs, [[1]]), budget=10, max_epochs=2
    ).in_training_order()
    assert set(sampled_df.columns) == set(docs.columns)
    assert values(sampled_df, "text", "epoch") == [("a b", 1)] * 2 + [
        ("a b", 2)
    ] * 2 + [("c", 1), ("c", 2)]


def test_texts_and_draws_are_each_shuffled_once_before_sort(
    spark, setting, write_corpus
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = plans.documents(
        spark, write_corpus(make_documents(["one", "two"], source="a")).folder
    )
    assert (
        count_shuffles_by(
            plan_mix(docs, create_schedules_df(spark, a=[1])).in_training_order(),
            "identity",
        )
        == 2
    )


def test_skewed_key_keeps_all_draws_when_split_across_tasks(spark, join_strategy):
    docs = documents(spark, [{"text": "again"}] * 300 + make_documents(["one", "two"]))
    mix = plan_mix(docs, assign_schedules_round_robin(docs, [[1]]))
    split_draws = collect_records(mix.in_training_order(draws_per_task=10))
    assert Counter(row["text"] for row in split_draws) == {
        "again": 300,
        "one": 1,
        "two": 1,
    }
    assert split_draws == collect_records(mix.in_training_order())


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [{"source": source} for source in ["b", None, "📦", "B", "\uffff", "", "b"]],
    )
    schedules = dict(
        values(assign_schedules_round_robin(docs, [[1], [2], [3], [4, 5]]))
    )
    assert schedules == {
        "": [1],
        "B": [2],
        "b": [3],
        "\uffff": [4, 5],
        "📦": [1],
        None: [2],
    }


@pytest.mark.parametrize(
    "weights", [[], [-1], [1, "NULL"], ["double('NaN')"], ["double('Infinity')"]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="one schedule"):
        plan_mix(create_corpus_df(spark, a=1), create_schedules_df(spark, a=weights))
