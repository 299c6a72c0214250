"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cargoloom.llm import plans
from cargoloom.llm.components import connected_components
from cargoloom.llm.covering import covering_masks, spanning_edges
from cargoloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from cargoloom.llm.workers import ARROW_BATCH_BYTES
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    documents,
    make_documents,
    prose,
    count_shuffles_by,
    with_clashing_columns,
    words,
)


def reference_simhash(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }


def find_pairs_within_radius(
    fingerprints: np.ndarray, radius: int
) -> Iterable[tuple[int, int]]:
    unsigned = fingerprints.view(np.uint64)
    left, right = np.nonzero(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius)
    return zip(fingerprints[left].tolist(), fingerprints[right].tolist())


def test_groups_match_brute_force_reference(spark, corpus):
    doc_fingerprints = [
        (row["doc_id"], reference_simhash(row["text"])) for row in corpus.rows
    ]
    ids_by_fingerprint = defaultdict(list)
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_fingerprint[fingerprint] += [] if doc_id is None else [doc_id]
    component_ids = {
        fingerprint: min(
            (doc_id for member in group for doc_id in ids_by_fingerprint[member]),
            default=None,
        )
        for group in find_connected_components(
            find_pairs_within_radius(np.array(list(ids_by_fingerprint), np.uint64), 3)
        )
        for fingerprint in group
    }
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{simhash:016x}",
            "component_id": component_ids[simhash],
        }
        for doc_id, simhash in doc_fingerprints
    ]
    assert_same_rows(
        collect_records(plans.near_duplicate_groups(spark, corpus.folder)), expected
    )


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in [0, *covering_masks(radius)]:
        masks, free_bits = covering_masks(radius, fixed_mask), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_split_bucket_size_is_bounded():
    assert (
        min(
            refined_mask.bit_count()
            for mask in covering_masks(3)
            for refined_mask in covering_masks(3, mask)
        )
        >= 64 - 15
    )


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(3, 512), (3, 2), (1, 2), (4, 40)]
)
def test_bucket_splitting_preserves_connectivity_of_dense_clusters(
    spark, setting, radius, bucket_limit
):
    setting(ARROW_BATCH_BYTES, 20_000)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    near_duplicates = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 8))
        for i in range(1200)
    }
    fingerprints = np.array(sorted(near_duplicates), np.uint64).view(np.int64)
    edges = values(
        spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            radius,
            bucket_limit,
        )
    )
    assert find_connected_components(edges) == {
        group
        for group in find_connected_components(
            find_pairs_within_radius(fingerprints, radius)
        )
        if len(group) > 1
    }


def test_connected_components_of_chain_star_and_pair(spark, join_strategy):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(-1, leaf) for leaf in range(100, 3000)]
        + [(-7, -8), (-9, -9)]
    )
    labels = values(
        connected_components(
            spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
        )
    )
    assert find_connected_components(labels) == find_connected_components(edges[:-1])
    assert len({label for _, label in labels}) == 3


def test_deduplication_keeps_one_min_id_row_per_group_with_all_columns(spark):
    original_text = prose(1, 3000)
    unrelated_text = prose(2)
    rows = [
        {"doc_id": 5, "text": original_text + " more", "source": "near copy"},
        {"doc_id": 3, "text": original_text.upper(), "source": "repeated"},
        {"doc_id": 3, "text": original_text.upper(), "source": "repeated"},
        {"doc_id": None, "text": original_text, "source": "copy without id"},
        {"doc_id": 3, "text": unrelated_text, "source": "same id"},
        {"doc_id": None, "text": prose(3), "source": "no id"},
        {"doc_id": 8, "text": None, "source": "null"},
        {"doc_id": 9, "text": " ", "source": "blank"},
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "source") == ["no id", "null", "repeated", "same id"]


def test_texts_and_retained_keys_are_each_shuffled_once(spark, setting, write_corpus):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = plans.documents(spark, write_corpus(make_documents(["one", "two"])).folder)
    assert count_shuffles_by(drop_near_duplicates(docs), "identity") == 2


def test_many_exact_duplicates_share_one_component_id(spark, join_strategy):
    docs = with_clashing_columns(
        documents(spark, make_documents([prose(1, 20)] * 3000 + [prose(2, 20)]))
    )
    assert values(near_duplicate_groups(docs).groupBy("component_id").count()) == [
        (0, 3000),
        (3000, 1),
    ]
