"""Tests for quartile digests and digest distance against a byte-by-byte reference implementation."""

import math
import zlib
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cargoloom.llm.quartile_digest import (
    MAX_DISTANCE,
    digest_distance,
    digest,
    digest_similarity,
    with_digests,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    with_clashing_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, prose(1), prose(2), prose(3, 15_000)]


def reference_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    padded = data + bytes(4)
    for power, (second_offset, third_offset) in enumerate(
        combinations(range(1, 5), 2), start=1
    ):
        for triplet in zip(data, padded[second_offset:], padded[third_offset:]):
            counts[
                int.from_bytes(triplet, "big") * 0x9E3779B1**power % 2**32 >> 24
            ] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    ratios = "".join(
        f"{100 * quartile // max(quartiles[2], 1):02x}" for quartile in quartiles[:2]
    )
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{zlib.crc32(data):08x}{int(math.log(len(data) + 1, 1.25)):02x}{ratios}{int(codes, 4):0128x}"


def reference_distance(left: str, right: str) -> float:
    length_diff, q1_ratio_diff, q2_ratio_diff = (
        abs(int(left[i : i + 2], 16) - int(right[i : i + 2], 16)) for i in (8, 10, 12)
    )
    bucket_diffs = [
        abs((int(left[14:], 16) >> bit & 3) - (int(right[14:], 16) >> bit & 3))
        for bit in range(0, 512, 2)
    ]
    header_distance = (
        (left[:8] != right[:8]) + 2 * length_diff + (q1_ratio_diff + q2_ratio_diff) / 2
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in bucket_diffs),
        MAX_DISTANCE,
    )


@pytest.fixture(scope="module")
def digests() -> list[str]:
    return [reference_digest(text) for text in TEXTS]


def create_pairs_df(spark, pairs: list[tuple[str | None, str | None]]):
    return spark.createDataFrame(pa.table(dict(zip(("left", "right"), zip(*pairs)))))


def test_digests_match_reference_over_full_text(spark, digests):
    docs = with_clashing_columns(documents(spark, make_documents(TEXTS * 2)))
    assert values(with_digests(docs), "doc_id", "fingerprint") == list(
        enumerate(digests * 2)
    )
    assert values(with_digests(docs.limit(0)), "fingerprint") == []


def test_distance_is_capped_sum_of_header_and_bucket_distances(spark, digests):
    pairs_df = create_pairs_df(spark, [*product(digests, repeat=2), (None, digests[0])])
    left, right = F.col("left"), F.col("right")
    null_row, *non_null_rows = values(
        pairs_df.select(
            left, right, digest_distance(left, right), digest_similarity(left, right)
        )
    )
    assert null_row[2:] == (None, None)
    for left_digest, right_digest, distance, similarity in non_null_rows:
        assert distance == reference_distance(left_digest, right_digest)
        assert 0 <= similarity <= 1 and (similarity == 1) == (
            left_digest == right_digest
        )


def test_similarity_decreases_as_more_text_is_replaced(spark, realistic):
    texts = [row["text"] for row in realistic.rows if len(row["text"]) > 2000][:100]
    similarity = digest_similarity(digest("left"), digest("right"))
    means = []
    for prefix_length in (2000, 1990, 1800, 1000, 0):
        pairs = [
            (
                original[:2000],
                original[:prefix_length] + replacement[prefix_length:2000],
            )
            for original, replacement in zip(texts, texts[50:])
        ]
        means.append(
            create_pairs_df(spark, pairs)
            .select(similarity.alias("alike"))
            .agg(F.avg("alike"))
            .first()[0]
        )
    assert means == sorted(means, reverse=True)
    assert means[0] == 1 and means[1] > 0.95 and means[-1] < 0.6
