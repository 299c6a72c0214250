"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargoloom.llm import plans
from cargoloom.llm.bpe import SPLIT_PATTERN, Tokenizer, decode, encode, read_ranks
from cargoloom.llm.perfect_hash import PerfectHash
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    sha256,
    with_clashing_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT = st.text(
    " \t\n\r\x0b\x1c\x85\xa0\u2028\u3000'stlrevmdA1²é\u0301漢📦<|>"
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(read_ranks())


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "same ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(),
        special_tokens={},
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, library):
    texts = [row["text"] or "" for row in corpus.rows]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            "decoded_sha256": sha256(text),
        }
        for row, text, token_ids in zip(
            corpus.rows, texts, map(library.encode_ordinary, texts)
        )
    ]
    assert_same_rows(
        collect_records(plans.token_checksums(spark, corpus.folder)), expected
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, library, texts):
    utf8_texts = pa.array([text.encode() for text in texts])
    token_ids = tokenizer.encode(utf8_texts)
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids) == utf8_texts


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = [str(number).encode() for number in range(size)]
    hash_function = PerfectHash.build(keys)
    assert sorted(hash_function.slots(keys)) == list(range(size))
    assert set(hash_function.slots([b"other" + key for key in keys])) <= set(
        range(size)
    )


def test_matches_whole_token_without_merge_path_and_merges_leftmost_on_ties():
    small_tokenizer = Tokenizer({**BYTE_VOCAB, b"aa": 256, b"xyz": 300})
    assert small_tokenizer.encode(pa.array([b"xyz", b"xyzz", b"aaa"])).to_pylist() == [
        [300],
        [*b"xyzz"],
        [256, 97],
    ]


def test_rejects_vocabulary_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_reused_tokenizer_round_trips_with_column_name_collisions(spark, tokenizer):
    tokenizer.encode(pa.array([b"unmergeable"]))
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    docs = with_clashing_columns(documents(spark, make_documents(texts)))
    decoded_df = decode(encode(docs, tokenizer), tokenizer)
    assert decoded_df.columns == docs.columns
    assert values(decoded_df, "doc_id", "decoded") == list(
        enumerate((text or "").encode() for text in texts)
    )


def test_unknown_ids_decode_to_null_and_invalid_utf8_to_replacement_character(spark):
    small_tokenizer = Tokenizer({**BYTE_VOCAB, b"xyz": 300})
    id_arrays_sql = "array(300, 33), array(), NULL, array(299), array(301), array(-1), array(33, NULL)"
    token_ids_df = spark.sql(
        f"SELECT posexplode(array({id_arrays_sql})) AS (place, token_ids)"
    )
    assert [
        text
        for _, text in values(decode(token_ids_df, small_tokenizer), "place", "decoded")
    ] == [b"xyz!", b"", *[None] * 5]
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert values(
        decode(encode(invalid_utf8_df, small_tokenizer), small_tokenizer), "decoded"
    ) == ["a\ufffd".encode()]
