"""Tests for the hidden Markov language model against brute-force sums over all state paths."""

import math
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoloom.llm import plans
from cargoloom.llm.columns import is_held_out
from cargoloom.llm.hmm import HiddenMarkovModel
from cargoloom.llm.language_model import TrainingConfig, score, train_and_score
from cargoloom.llm.word_blocks import END_TOKEN, unpack, build_word_blocks
from cargoloom.llm.workers import ARROW_BATCH_BYTES
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    with_clashing_columns,
    words,
)

HMM = HiddenMarkovModel.from_counts(
    np.random.default_rng(1).uniform(0.1, 1, (3, 1 + 3 + 4))
)
SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 3, 0, 0, 1]]


def compute_path_probabilities(
    hmm: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple[int, ...], float]:
    """Return the joint probability of the symbols and each possible state path."""
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transition[step] for step in pairwise(path))
        * math.prod(hmm.emission[pair] for pair in zip(path, symbols))
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def test_forward_algorithm_sums_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(HMM, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert HMM.log_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(expected)


def test_long_sequence_does_not_underflow():
    uniform_hmm = HiddenMarkovModel.from_counts(np.ones((2, 1 + 2 + 10)))
    assert uniform_hmm.log_likelihoods(
        *flatten_sequences([[7] * 30_000])
    ) == pytest.approx([-30_000])


@pytest.mark.parametrize("window", [5, 2, 1])
def test_expected_counts_match_brute_force_over_full_sequences(window):
    expected = np.zeros((3, 1 + 3 + 4))
    for symbols in SEQUENCES:
        weights = compute_path_probabilities(HMM, symbols)
        for path, weight in weights.items():
            cells = [
                (path[0], 0),
                *((a, 1 + b) for a, b in pairwise(path)),
                *zip(path, np.add(symbols, 4)),
            ]
            np.add.at(expected, tuple(zip(*cells)), weight / sum(weights.values()))
    assert HMM.expected_counts(*flatten_sequences(SEQUENCES), window)[
        0
    ] == pytest.approx(expected)


def test_window_size_does_not_affect_results_for_slow_mixing_model():
    slow_mixing_hmm = HiddenMarkovModel.from_counts(
        np.array([[9, 1e6, 1, 51, 49], [1, 2, 1e6, 49, 51]])
    )
    symbols = np.random.default_rng(1).integers(2, size=3513)
    lengths = np.array([3000, 1, 512])
    counts, log_likelihood = slow_mixing_hmm.expected_counts(
        symbols, lengths, window=256
    )
    assert counts == pytest.approx(
        slow_mixing_hmm.expected_counts(symbols, lengths, window=3000)[0], rel=1e-9
    )
    assert counts[:, 0].sum() == pytest.approx(len(lengths))
    assert log_likelihood == pytest.approx(
        slow_mixing_hmm.log_likelihoods(symbols, lengths).sum(), rel=1e-12
    )


@pytest.mark.parametrize("rarity", [1e-3, 1e-20, 1e-200])
def test_long_runs_of_rare_symbol_do_not_underflow(rarity):
    hmm = HiddenMarkovModel.from_counts(
        np.array([[1, 3, 1, 1, rarity], [1, 1, 3, 1, rarity]])
    )
    symbols, lengths = flatten_sequences([[1] * 700, [1] * 45])
    expected = lengths * math.log10(rarity / (1 + rarity))
    counts, log_likelihood = hmm.expected_counts(symbols, lengths, window=256)
    assert hmm.log_likelihoods(symbols, lengths) == pytest.approx(expected, rel=1e-12)
    assert log_likelihood == pytest.approx(expected.sum(), rel=1e-12)
    assert counts[0] == pytest.approx([1, 743 * 3 / 8, 743 / 8, 0, 745 / 2], rel=1e-12)


def test_probabilities_propagate_across_thousands_of_windows():
    symbols = np.random.default_rng(1).integers(4, size=9000)
    lengths = np.array([5000, 1, 3999])
    single_window_counts = HMM.expected_counts(symbols, lengths, window=5000)[0]
    assert HMM.expected_counts(symbols, lengths, window=4)[0] == pytest.approx(
        single_window_counts, rel=1e-9
    )


def test_peak_memory_is_bounded_for_a_million_symbols():
    hmm = HiddenMarkovModel.initial(np.ones(4096), states=8, seed=0)
    symbols = np.random.default_rng(1).integers(4096, size=2**20)
    lengths = np.full(1024, 1024)
    tracemalloc.start()
    try:
        counts, _ = hmm.expected_counts(symbols, lengths, window=256)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts[:, 1 + 8 :].sum(axis=0) == pytest.approx(np.bincount(symbols))
    assert peak_bytes < 48 * 2**20


def test_word_blocks_preserve_all_tokens(spark, setting):
    setting(ARROW_BATCH_BYTES, 100)
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20))]
    blocks = collect_records(
        build_word_blocks(
            documents(spark, make_documents(texts)), F.lit(True), block_bytes=2000
        )
    )
    tokens_by_doc = {}
    for block in blocks:
        tokens = (block["words"][word_index] for word_index in unpack(block["tokens"]))
        for doc_id, length in zip(block["doc_ids"], block["lengths"]):
            tokens_by_doc[doc_id] = [next(tokens) for _ in range(length)]
    assert len(blocks) > 3
    assert tokens_by_doc == {
        doc_id: [*words(text, lower=True), END_TOKEN]
        for doc_id, text in enumerate(texts)
    }


def test_token_counts_and_unigram_baseline_match_reference(spark, corpus):
    tokenised_docs = [
        [*words(row["text"], lower=True), END_TOKEN] for row in corpus.rows
    ]
    held_out_flags = [
        row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
        for row in corpus.rows
    ]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenised_docs, held_out_flags)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": round(smoothed_total - 0.1 * (len(counts) + 1)),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }
        for row, tokens, held_out in zip(corpus.rows, tokenised_docs, held_out_flags)
    ]
    scores = collect_records(plans.language_model_scores(spark, corpus.folder))
    assert all(-math.inf < row.pop("score") < 0 for row in scores)
    assert_same_rows(scores, expected)


def test_training_increases_likelihood_and_beats_unigram_baseline_on_held_out_texts(
    spark, realistic
):
    model, scores_df = train_and_score(
        plans.documents(spark, realistic.folder), ~is_held_out(10)
    )
    assert model.likelihoods == sorted(model.likelihoods)
    gain_per_token = (
        scores_df.filter("NOT is_training")
        .selectExpr("sum(score - unigram_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain_per_token > 0.3


def test_score_is_log_probability_regardless_of_partitioning(spark):
    rows = make_documents(prose(seed, 30, "a b c") for seed in range(30))
    config = TrainingConfig(states=2, frequent_words=3, word_classes=4, passes=2)
    model, _ = train_and_score(
        with_clashing_columns(documents(spark, rows, partitions=5)), F.lit(True), config
    )
    single_partition_model, _ = train_and_score(
        documents(spark, rows, partitions=1), F.lit(True), config
    )
    assert model.hmm.emission == pytest.approx(single_partition_model.hmm.emission)

    vocabulary = {
        word: (count, symbol) for word, count, symbol in values(model.vocabulary.words)
    }
    counts, symbols = zip(
        *[vocabulary[token] for token in ["a", "bc", "ca", END_TOKEN]]
    )
    prob_words_given_symbols = np.prod(
        (np.array(counts) + 0.1) / model.vocabulary.symbol_counts[list(symbols)]
    )
    expected = math.log10(
        sum(compute_path_probabilities(model.hmm, symbols).values())
        * prob_words_given_symbols
    )
    assert values(
        score(documents(spark, make_documents(["A bc\nca"])), model), "score"
    ) == [pytest.approx(expected)]


def test_scores_all_texts_when_training_set_is_empty(spark):
    _, scores_df = train_and_score(
        documents(spark, make_documents(["a b", None])),
        F.lit(None),
        TrainingConfig(word_classes=10),
    )
    assert values(scores_df, "n_tokens", "n_known", "score") == [
        (1, 0, pytest.approx(-1)),
        (3, 0, pytest.approx(-3)),
    ]
