"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

States emit symbols, and symbols emit words. Each of the most frequent words has a dedicated symbol.
All other words, including out-of-vocabulary ones, are assigned to a class by suffix, with an in-class
probability based on smoothed corpus counts. This keeps the matrices at a fixed size so they can be
broadcast, while the full vocabulary stays in a distributed table and is never collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.hmm import HiddenMarkovModel
from cargoloom.llm.word_blocks import (
    DOCUMENT_FIELDS,
    END_TOKEN,
    single_row_batch,
    pack,
    unpack,
    build_word_blocks,
)
from cargoloom.llm.workers import broadcast, map_batches, lengths_to_offsets
from cargoloom.session import scratch_table

_SUFFIX_LENGTH = 3
_LIKELIHOOD_CELL = -1
_SUM_FIELDS = "known array<long>, unigram array<double>, spelling array<double>"
_SCORE_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training runs for at most `passes` iterations, each treating every training document as one full sequence.
    `window` limits memory usage and does not affect the model. Training stops early once the per-token log10
    likelihood improves by no more than `tolerance`. `smoothing` is added to all word, start, transition and
    emission counts.
    """

    states: int = 8
    frequent_words: int = 2048
    word_classes: int = 2048
    passes: int = 6
    tolerance: float = 1e-4
    window: int = 256
    smoothing: float = 0.1
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Training vocabulary: a (`word`, `count`, `symbol`) table, corpus totals and smoothed counts per symbol."""

    words: DataFrame
    tokens: int
    distinct: int
    symbol_counts: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model. `likelihoods` holds the log10 probability of the training symbols before each pass."""

    training: TrainingConfig
    vocabulary: Vocabulary
    hmm: HiddenMarkovModel
    likelihoods: list[float]


def train_and_score(
    docs: DataFrame, is_training: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where `is_training` is true and `score` all rows, reading the texts only once.

    Rows are not deduplicated. With no training rows, all symbols are equally likely.
    """
    blocks = build_word_blocks(docs, is_training)
    vocabulary = _build_vocabulary(blocks, config)
    sequences = _encode_sequences(blocks, vocabulary, config)
    model = LanguageModel(
        config, vocabulary, *_baum_welch(sequences, vocabulary, config)
    )
    return model, _score_sequences(sequences, model.hmm)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full `text`, returning one row per input row with `doc_id` passed through as is.

    `n_tokens` counts the words plus the end token, so it is 1 for null or empty text. `n_known` counts the
    tokens seen in training. `score` is the exact log10 probability under the model, and `unigram_score` is
    the unigram baseline. `is_training` indicates whether this particular row was used for training.
    """
    blocks = build_word_blocks(docs, is_training=F.lit(False))
    return _score_sequences(
        _encode_sequences(blocks, model.vocabulary, model.training), model.hmm
    )


def _word_class(config: TrainingConfig) -> Column:
    return F.pmod(F.hash(F.right("word", F.lit(_SUFFIX_LENGTH))), config.word_classes)


def _build_vocabulary(blocks: DataFrame, config: TrainingConfig) -> Vocabulary:
    entries = blocks.select(
        F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    )
    counts = scratch_table(
        entries.filter(F.col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )

    # Collect hashes of the frequent words so that the list size is bounded regardless of word length.
    top_words = counts.orderBy(
        F.col("word") != END_TOKEN, F.desc("count"), "word"
    ).limit(config.frequent_words)
    hashes = sorted({row[0] for row in top_words.select(F.xxhash64("word")).collect()})
    hash_array = F.from_json(F.lit(str(hashes)), "array<long>")
    hash_lookup = blocks.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(hash_array).alias("place", "hash")
    )
    words = counts.join(
        F.broadcast(hash_lookup), F.xxhash64("word") == F.col("hash"), "left"
    ).select(
        "word",
        "count",
        F.coalesce(F.col("place") + config.word_classes, _word_class(config)).alias(
            "symbol"
        ),
    )

    token_counts, distinct_counts = np.zeros(
        (2, config.word_classes + len(hashes)), np.int64
    )
    for symbol, *totals in (
        words.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[symbol], distinct_counts[symbol] = totals
    has_unknown_word = np.arange(len(token_counts)) < config.word_classes
    symbol_counts = token_counts + config.smoothing * (
        distinct_counts + has_unknown_word
    )
    return Vocabulary(
        words, int(token_counts.sum()), int(distinct_counts.sum()), symbol_counts
    )


def _encode_sequences(
    blocks: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> DataFrame:
    """Encode each block's tokens as symbols and store them with the state-independent sums for each document."""
    smoothing = config.smoothing
    symbol_counts = vocabulary.symbol_counts
    smoothed_total = vocabulary.tokens + smoothing * (vocabulary.distinct + 1)

    def encode_block(block: pa.Table, dictionary: pa.Table) -> pa.Table:
        dictionary = dictionary.sort_by("place")
        counts = dictionary["count"].to_numpy()
        symbols = dictionary["symbol"].to_numpy()
        documents = {
            name: block[name][0].values
            for name in ("doc_ids", "is_training", "lengths")
        }
        indices = unpack(block["tokens"][0].as_py())
        offsets = lengths_to_offsets(documents["lengths"].to_numpy())[:-1]
        word_stats = {
            "known": (counts > 0).astype(np.int64),
            "unigram": np.log10((counts + smoothing) / smoothed_total),
            "spelling": np.log10((counts + smoothing) / symbol_counts[symbols]),
        }
        doc_sums = {
            name: np.add.reduceat(values[indices], offsets)
            for name, values in word_stats.items()
        }
        return pa.Table.from_batches(
            [single_row_batch(**documents, **doc_sums, symbols=pack(symbols[indices]))]
        )

    dictionaries = (
        blocks.select(
            F.col("block").alias("owner"), F.posexplode("words").alias("place", "word")
        )
        .join(vocabulary.words.hint("merge"), "word", "left")
        .withColumns(
            {
                "count": F.coalesce("count", F.lit(0)),
                "symbol": F.coalesce("symbol", _word_class(config)),
            }
        )
        .drop("word")
    )
    cogrouped = (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(dictionaries.groupBy("owner"))
    )
    return scratch_table(
        cogrouped.applyInArrow(
            encode_block, f"{DOCUMENT_FIELDS}, {_SUM_FIELDS}, symbols binary"
        )
    )


def _baum_welch(
    sequences: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> tuple[HiddenMarkovModel, list[float]]:
    """Fit the HMM. Each pass computes expected counts per partition and sums them element-wise in Spark."""
    hmm = HiddenMarkovModel.initial(
        vocabulary.symbol_counts, config.states, config.seed
    )
    sequences = sequences.select("is_training", "lengths", "symbols")
    likelihoods = []
    for _ in range(config.passes):
        hmm_bc = broadcast(sequences.sparkSession, hmm)
        e_step = partial(_expected_counts, hmm=hmm_bc, window=config.window)
        cells = (
            map_batches(sequences, e_step, "cell long, count double")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        hmm_bc.destroy()
        sums = np.zeros(config.states * (1 + sum(hmm.emission.shape)) + 1)
        sums[cells[0].to_numpy()] = cells[1].to_numpy()
        hmm = HiddenMarkovModel.from_counts(
            sums[:_LIKELIHOOD_CELL].reshape(config.states, -1) + config.smoothing
        )
        likelihoods.append(float(sums[_LIKELIHOOD_CELL]))
        if (
            len(likelihoods) > 1
            and likelihoods[-1] - likelihoods[-2]
            <= config.tolerance * vocabulary.tokens
        ):
            break
    return hmm, likelihoods


def _expected_counts(
    batches: Iterator[pa.RecordBatch], hmm: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(1)
    for symbols, documents in _iter_blocks(batches):
        is_training = documents["is_training"].to_numpy()
        lengths = documents["lengths"].to_numpy()
        training_symbols = symbols[np.repeat(is_training, lengths)]
        sums = sums + np.append(
            *hmm.value.expected_counts(training_symbols, lengths[is_training], window)
        )
    yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums != 0]})


def _score_sequences(sequences: DataFrame, hmm: HiddenMarkovModel) -> DataFrame:
    hmm_bc = broadcast(sequences.sparkSession, hmm)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, documents in _iter_blocks(batches):
            symbol_scores = hmm_bc.value.log_likelihoods(
                symbols, documents["lengths"].to_numpy()
            )
            scores = {
                "doc_id": documents["doc_ids"],
                "is_training": documents["is_training"],
                "n_tokens": documents["lengths"],
                "n_known": documents["known"],
                "unigram_score": documents["unigram"],
                "score": symbol_scores + documents["spelling"].to_numpy(),
            }
            yield from pa.table(scores).to_batches()

    return map_batches(sequences, score_partition, _SCORE_SCHEMA)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield each stored block as a symbol array and a table with one row per document."""
    for batch in batches:
        for block in batch.to_struct_array():
            doc_columns = {
                name: value.values for name, value in block.items() if name != "symbols"
            }
            yield unpack(block["symbols"].as_py()), pa.table(doc_columns)
