"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of characters other than letters and combining marks is collapsed to
a single space. Both training and prediction use every n-gram of the full text.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.llm.columns import text_or_empty, with_struct_fields
from cargoloom.llm.workers import (
    map_column_batches,
    broadcast,
    chunk_by_size,
    map_batches,
    lengths_to_offsets,
    to_utf8_bytes,
)
from cargoloom.session import cut_lineage

UNDETERMINED = "und"
MAX_MATRIX_CELLS = 2**25

_LETTER_PATTERN = r"\p{L}"
_STRIDE = 65_536
_COUNT_CHUNK_SIZE = 32 * 1024 * 1024
_BLANK, _TEXT_END = ord(" "), 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Zero-weight sentinel bucket for n-grams that cross a text boundary.
_NO_BUCKET = 0


@cache
def _word_char_mask() -> np.ndarray:
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


@dataclass(frozen=True, eq=False)
class NgramHasher:
    """Hashes n-grams of 1 to `max_order` characters into 2 ** `bucket_bits` buckets."""

    max_order: int
    bucket_bits: int
    in_word: np.ndarray

    @property
    def width(self) -> int:
        return 2**self.bucket_bits + 1

    def sparse_rows(
        self, texts: list[bytes]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the n-gram count matrix as compressed sparse rows, in chunks of bounded size.

        Each chunk has the slice of texts it overlaps, their offsets within it, and its buckets by order and position.
        """
        code_points, offsets = self._code_points(texts)
        for start in range(0, offsets[-1], _STRIDE):
            end = min(start + _STRIDE, offsets[-1])
            hashes = np.zeros(end - start, np.uint32)
            is_valid = np.ones(end - start, bool)
            buckets = np.empty((self.max_order, end - start), np.intp)
            for order in range(self.max_order):
                last_chars = code_points[start + order : end + order]
                hashes = ((hashes >> 15) ^ hashes ^ last_chars) * _HASH_MULTIPLIER
                is_valid &= last_chars != _TEXT_END
                buckets[order] = ((hashes >> (32 - self.bucket_bits)) + 1) * is_valid
            rows = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, end),
            )
            yield rows, np.maximum(offsets[rows] - start, 0), buckets

    def _code_points(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        padded = [f" {text.decode(errors='replace').lower()} \0" for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        code_points = np.where(self.in_word[code_points], code_points, _BLANK)
        code_points[lengths_to_offsets([len(text) for text in padded])[1:] - 1] = (
            _TEXT_END
        )
        code_points = code_points[
            np.r_[True, (code_points[1:] != _BLANK) | (code_points[:-1] != _BLANK)]
        ]
        return (
            np.pad(code_points, (0, self.max_order)),
            np.r_[0, np.flatnonzero(code_points == _TEXT_END) + 1],
        )


@dataclass(frozen=True, eq=False)
class LanguageClassifier:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language, sorted alphabetically."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        """Return the most likely language of each text and its temperature-scaled posterior."""
        log_joint = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts))
        for rows, offsets, buckets in self.hasher.sparse_rows(texts):
            ngram_counts[rows] += np.diff(offsets, append=buckets.shape[1]) * len(
                buckets
            )
            for lang_idx, weights in enumerate(self.log_probabilities):
                log_joint[rows, lang_idx] += np.add.reduceat(
                    weights.take(buckets).sum(axis=0), offsets, dtype=float
                )
        log_joint += self.log_priors
        # Overlapping n-grams double-count evidence, so the unscaled posterior would almost always be 1.
        odds = np.exp(
            (log_joint - log_joint.max(axis=1, keepdims=True))
            / np.sqrt(ngram_counts)[:, None]
        )
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(1 / odds.sum(axis=1))], ["lang_pred", "score"]
        )


def train_classifier(
    docs: DataFrame, max_order: int = 4, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageClassifier:
    """Train on rows with a non-null `lang` and at least one letter in `text`. Rows are not deduplicated.

    Counts are computed per partition and aggregated in Spark; only the language-by-bucket matrix is collected.
    Raises ValueError before collecting if the matrix would exceed `MAX_MATRIX_CELLS` cells.
    """
    hasher = NgramHasher(max_order, bucket_bits, _word_char_mask())
    hasher_bc = broadcast(docs.sparkSession, hasher)
    labelled = docs.filter(
        F.col("lang").isNotNull() & text_or_empty().rlike(_LETTER_PATTERN)
    )
    partial_counts = map_batches(
        labelled.select(
            F.col("lang").cast("string"), to_utf8_bytes("text").alias("text")
        ),
        lambda batches: _count_ngrams(batches, hasher_bc.value),
        "lang string, bucket long, n long",
    )
    bucket_counts = cut_lineage(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    if (
        bucket_counts.filter(F.col("bucket") == _NO_BUCKET).count() * hasher.width
        > MAX_MATRIX_CELLS
    ):
        raise ValueError(
            "There are too many languages for so many buckets. Lower bucket_bits."
        )

    table = bucket_counts.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), hasher.width))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    doc_counts = counts[:, _NO_BUCKET]
    smoothed = counts[:, 1:] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, 1:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Ignore n-grams unseen in training, which would otherwise favour the language with the least text.
    log_probabilities[:, ~counts.any(axis=0)] = 0
    return LanguageClassifier(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and a confidence `score` between 0 and 1. Uses only `text` and requires no shuffle.

    Ties are broken alphabetically. Null texts and texts without letters are labelled `und` with a
    score of 0, as are all texts if the classifier has no languages.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if classifier.languages:
        model_bc = broadcast(docs.sparkSession, classifier)
        model_prediction = map_column_batches(
            lambda texts: model_bc.value.predict(texts.to_pylist()),
            to_utf8_bytes("text"),
            "lang_pred string, score double",
        )
        prediction = F.when(
            text_or_empty().rlike(_LETTER_PATTERN), model_prediction
        ).otherwise(prediction)
    return with_struct_fields(docs, prediction)


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.8
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least `min_score`, without adding columns.

    If the classifier has no languages, only texts without letters are dropped.
    """
    if not classifier.languages:
        return docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), classifier
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by language and bucket. `_NO_BUCKET` holds the document count."""
    for chunk in chunk_by_size(batches, lambda batch: batch.nbytes, _COUNT_CHUNK_SIZE):
        for language in pa.chunked_array([batch["lang"] for batch in chunk]).unique():
            counts = np.zeros(hasher.width, np.int64)
            doc_count = 0
            for batch in chunk:
                texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                doc_count += len(texts)
                for _, _, buckets in hasher.sparse_rows(texts) if texts else ():
                    counts += np.bincount(buckets.ravel(), minlength=hasher.width)
            counts[_NO_BUCKET] = doc_count
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )
