"""A quality classifier trained only on trusted documents and unlabelled text.

Training minimises the non-negative positive-unlabelled risk, using the estimated fraction of good
documents as the class prior (``kernels.positive_unlabelled``). Features for the unlabelled texts
are materialized once, and all sums for the prior and the risk are computed over them in Spark.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.corpus import training_sample
from hitparade.llm.exchange import store
from hitparade.llm.kernels import positive_unlabelled
from hitparade.llm.kernels.fitting import sigmoid
from hitparade.llm.kernels.hashing import bucketize, shingles
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import lower_ascii, word_hashes
from hitparade.llm.tasks import (
    map_chunks,
    sum_batch_arrays,
    make_text_udf,
    sanitize_text,
)
from hitparade.sources.scratch import temporary_tables

MAX_TRUSTED_ROWS = 8000

# ASCII character classes. Other symbols form one extra class, and non-ASCII characters count as
# lowercase letters.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\n\r", ".,;:?'\"()-")
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                i
                for i, chars in enumerate(_CHAR_CLASSES)
                if byte >= 128 or chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

_WORD_BUCKETS = 128
_WORD_SCALE = 0.3
_REPEAT_WIDTHS = (1, 2, 4)
N_FEATURES = _N_CHAR_CLASSES**2 + len(_REPEAT_WIDTHS) + _WORD_BUCKETS

# The dtype used to store training features.
STORAGE_DTYPE = np.float16


def extract_features(column: pa.Array) -> np.ndarray:
    """Extract character-class bigram, repetition and hashed bag-of-words features for each text.

    All features are between 0 and 1. A text without words gets a zero vector.
    """
    texts = Ragged.from_arrow(column)
    char_classes = _BYTE_TO_CHAR_CLASS[texts.values]
    prev_classes = np.roll(char_classes, 1)
    prev_classes[texts.starts[texts.lengths > 0]] = _BYTE_TO_CHAR_CLASS[ord("\n")]
    bigram_counts = texts.with_values(
        prev_classes * _N_CHAR_CLASSES + char_classes
    ).histograms(_N_CHAR_CLASSES**2)

    words = word_hashes(lower_ascii(texts))
    n_words = np.maximum(words.lengths, 1)[:, None]
    ngrams_by_width = [shingles(words, width) for width in _REPEAT_WIDTHS]
    repeat_counts = np.column_stack(
        [ngrams.lengths - ngrams.distinct().lengths for ngrams in ngrams_by_width]
    )
    word_counts = words.with_values(bucketize(words.values, _WORD_BUCKETS)).histograms(
        _WORD_BUCKETS
    )
    feature_groups = [
        np.sqrt(bigram_counts / np.maximum(texts.lengths, 1)[:, None]),
        repeat_counts / n_words,
        np.sqrt(word_counts / n_words) * _WORD_SCALE,
    ]
    return (np.hstack(feature_groups) * (words.lengths > 0)[:, None]).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over ``extract_features`` output, with the class prior used in training."""

    weights: np.ndarray
    bias: float
    prior: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the quality score of each text."""
        features = extract_features(texts)
        return sigmoid(
            (features * self.weights).sum(axis=1) + self.bias
        ) * features.any(axis=1)


def score_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace a quality ``score`` column from 0 to 1, where higher is better.

    Each row, including duplicates, is scored independently on its full ``text``, without a shuffle.
    A task needs memory of about 20 times its longest text. Null, empty and blank texts score 0.
    Empty input gives an empty result.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(classifier.probabilities(texts)), "double"
    )
    return documents.withColumn("score", score_udf(sanitize_text()))


def fit_quality_classifier(
    documents: DataFrame, trusted: DataFrame, max_rows: int = MAX_TRUSTED_ROWS
) -> QualityClassifier:
    """Fit a classifier using ``trusted`` (a table of ``doc_id``) as the positive examples.

    Up to ``max_rows`` trusted documents are sampled, ignoring null and duplicate ids. Every row of
    ``documents`` with non-empty text is an unlabelled example. Without any trusted text there is no
    basis for rejecting documents, so all score near 1.
    """
    sample = training_sample(
        documents, trusted.withColumn("label", F.lit(True)), max_rows
    )
    positives = _to_feature_matrix(_build_feature_blocks(sample).toArrow())
    with temporary_tables(documents.sparkSession):
        unlabelled = store(
            _build_feature_blocks(documents.where(F.col("text") != "")), "features"
        )

        def sum_over_unlabelled(
            batch_fn: Callable[[np.ndarray], np.ndarray],
        ) -> np.ndarray:
            return sum_batch_arrays(
                unlabelled,
                lambda batch: batch_fn(_to_feature_matrix(batch)),
                batch_fn(positives[:0]).shape,
            )

        model, prior = positive_unlabelled.fit(
            positives[np.lexsort(positives.T)], sum_over_unlabelled
        )
    return QualityClassifier(model[:-1], model[-1], prior)


def _build_feature_blocks(documents: DataFrame) -> DataFrame:
    """Extract features for all texts, packed into one binary row per chunk."""

    def pack_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        packed = extract_features(chunk["text"]).astype(STORAGE_DTYPE).tobytes()
        return pa.record_batch({"features": [packed]})

    return map_chunks(
        documents.select(sanitize_text().alias("text")),
        pack_features,
        "features binary",
    )


def _to_feature_matrix(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    return Ragged.from_arrow(blocks["features"], STORAGE_DTYPE).values.reshape(
        -1, N_FEATURES
    )
