"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and one binary classifier over hashed byte n-grams predicts each bit
(Dietterich and Bakiri, JAIR 1995). Loss-weighted decoding selects the language whose codeword has
the lowest loss, weighting each bit by its classifier's reliability for that language
(Escalera, Pujol and Radeva, "On the decoding process in ternary error-correcting output codes",
TPAMI 2010). The large Hamming distance between codewords makes decoding robust to a few bit errors.

Mixed-language text gives uncertain predictions for the bits where the codewords differ, and text in
an unknown script does so for all bits. The distance to the nearest codeword then exceeds the
error-correction radius, so the text is flagged as ambiguous.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.corpus import training_sample, with_struct_fields
from hitparade.llm.kernels.fitting import minimise_adam, sigmoid
from hitparade.llm.kernels.hashing import GOLDEN_GAMMA
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import byte_ngrams, truncate_ngrams, normalise_words
from hitparade.llm.tasks import make_text_udf, sanitize_text

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000

# A text is ambiguous if its top two language probabilities differ by less than this.
MIN_MARGIN = 0.5

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 12
_N_FEATURES = 2**_FEATURE_BITS
_CHUNK_BYTES = 2**17

# Short texts have smaller margins on all bits, so allow down to this fraction of the typical margin.
_FAINTEST = 0.4

_CODE_TRIALS = 20
_DRAWS_PER_BIT = 8
_N_FOLDS = 4
_BATCH_ROWS = 256
_PENALTY = 1e-5


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-gram frequencies."""
    ngrams = byte_ngrams(normalise_words(texts), max(_NGRAM_ORDERS))
    counts = 0
    for order in _NGRAM_ORDERS:
        hashed = (
            truncate_ngrams(ngrams.values, order) * GOLDEN_GAMMA >> 64 - _FEATURE_BITS
        )
        counts += ngrams.with_values(hashed.view(np.int64)).histograms(_N_FEATURES)
    totals = np.maximum(ngrams.lengths * len(_NGRAM_ORDERS), 1).astype(np.float32)
    return np.sqrt(counts.astype(np.float32) / totals[:, None])


def generate_codewords(n_languages: int) -> np.ndarray:
    """Generate a code matrix with one row of 1 and -1 values per language.

    Each bit is a distinct random binary split of the languages. With few languages, every possible
    split is used. Several candidate matrices are sampled, and the one with the largest minimum
    Hamming distance is returned.
    """
    n_bits = math.ceil(10 * math.log2(max(n_languages, 2)))
    rng = np.random.default_rng(0)

    def sample_code() -> np.ndarray:
        splits = rng.integers(2, size=(_DRAWS_PER_BIT * n_bits, max(n_languages, 2)))
        splits = np.unique(splits ^ splits[:, -1:], axis=0)
        return (
            2 * rng.permutation(splits[splits.any(axis=1)])[:n_bits, :n_languages].T - 1
        )

    return max((sample_code() for _ in range(_CODE_TRIALS)), key=separation)


def separation(code: np.ndarray) -> float:
    """Return the minimum normalised Hamming distance between codewords; 1 if there is only one."""
    similarity = (code / code.shape[1]) @ code.T - 2 * np.eye(len(code))
    return (1 - similarity.max()) / 2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted ECOC model: languages, their codewords, and one classifier per bit.

    ``bit_weights`` holds each classifier's reliability on held-out texts, and ``usual_margins`` its
    typical margin for the correct value. Both are indexed by language and bit.
    """

    languages: list[str]
    code: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray
    usual_margins: np.ndarray

    @cached_property
    def radius(self) -> float:
        """The error-correction radius, beyond which a text is flagged as ambiguous."""
        return separation(self.code) / 2

    def distances(self, margins: np.ndarray, language_ids: np.ndarray) -> np.ndarray:
        """Return each text's weighted soft Hamming distance to the given language's codeword."""
        weights = self.bit_weights[language_ids] / self.code.shape[1]
        agreement = margins * self.code[language_ids] / self.usual_margins[language_ids]
        scale = np.maximum((weights * agreement).sum(axis=1, keepdims=True), _FAINTEST)
        return (weights * np.clip(1 - agreement / scale, 0, 1)).sum(axis=1)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = positive_loss @ (self.bit_weights * (self.code > 0)).T
        losses += negative_loss @ (self.bit_weights * (self.code < 0)).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, score and ambiguity flag for each text."""
        features = extract_features(texts)
        is_scorable = features.any(axis=1) & bool(self.languages)
        predicted_ids = np.full(len(features), len(self.languages))
        scores = np.zeros(len(features))
        is_ambiguous = np.ones(len(features), bool)
        if is_scorable.any():
            margins = features[is_scorable] @ self.classifiers
            probabilities = self.decode(margins)
            predicted_ids[is_scorable] = probabilities.argmax(axis=1)
            second, best = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]), axis=1)[
                :, -2:
            ].T
            distances = self.distances(margins, predicted_ids[is_scorable])
            scores[is_scorable] = best * np.maximum(1 - distances, 0)
            is_ambiguous[is_scorable] = (best - second < MIN_MARGIN) | (
                distances > self.radius
            )
        fields = [
            pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            scores,
            is_ambiguous,
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])


def predict_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

    The score is the language's probability, discounted by the text's distance from its codeword. A
    text is ambiguous if another language is almost as likely, or if that distance is too large.

    Each row, including duplicates, is classified independently on its full ``text``, without a
    shuffle. A task needs memory of about 30 times its longest text. Null texts and texts without
    letters are labelled ``und``, scored 0 and flagged as ambiguous, as are all texts if the model
    has no languages. Ties go to the language that sorts first. Empty input gives an empty result.
    """
    schema = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    predict_udf = make_text_udf(identifier.verdicts, schema, _CHUNK_BYTES)
    clean_text = F.when(F.col("text").rlike(r"\p{L}"), sanitize_text()).otherwise("")
    return with_struct_fields(
        documents, predict_udf(clean_text), ["lang_pred", "score", "ambiguous"]
    )


def fit_language_identifier(
    documents: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageIdentifier:
    """Fit a model to the ``lang`` labels of a balanced sample of up to ``max_rows`` documents.

    Duplicates and rows without ``doc_id``, ``lang`` or text are ignored.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    features_udf = make_text_udf(
        lambda texts: pa.array(map(bytes, extract_features(texts).astype(np.float16))),
        "binary",
        _CHUNK_BYTES,
    )
    sample = (
        training_sample(documents, labels, max_rows)
        .select("doc_id", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    features = Ragged.from_arrow(sample["features"], np.float16).values.reshape(
        -1, _N_FEATURES
    )
    return fit_codes(features.astype(np.float32), sample["label"].to_pylist())


def fit_codes(features: np.ndarray, labels: list[str]) -> LanguageIdentifier:
    """Train one classifier per bit and estimate its reliability by cross-validation."""
    if not labels:
        return LanguageIdentifier([], *np.zeros((4, 0, 0)))
    languages, language_ids = np.unique(np.array(labels, object), return_inverse=True)
    code = generate_codewords(len(languages))
    targets = code[language_ids]
    folds = np.arange(len(features)) % _N_FOLDS
    cv_margins = np.zeros(targets.shape)
    for held_out in (folds == fold for fold in range(_N_FOLDS)):
        cv_margins[held_out] = (
            features[held_out]
            @ _train_bit_classifiers(features[~held_out], targets[~held_out] > 0)
            * targets[held_out]
        )

    # Weight each bit by its log-odds of being correct, with a small floor for chance-level bits.
    by_language = [cv_margins[language_ids == i] for i in range(len(languages))]
    odds = [
        (sigmoid(margins).sum(axis=0) + 1) / (sigmoid(-margins).sum(axis=0) + 1)
        for margins in by_language
    ]
    reliability = np.maximum(np.log(odds), 0.1)
    median_margins = np.maximum(
        [np.median(margins, axis=0) for margins in by_language], 1
    )
    classifiers = _train_bit_classifiers(features, targets > 0).astype(np.float64)
    bit_weights = reliability / reliability.mean(axis=1, keepdims=True)
    return LanguageIdentifier(
        languages.tolist(), code, classifiers, bit_weights, median_margins
    )


def _train_bit_classifiers(features: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Fit a logistic regression for each column of ``bits``."""
    n_batches = max(math.ceil(len(features) / _BATCH_ROWS), 1)
    batches = cycle(slice(start, None, n_batches) for start in range(n_batches))

    def gradient(weights: np.ndarray) -> np.ndarray:
        batch = next(batches)
        errors = sigmoid(features[batch] @ weights) - bits[batch]
        return features[batch].T @ errors / max(len(errors), 1) + _PENALTY * weights

    return minimise_adam(
        gradient, np.zeros((_N_FEATURES, bits.shape[1]), np.float32), rate=0.05
    )
