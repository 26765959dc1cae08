"""Kneser-Ney language models for two text classes, trained in Spark.

No n-grams are pruned, and no single process has to hold all of them:

1. Spark computes the document frequency and continuation count of each n-gram.
2. N-grams are sharded by their second-to-last symbol, which co-locates each with its suffixes and
   the other n-grams of its context. Unigrams are replicated to the shards that back off to them.
3. Each shard converts its counts to weights (``kernels.kneser_ney``), which are stored as a table.

Texts are split into folds, and the same steps produce the full models and the leave-one-fold-out
models. The latter only score their held-out fold, so they store only the weights that fold needs.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.exchange import shard_count
from hitparade.llm.kernels import kneser_ney
from hitparade.llm.kernels.kneser_ney import NgramCounts, SymbolView
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import byte_ngrams, normalise_words, word_hashes
from hitparade.llm.lookups import (
    PART_BYTES,
    SUMS_COLUMN,
    LookupPartition,
    with_lookup_sums,
)
from hitparade.llm.tasks import map_chunks, sum_batch_arrays
from hitparade.sources.scratch import materialize, release

WORDS = SymbolView(number=0, symbol_bits=28, order=2)
BYTES = SymbolView(number=1, symbol_bits=8, order=5)
VIEWS = (WORDS, BYTES)

N_FOLDS = 4

# Models are indexed by their held-out fold; the last model is trained on all folds.
_MODELS = range(N_FOLDS + 1)
_DOC_FREQ_COLUMNS = [
    f"holders_{fold}_{label}" for fold in range(N_FOLDS) for label in range(2)
]
_COUNT_COLUMNS = [f"count_{model}" for model in _MODELS]
_WEIGHT_COLUMNS = [f"weight_{model}" for model in _MODELS]
_NGRAM_KEY = ["view", "n", "gram"]

_NGRAMS_PER_SHARD = 100_000
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class ClassModels:
    """The materialized n-gram ``weights``, plus the empty-context weight per view and model."""

    weights: DataFrame
    empty_weights: np.ndarray

    def with_margins(
        self, rows: DataFrame, without_fold: int = N_FOLDS, part_bytes: int = PART_BYTES
    ) -> DataFrame:
        """Add per-view ``margins`` for each valid ``text``; texts with no words get NaN.

        A margin is the per-symbol log-likelihood under class 1 minus that under class 0. Pass a
        fold as ``without_fold`` to score its training texts out of fold.
        """
        lookup = self.weights.select(
            "key", F.col(_WEIGHT_COLUMNS[without_fold]).alias("weight")
        )
        lookup = lookup.where(F.col("weight") != 0)
        rows = with_lookup_sums(
            rows,
            F.col("text"),
            lookup,
            _partial_mean_weights,
            "double",
            part_bytes,
            _CHUNK_BYTES,
        )
        biases = F.lit(self.empty_weights[:, without_fold].tolist())
        return rows.withColumn(
            "margins", F.zip_with(SUMS_COLUMN, biases, lambda a, b: a + b)
        ).drop(SUMS_COLUMN)


def _ngrams(column: pa.Array) -> list[Ragged]:
    """Return, per view, the longest n-gram ending at each symbol of each text."""
    texts = normalise_words(column, keep_digits=True)
    words = word_hashes(texts)
    byte_grams = byte_ngrams(texts, BYTES.order)
    symbols = (words.values >> (64 - WORDS.symbol_bits)).view(np.int64)
    prev_symbols = np.roll(symbols, 1)
    prev_symbols[words.starts[words.lengths > 0]] = 0
    word_grams = words.with_values((prev_symbols << WORDS.symbol_bits) | symbols)
    return [word_grams, byte_grams.with_values(byte_grams.values.view(np.int64))]


def _partial_mean_weights(weights: LookupPartition, column: pa.Array) -> np.ndarray:
    """Return one lookup partition's contribution to the mean symbol weight, per text and view."""
    means = []
    for view, grams in zip(VIEWS, _ngrams(column)):
        codes, unique_grams = pd.factorize(grams.values, sort=True, size_hint=2**16)
        gram_weights = np.zeros((len(unique_grams), 1))
        for n in range(1, view.order + 1):
            suffixes = view.suffixes(unique_grams, n)
            gram_weights += weights[view.keys(suffixes, n)]
            if n > 1:
                gram_weights += weights[
                    view.keys(view.contexts(suffixes), n - 1, as_context=True)
                ]
        means.append(
            grams.sums(gram_weights[codes, 0])
            / np.where(grams.lengths, grams.lengths, np.nan)
        )
    return np.column_stack(means)


def fit_class_models(texts: DataFrame) -> ClassModels:
    """Fit the models on a materialized table of valid ``text``, boolean ``label`` and ``fold``."""
    n_texts = np.zeros((1, N_FOLDS, 2))
    for fold, label, n in texts.groupBy("fold", "label").count().collect():
        n_texts[0, fold, int(label)] = n
    n_texts = _fold_to_model_counts(n_texts)[:, 0]
    priors = (n_texts[:, 1] + 0.5) / (n_texts.sum(axis=1) + 1)

    doc_freqs = materialize(_count_doc_freqs(texts), "n-grams")
    n_shards = shard_count(texts.sparkSession, doc_freqs.count(), _NGRAMS_PER_SHARD)
    ngram_counts = materialize(
        _count_continuations(doc_freqs, n_shards), "n-gram-counts"
    )
    release(doc_freqs)
    unigram_masses = _unigram_masses(ngram_counts, priors)
    weights = materialize(
        _estimate_weights(ngram_counts, priors, unigram_masses), "n-gram-weights"
    )
    release(ngram_counts)
    nonzero_masses = np.where(unigram_masses > 0, unigram_masses, 1).reshape(-1, 2, 2)
    return ClassModels(
        weights, kneser_ney.backoff_weights(nonzero_masses).reshape(len(VIEWS), -1)
    )


def _fold_to_model_counts(fold_counts: np.ndarray) -> np.ndarray:
    """Convert counts indexed by (row, fold, class) to counts indexed by (model, row, class)."""
    held_out = np.pad(fold_counts, [(0, 0), (0, 1), (0, 0)])
    return fold_counts.sum(axis=1) - held_out.swapaxes(0, 1)


def _doc_freqs_and_counts(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    doc_freqs = np.column_stack(rows.select(_DOC_FREQ_COLUMNS).columns).reshape(
        -1, N_FOLDS, 2
    )
    return _fold_to_model_counts(doc_freqs), np.stack(
        rows.select(_COUNT_COLUMNS).columns
    )


def _count_doc_freqs(texts: DataFrame) -> DataFrame:
    """Compute the document frequency of each n-gram, per fold and class."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        fold_class_ids = 2 * chunk["fold"].to_numpy() + np.array(chunk["label"])
        batches = []
        for view, doc_grams in zip(VIEWS, _ngrams(chunk["text"])):
            for n in range(view.order, 0, -1):
                doc_grams = doc_grams.with_values(
                    view.suffixes(doc_grams.values, n)
                ).distinct()
                codes, grams = pd.factorize(doc_grams.values)
                bins = doc_grams.each(fold_class_ids) * len(grams) + codes
                doc_freqs = np.bincount(
                    bins, minlength=len(_DOC_FREQ_COLUMNS) * len(grams)
                )
                columns = [*np.broadcast_arrays(view.number, n, grams)]
                columns += np.split(doc_freqs, len(_DOC_FREQ_COLUMNS))
                batches.append(pa.record_batch(columns, _NGRAM_KEY + _DOC_FREQ_COLUMNS))
        return pa.concat_batches(batches)

    schema = ", ".join(f"{name} bigint" for name in _NGRAM_KEY + _DOC_FREQ_COLUMNS)
    totals = (F.sum(name).cast("int").alias(name) for name in _DOC_FREQ_COLUMNS)
    return map_chunks(texts, count_chunk, schema).groupBy(*_NGRAM_KEY).agg(*totals)


def _count_continuations(doc_freqs: DataFrame, n_shards: int) -> DataFrame:
    """Add each n-gram's ``shard`` and its Kneser-Ney count for every model.

    The count is the document frequency for highest-order n-grams, and otherwise the continuation
    count (the number of n-grams it is the suffix of). When a unigram is replicated across shards,
    exactly one replica has ``is_first`` set.
    """
    view, n, gram, shard = map(F.col, [*_NGRAM_KEY, "shard"])
    bits = F.lit([v.symbol_bits for v in VIEWS])[view.cast("int")]
    order = F.lit([v.order for v in VIEWS])[view.cast("int")]

    def extract_suffix(packed: Column, n_symbols: Column) -> Column:
        one = F.lit(1).cast("bigint")
        return packed % F.call_function(
            "shiftleft", one, (n_symbols * bits).cast("int")
        )

    def sum_doc_freqs(model: int) -> Column:
        return sum(
            F.col(name)
            for index, name in enumerate(_DOC_FREQ_COLUMNS)
            if index // 2 != model
        )

    penultimate_symbol = extract_suffix(
        F.call_function("shiftright", gram, bits), F.lit(1)
    )
    shard_id = F.pmod(F.xxhash64(view, penultimate_symbol), F.lit(n_shards))
    higher_order = doc_freqs.where(n > 1).withColumn("shard", shard_id)
    ngram_window = Window.partitionBy(*_NGRAM_KEY)
    top_order = higher_order.where(n == order).withColumns(
        dict(zip(_COUNT_COLUMNS, map(sum_doc_freqs, _MODELS)))
    )
    suffixes = (
        higher_order.groupBy(view, n - 1, extract_suffix(gram, n - 1), shard)
        .agg(*(F.count_if(sum_doc_freqs(model) > 0) for model in _MODELS))
        .toDF(*_NGRAM_KEY, "shard", *_COUNT_COLUMNS)
        .join(doc_freqs.where(n < order), _NGRAM_KEY)
        .withColumns({name: F.sum(name).over(ngram_window) for name in _COUNT_COLUMNS})
        .withColumn("is_first", shard == F.min(shard).over(ngram_window))
    )
    return top_order.withColumn("is_first", F.lit(True)).unionByName(suffixes)


def _unigram_masses(ngram_counts: DataFrame, priors: np.ndarray) -> np.ndarray:
    """Sum ``kneser_ney.masses`` over all unigrams, per view and model."""

    def sum_masses(rows: pa.RecordBatch) -> np.ndarray:
        model_masses = [
            kneser_ney.masses(counts, kneser_ney.class_shares(doc_freqs, prior)).T
            * (counts > 0)
            for doc_freqs, counts, prior in zip(*_doc_freqs_and_counts(rows), priors)
        ]
        view_mask = np.equal.outer(range(len(VIEWS)), rows["view"].to_numpy())
        return np.einsum("vr,mckr->vmkc", view_mask, model_masses)

    unigrams = ngram_counts.where((F.col("n") == 1) & F.col("is_first"))
    return sum_batch_arrays(unigrams, sum_masses, (len(VIEWS), len(_MODELS), 2, 2))


def _estimate_weights(
    ngram_counts: DataFrame, priors: np.ndarray, unigram_masses: np.ndarray
) -> DataFrame:
    """Return the ``key`` and per-model weights of every n-gram and context; 0 where unused."""

    def estimate_shard(rows):
        rows = rows.sort_by("gram")
        view, (doc_freqs, counts) = VIEWS[
            rows["view"][0].as_py()
        ], _doc_freqs_and_counts(rows)
        n, grams, is_first = (
            rows[name].to_numpy() for name in ("n", "gram", "is_first")
        )

        def estimate_model(model: int) -> tuple[np.ndarray, np.ndarray]:
            masks = (
                (n == order) & (counts[model] > 0) for order in range(1, view.order + 1)
            )
            counts_by_order = [
                NgramCounts(grams[mask], counts[model, mask], doc_freqs[model, mask])
                for mask in masks
            ]
            masses = unigram_masses[view.number, model]
            return kneser_ney.weights(view, counts_by_order, priors[model], masses)

        keys = np.sort(estimate_model(N_FOLDS)[0])
        weight_matrix = np.zeros((len(_MODELS), len(keys)), np.float32)
        for model in np.flatnonzero(counts.any(axis=1)):
            model_keys, weights = estimate_model(model)
            weight_matrix[model, keys.searchsorted(model_keys)] = weights
        lookup_keys = np.stack(
            [view.keys(grams, n), view.keys(view.contexts(grams), n - 1, True)]
        )
        for fold in range(N_FOLDS):
            in_fold = (doc_freqs[N_FOLDS] > doc_freqs[fold]).any(axis=1)
            weight_matrix[fold, ~np.isin(keys, lookup_keys[:, in_fold])] = 0
        is_primary = ~np.isin(keys, view.keys(grams[~is_first], 1))
        return pa.table(
            [keys[is_primary], *weight_matrix[:, is_primary]], ["key", *_WEIGHT_COLUMNS]
        )

    schema = ", ".join(["key bigint", *(f"{name} float" for name in _WEIGHT_COLUMNS)])
    return ngram_counts.groupBy("view", "shard").applyInArrow(estimate_shard, schema)
