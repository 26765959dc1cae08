"""Score documents with an n-gram model trained on the corpus, smoothed by deleted interpolation.

The maximum-likelihood estimate of each order is interpolated with the next lower-order model, down
to a uniform distribution. Weights depend on the context count, bucketed by powers of two. They are
fitted by expectation-maximisation on a tenth of the training documents, holding out each document
in turn by subtracting its own counts (Jelinek and Mercer, "Interpolated estimation of Markov
source parameters from sparse data", 1980).

The count tables are as large as the corpus and are never collected. Documents are stored in blocks;
each block shuffles its distinct n-grams for aggregation and receives totals for only those n-grams,
so a frequent n-gram costs one record per block. N-grams are identified by 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.exchange import VARINT, Packets, shard_count, store
from hitparade.llm.kernels import interpolation, varint
from hitparade.llm.kernels.hashing import bucketize, combine_hashes
from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets, run_offsets
from hitparade.llm.kernels.words import lower_ascii, word_hashes
from hitparade.llm.tasks import CHUNK_BYTES, split_batches
from hitparade.sources.scratch import materialize, release, releases_intermediates

ORDER = 3
BLOCK_BYTES = 2**23

_TUNING_STRIDE = 10

# Block roles: scoring only, training, or weight tuning. Tuning documents are also training data.
_SCORED, _COUNTED, _TUNING = range(3)

# Sentinel hashes for the start-of-text context and the end-of-text token.
_START, _END = np.uint64(1), np.uint64(2)

_BLOCKS = (
    "role int, n_docs bigint, n_tokens bigint, n_words bigint, "
    "doc_ids array<bigint>, lengths binary, words binary, tokens binary"
)
_SCORES = (
    "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double"
)
_REQUESTS = Packets(gram=np.uint64, count=VARINT)
_REPLIES = Packets(count=VARINT)


@dataclass(frozen=True)
class _TrainingStats:
    """Document, token and distinct token counts of the training set."""

    n_docs: int
    n_tokens: int
    n_types: int


@releases_intermediates
def score_documents(
    documents: DataFrame,
    training: Column | None = None,
    order: int = ORDER,
    weights: np.ndarray | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows matching ``training`` (all rows by default) and score every row.

    Each text is tokenised into words, with A-Z lowercased, followed by one end token. ``weights``
    is indexed by order and bucket, and is fitted if not provided. Returns one row per input row,
    including duplicates and rows with a null ``doc_id``:

    ``doc_id``, ``trained_on``  row id and whether it was used in training; a null condition is false
    ``n_tokens``, ``n_known``   number of tokens, and how many of them were seen in training
    ``train_tokens``            total number of training tokens
    ``base_score``              log10 probability under a unigram model with add-one smoothing
    ``score``                   log10 probability under the interpolated model

    A null, empty or blank text has only the end token. All unseen words share one out-of-vocabulary
    entry, so both scores are 0 when the training set is empty. Other columns are ignored, and empty
    input produces an empty result.
    """
    if not 1 <= order <= interpolation.MAX_ORDER:
        raise ValueError(
            f"the order must be from 1 to {interpolation.MAX_ORDER}, not {order}"
        )
    blocks = _blocks(
        documents, F.lit(True) if training is None else training, block_bytes
    )
    is_training = F.col("role") != _SCORED
    sizes = [F.when(is_training, F.col(name)) for name in ("n_docs", "n_tokens")]
    n_blocks, n_docs, n_train_tokens, n_words, n_tokens = blocks.agg(
        F.count("*"),
        *(F.zeroifnull(F.sum(size)) for size in [*sizes, "n_words", "n_tokens"]),
    ).first()
    to_blocks = _REPLIES.between(n_blocks)
    n_requests = enumerate([n_words] + [n_tokens] * (order - 1), 1)
    replies, n_distinct = zip(
        *(_ngram_counts_by_block(blocks, n, size, to_blocks) for n, size in n_requests)
    )
    stats = _TrainingStats(n_docs, n_train_tokens, n_distinct[0])
    replies = reduce(DataFrame.unionByName, replies).withColumnRenamed("shard", "block")
    if weights is None:
        weights = _fit_interpolation_weights(blocks, replies, to_blocks, stats, order)

    def score_block(block, block_replies):
        tokens = _block_tokens(block)
        counts = _corpus_counts(tokens, block_replies, to_blocks, order)
        contexts = _context_counts(
            tokens, counts, np.array([stats.n_tokens]), stats.n_docs
        )
        model_probs = interpolation.probabilities(
            counts, contexts, stats.n_types, weights
        )
        base_probs = (counts[0] + 1) / (stats.n_tokens + stats.n_types + 1)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "trained_on": np.full(len(tokens), block["role"][0].as_py() != _SCORED),
                "n_tokens": tokens.lengths,
                "n_known": tokens.sums(counts[0] > 0),
                "base_score": tokens.sums(np.log10(base_probs)),
                "score": tokens.sums(np.log10(model_probs)),
            }
        )

    cogrouped = to_blocks.grouped(blocks, "block").cogroup(
        to_blocks.grouped(replies, "block")
    )
    scores = materialize(cogrouped.applyInArrow(score_block, _SCORES), "scores")
    train_tokens = F.lit(stats.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(*scores.columns[:4], train_tokens, "base_score", "score")


def _blocks(documents: DataFrame, training: Column, block_bytes: int) -> DataFrame:
    """Store documents in single-role blocks, with tokens dictionary-encoded per block."""

    def tokenise(batch: pa.RecordBatch) -> pa.Array:
        words = word_hashes(lower_ascii(Ragged.from_arrow(batch["text"])))
        terminated = np.insert(words.values, words.ends, _END)
        return Ragged(terminated, lengths_to_offsets(words.lengths + 1)).to_arrow()

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([batch["doc_id"] for batch in batches])
        tokens = Ragged.from_arrow(pa.chunked_array(map(tokenise, batches)), np.uint64)
        codes, vocabulary = pd.factorize(tokens.values)
        return pa.record_batch(
            {
                "role": batches[0]["role"][:1],
                "n_docs": [len(tokens)],
                "n_tokens": [len(codes)],
                "n_words": [len(vocabulary)],
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                "lengths": [tokens.lengths.tobytes()],
                "words": [vocabulary.tobytes()],
                "tokens": [varint.encode(codes).values.tobytes()],
            }
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer each role until it fills a block, so rare roles do not produce many small blocks.
        buffers = defaultdict(list)
        for chunk in split_batches(batches, min(block_bytes, CHUNK_BYTES)):
            for role in pc.unique(chunk["role"]).to_pylist():
                buffers[role].append(chunk.filter(pc.equal(chunk["role"], role)))
                if sum(batch.nbytes for batch in buffers[role]) >= block_bytes:
                    yield build_block(buffers.pop(role))
        yield from map(build_block, buffers.values())

    is_tuning = F.xxhash64("text") % _TUNING_STRIDE == 0
    role = (
        F.when(training & is_tuning, _TUNING)
        .when(training, _COUNTED)
        .otherwise(_SCORED)
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), role
    )
    blocks = texts.toDF("doc_id", "text", "role").mapInArrow(pack_blocks, _BLOCKS)
    return store(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _block_tokens(block: pa.Table | pa.RecordBatch) -> Ragged:
    """Decode a single block into the token hashes of each document."""
    lengths = Ragged.from_arrow(block["lengths"], np.int64).values
    vocabulary = Ragged.from_arrow(block["words"], np.uint64).values
    codes = varint.decode(Ragged.from_arrow(block["tokens"]).values)
    return Ragged(vocabulary[codes], lengths_to_offsets(lengths))


def _lag_values(tokens: Ragged, values: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one token within each document, using ``fill_value`` for the first."""
    previous = np.roll(values, 1)
    previous[tokens.starts] = fill_value
    return previous


def _ngram_hashes(tokens: Ragged, order: int) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each token, for each order."""
    ngrams = [tokens.values]
    while len(ngrams) < order:
        ngrams.append(
            combine_hashes(_lag_values(tokens, ngrams[-1], _START), tokens.values)
        )
    return ngrams


def _ngram_counts_by_block(
    blocks: DataFrame, order: int, n_requests: int, to_blocks: Packets
) -> tuple[DataFrame, int]:
    """Store the corpus counts of each block's n-grams of the given order, sorted by hash.

    Returns the counts and the number of distinct n-grams seen in training.
    """
    n_shards = shard_count(blocks.sparkSession, n_requests)
    to_shards = _REQUESTS.between(n_shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams = np.sort(_ngram_hashes(_block_tokens(block), order)[-1])
            offsets = run_offsets(ngrams)
            counts = np.diff(offsets) * (block["role"][0].as_py() != _SCORED)
            ngrams = ngrams[offsets[:-1]]
            block_id = block["block"][0].as_py()
            yield to_shards.pack(
                bucketize(ngrams, n_shards), block_id, gram=ngrams, count=counts
            )

    def sum_counts(shard: int, received: SimpleNamespace) -> pa.RecordBatch:
        codes, _ = pd.factorize(received.gram)
        totals = np.bincount(codes, received.count).astype(np.int64)
        replies = to_blocks.pack(received.sender, shard, count=totals[codes])
        is_first = np.arange(len(replies)) == 0
        return replies.append_column(
            "n_seen", pa.array(is_first * np.count_nonzero(totals))
        )

    requests = blocks.drop("doc_ids").mapInArrow(build_requests, to_shards.schema)
    reduced = store(
        to_shards.reduce(requests, sum_counts, f"{to_blocks.schema}, n_seen bigint"),
        "counts",
    )
    n_seen = reduced.agg(F.zeroifnull(F.sum("n_seen"))).first()[0]
    replies = to_blocks.relayed(reduced)
    if replies is not reduced:
        replies = store(replies, "counts")
        release(reduced)
    return replies.drop("n_seen").withColumn("order", F.lit(order)), n_seen


def _corpus_counts(
    tokens: Ragged, replies: pa.Table, to_blocks: Packets, order: int
) -> list[np.ndarray]:
    """Return the training count of the n-gram ending at each token, for each order."""
    counts = []
    for n, ngrams in enumerate(_ngram_hashes(tokens, order), 1):
        totals = to_blocks.unpack(replies.filter(pc.equal(replies["order"], n))).count
        counts.append(totals[np.unique(ngrams, return_inverse=True)[1]])
    return counts


def _context_counts(
    tokens: Ragged, counts: list[np.ndarray], n_tokens: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    """Return the training count of each token's context, for each order.

    Unless it ends a text, an n-gram is always followed by a token, so its count as a context equals
    its n-gram count.
    """
    return [
        n_tokens,
        *(_lag_values(tokens, lower_counts, n_docs) for lower_counts in counts[:-1]),
    ]


def _fit_interpolation_weights(
    blocks: DataFrame,
    replies: DataFrame,
    to_blocks: Packets,
    stats: _TrainingStats,
    order: int,
) -> np.ndarray:
    """Fit the weights on all tuning tokens, using leave-one-document-out counts."""

    def count_events(block, block_replies):
        tokens = _block_tokens(block)
        counts = _corpus_counts(tokens, block_replies, to_blocks, order)
        for total, ngrams in zip(counts, _ngram_hashes(tokens, order)):
            doc_ngram_ids, _ = pd.factorize(
                combine_hashes(ngrams, tokens.rows().view(np.uint64))
            )
            total -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        n_other_tokens = stats.n_tokens - tokens.each(tokens.lengths)
        contexts = _context_counts(tokens, counts, n_other_tokens, stats.n_docs - 1)
        events, n = np.unique(
            interpolation.quantise_events(counts, contexts), return_counts=True
        )
        return pa.table({"event": events, "n": n})

    tuning = blocks.where(F.col("role") == _TUNING)
    tuning_replies = replies.join(
        materialize(tuning.select("block"), "tuning"), "block", "left_semi"
    )
    events = (
        to_blocks.grouped(tuning, "block")
        .cogroup(to_blocks.grouped(tuning_replies, "block"))
        .applyInArrow(count_events, "event bigint, n bigint")
        .groupBy("event")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("event")
    )
    packed_events = events["event"].to_numpy()
    n = events["n"].to_numpy()
    return interpolation.fit_weights(packed_events, n, order, stats.n_types)
