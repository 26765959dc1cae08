"""Exact Jaccard similarity self-join over the token sets of a corpus.

1. Shuffle postings by token once to get exact document frequencies. Most tokens occur in only one
   document and are dropped.
2. Sort each document's remaining tokens by ascending frequency and select its prefix. Most
   documents have no shared prefix token and are pruned; identical sets are deduplicated.
3. Matching sets share a prefix token, so assign each set to the bucket of each of its prefix
   tokens. A bucket is keyed by the first document containing the token, which is the same for
   nearly all tokens of near-duplicates: a set is shuffled once or twice rather than once per token.
4. Join each bucket in tiles of bounded size (``kernels.prefix_join``).

The smaller set of a matching pair shares a token of its core, a shorter prefix, with the larger.
Two sets therefore need no comparison in a bucket that is in neither's core, which prunes pages that
only share a template.

Tokens are 64-bit hashes; barring hash collisions, there are no false negatives or false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.corpus import deduplicate_by_key, total_text_bytes, select_texts
from hitparade.llm.exchange import VARINT, Packets, detect_hot_keys, shard_count, store
from hitparade.llm.kernels import varint
from hitparade.llm.kernels.hashing import bucketize, combine_hashes, mix64
from hitparade.llm.kernels.prefix_join import PrefixIndex, PrefixRule
from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets, run_offsets
from hitparade.llm.tasks import map_chunks, rebatch_by_group
from hitparade.operators.components import smallest_reachable
from hitparade.operators.joins import lookup_join
from hitparade.operators.ordering import top_per_group
from hitparade.sources.scratch import materialize, releases_intermediates

_PIECE_BYTES = 2**21

# Each document emits its set size along with its tokens. It comes back as a record with holders=0.
_POSTINGS = Packets(token_or_size=np.uint64, doc=np.int64, is_size=np.bool_)
_SHARED = Packets(
    doc=np.int64, token_or_size=VARINT, holders=VARINT, first_holder=np.int64
)

_SETS = (
    "doc_id bigint, size bigint, n_listed bigint, listed binary, matches bigint, "
    "mean_holders double, buckets array<bigint>, core_buckets array<bigint>"
)
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_TILE = ("bucket", "low", "high")

# Fixed overhead per set, in tokens, when estimating the load of a tile.
_SET_LOAD = 500

# First-pass parts are smaller, since a few members per part are enough to connect a large group.
_FIRST_PARTS_PER_PART = 8
_N_PIVOTS = 3


@dataclass(frozen=True)
class SetJoin:
    """Tokenization and partitioning settings for a set similarity join.

    ``sets_of`` returns each text's distinct tokens, about one per ``bytes_per_token`` bytes. With
    ``by_length``, only sets in the same or adjacent length partitions are compared. A tile joins
    two parts of about ``part_sets`` sets each. Tokens that occur in more than ``hot_texts``
    documents are salted across all shards.
    """

    sets_of: Callable[[pa.Array], Ragged]
    bytes_per_token: int
    rule: PrefixRule
    by_length: bool = False
    part_sets: int = 500
    hot_texts: int = 8192


@releases_intermediates
def linked_components(documents: DataFrame, join: SetJoin) -> DataFrame:
    """Return each ``doc_id``, its set ``size`` and its component's minimum id (``component_id``).

    A skewed bucket is first joined in overlapping random parts, each including the bucket's pivots.
    This connects its large groups in linear time, even those connected only through one original
    document. The second pass can then skip all pairs within the bucket's largest component.
    """
    sets = _ranked_sets(documents, join)
    members, duplicate_edges = _bucket_members(sets)
    skewed = _find_skewed_buckets(
        members, max(join.part_sets // _FIRST_PARTS_PER_PART, 1)
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    part_ids = F.array_distinct(F.array(_part(n_parts, seed=0), _part(n_parts, seed=1)))
    tiles = (
        lookup_join(members, skewed, "bucket")
        .withColumn("part", F.explode(part_ids))
        .unionByName(_select_pivots(members.join(skewed, "bucket")))
        .withColumns({"other": F.col("part"), "component": F.col("doc_id")})
    )
    groups = smallest_reachable(
        duplicate_edges.unionByName(_join_tiles(tiles, join.rule))
    )
    if not skewed.isEmpty():
        skewed_members = members.join(skewed, "bucket").where(
            _meets_min_overlap(join.rule)
        )
        skewed_members = _with_component(skewed_members.select(members.columns), groups)
        tiles = _build_candidate_tiles(store(skewed_members, "crowds"), join.part_sets)
        missed_edges = _join_tiles(tiles, join.rule).select("a", "b")
        groups = smallest_reachable(groups.toDF("a", "b").unionByName(missed_edges))
    return _with_component(sets, groups).select(
        "doc_id", "size", F.col("component").alias("component_id")
    )


@releases_intermediates
def linked_pairs(documents: DataFrame, join: SetJoin) -> DataFrame:
    """Return all matching pairs as ``a`` < ``b`` with their ``similarity``.

    Documents with identical sets are represented by their minimum id. The duplicates are paired
    only with that representative, at a similarity of 1; all other pairs are of representatives.
    """
    members, duplicate_edges = _bucket_members(_ranked_sets(documents, join))
    n_parts = F.coalesce("n_parts", F.lit(1))
    tiles = (
        lookup_join(members, _find_skewed_buckets(members, join.part_sets), "bucket")
        .withColumn("part", _part(n_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    )
    return _join_tiles(tiles, join.rule).distinct().unionByName(duplicate_edges)


def _ranked_sets(documents: DataFrame, join: SetJoin) -> DataFrame:
    """Build and store one row per document. Only match candidates list tokens and buckets."""
    texts = select_texts(deduplicate_by_key(documents))
    n_shards = shard_count(
        texts.sparkSession, total_text_bytes(texts) // join.bytes_per_token
    )
    token_shuffle = _POSTINGS.between(n_shards)
    doc_shuffle = _SHARED.between(n_shards)
    hot = detect_hot_keys(texts, join.sets_of, join.hot_texts)

    def emit_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids = chunk["doc_id"].to_numpy()
        sets = join.sets_of(chunk["text"])
        docs = np.concatenate([sets.each(ids), ids])
        tokens = np.concatenate([sets.values, sets.lengths.view(np.uint64)])
        shard_keys = np.concatenate([sets.values, mix64(ids)])
        salted, _ = hot.find(sets.values)
        shard_keys[salted] = mix64(docs[salted])
        is_size = np.arange(len(docs)) >= len(sets.values)
        shards = bucketize(shard_keys, n_shards)
        return token_shuffle.pack(
            shards, token_or_size=tokens, doc=docs, is_size=is_size
        )

    def count_doc_frequencies(shard: int, postings: SimpleNamespace) -> pa.RecordBatch:
        values = postings.token_or_size
        size_rows = np.flatnonzero(postings.is_size)
        order = np.flatnonzero(~postings.is_size)
        order = order[np.argsort(values[order])]
        lists = Ragged(order, run_offsets(values[order]))
        hot_lists, hot_ids = hot.find(values[order[lists.starts]])
        shared = lists.lengths > 1
        shared[hot_lists] = True
        lists = lists.take(np.flatnonzero(shared))
        hot_lists = np.cumsum(shared)[hot_lists] - 1

        # Map shared tokens to compact ids. Hot tokens get the same values in every shard.
        ids = len(hot.keys) + np.arange(len(lists)) * n_shards + shard
        first_doc_ids = np.minimum.reduceat(postings.doc[lists.values], lists.starts)
        doc_freqs = lists.lengths.copy()
        ids[hot_lists], doc_freqs[hot_lists] = hot_ids, hot.n_texts[hot_ids]
        first_doc_ids[hot_lists] = hot.first_holder[hot_ids]

        output_rows = np.concatenate([lists.values, size_rows])
        fields = {
            "doc": postings.doc[output_rows],
            "token_or_size": np.concatenate(
                [lists.each(ids), values[size_rows].view(np.int64)]
            ),
            "holders": np.pad(lists.each(doc_freqs), (0, len(size_rows))),
            "first_holder": np.pad(lists.each(first_doc_ids), (0, len(size_rows))),
        }
        doc_order = np.argsort(output_rows)
        fields = {name: values[doc_order] for name, values in fields.items()}
        return doc_shuffle.pack(bucketize(mix64(fields["doc"]), n_shards), **fields)

    postings = map_chunks(texts, emit_postings, token_shuffle.schema, _PIECE_BYTES)
    shared = token_shuffle.reduce(postings, count_doc_frequencies, doc_shuffle.schema)
    sets = doc_shuffle.reduce(
        shared, lambda _, records: _build_prefix_sets(records, join), _SETS
    )
    return store(sets, "sets")


def _build_prefix_sets(shared: SimpleNamespace, join: SetJoin) -> pa.RecordBatch:
    """Sort each document's shared tokens by frequency and compute its prefix and buckets."""
    values = shared.token_or_size
    order = np.lexsort((values, shared.holders, shared.doc))
    records = Ragged(order, run_offsets(shared.doc[order]))
    ids = shared.doc[order[records.starts]]
    sizes = values[order[records.starts]]
    prefix_lengths = join.rule.prefix_lengths(sizes, records.lengths - 1)
    listed = records.where(
        (shared.holders[order] > 0) & records.each(prefix_lengths > 0)
    )
    doc_freqs = listed.with_values(shared.holders[listed.values])
    encoded = varint.encode(values[listed.values])

    # With by_length, a set goes to its own partition and the next, to be compared with larger sets.
    def get_buckets(lengths: np.ndarray, shifts: list[int]) -> pa.Array:
        prefix = listed.where(listed.places() < listed.each(lengths))
        buckets = prefix.with_values(shared.first_holder[prefix.values]).distinct()
        if join.by_length:
            partitions = (
                buckets.each(join.rule.length_partitions(sizes))[:, None] + shifts
            )
            keys = combine_hashes(
                mix64(buckets.values)[:, None], partitions.view(np.uint64)
            )
            buckets = Ragged(keys.ravel().view(np.int64), len(shifts) * buckets.offsets)
        return pa.ListArray.from_arrays(buckets.offsets, buckets.values)

    return pa.record_batch(
        {
            "doc_id": ids,
            "size": sizes,
            "n_listed": listed.lengths,
            "listed": Ragged(
                encoded.values, encoded.offsets[listed.offsets]
            ).to_arrow(),
            "matches": join.rule.cheapest_matches(doc_freqs, prefix_lengths),
            "mean_holders": doc_freqs.sums(doc_freqs.values) / np.maximum(sizes, 1),
            "buckets": get_buckets(prefix_lengths, shifts=[0, 1]),
            "core_buckets": get_buckets(
                join.rule.core_lengths(sizes, listed.lengths), shifts=[1]
            ),
        }
    )


def _bucket_members(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets per ``bucket``, and edges from representatives to duplicates."""
    fully_listed = F.col("n_listed") == F.col("size")
    digest = F.when(fully_listed, F.sha2("listed", 256)).otherwise(
        F.col("doc_id").cast("string")
    )
    eligible = sets.where(F.col("n_listed") > 0).withColumn("digest", digest)
    distinct = eligible.groupBy(*eligible.drop("doc_id").columns).agg(
        F.min("doc_id").alias("a")
    )
    distinct = store(distinct, "distinct-sets")
    duplicate_edges = (
        eligible.select("digest", F.col("doc_id").alias("b"))
        .join(distinct.select("digest", "a"), "digest")
        .where(F.col("a") != F.col("b"))
        .select("a", "b", F.lit(1.0).alias("similarity"))
    )
    members = (
        distinct.withColumn("bucket", F.explode("buckets"))
        .withColumn("is_core", F.array_contains("core_buckets", F.col("bucket")))
        .drop("digest", "buckets", "core_buckets")
    )
    return members.withColumnRenamed("a", "doc_id"), materialize(
        duplicate_edges, "copies"
    )


def _load(part_sets: int) -> Column:
    """Sum the sets' load exactly, in parts. Each is capped so that any two sets fit in one part."""
    set_load = (F.col("n_listed") + _SET_LOAD) / (part_sets * _SET_LOAD)
    return F.sum(F.least(set_load, F.lit(0.5)).cast("decimal(9, 8)"))


def _ceil_to_bigint(value: Column) -> Column:
    return F.ceil(value).cast("bigint")


def _part(n_parts: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "bucket", "doc_id"), n_parts)


def _find_skewed_buckets(members: DataFrame, part_sets: int) -> DataFrame:
    n_parts = _ceil_to_bigint(_load(part_sets)).alias("n_parts")
    bucket_stats = members.groupBy("bucket").agg(
        n_parts, F.min("size").alias("least_size")
    )
    return materialize(bucket_stats.where(F.col("n_parts") > 1), "crowded")


def _select_pivots(skewed_members: DataFrame) -> DataFrame:
    """Replicate a bucket's likely originals, its sets with the commonest tokens, to every part."""
    pivots = top_per_group(
        skewed_members, "bucket", [F.desc("mean_holders"), "doc_id"], _N_PIVOTS
    )

    # Explode in two stages so that no single task generates all the replicas for a huge bucket.
    first = F.col("first")
    last = F.col("n_parts") - 1
    stride = _ceil_to_bigint(F.sqrt("n_parts"))
    return (
        pivots.withColumn("first", F.explode(F.sequence(F.lit(0), last, stride)))
        .repartition("bucket", "first")
        .withColumn(
            "part", F.explode(F.sequence(first, F.least(first + stride - 1, last)))
        )
        .drop("pos", "first")
    )


def _meets_min_overlap(rule: PrefixRule) -> Column:
    """Check whether a set has enough shared tokens to match even its bucket's smallest set."""
    num, denom = rule.threshold.as_integer_ratio()
    return (
        F.col("n_listed") * (num + denom) >= (F.col("size") + F.col("least_size")) * num
    )


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(groups.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _build_candidate_tiles(members: DataFrame, part_sets: int) -> DataFrame:
    """Build tiles covering a bucket's pairs where either member is core and either is unsettled.

    A member is settled if it belongs to the bucket's largest component. Its ``kind`` is a bitmask
    with one bit for core and one for unsettled, so two kinds must be compared if their bitwise OR
    has both bits set. Each kind occupies a contiguous range of the bucket's parts.
    """
    kinds, full_mask = range(4), 3
    largest_components = (
        members.groupBy("bucket", "component")
        .agg(_load(part_sets).alias("load"))
        .groupBy("bucket")
        .agg(F.max(F.struct("load", "component"))["component"].alias("settled"))
    )
    kind = F.col("is_core").cast("int") + 2 * (
        F.col("component") != F.col("settled")
    ).cast("int")
    members = lookup_join(members, materialize(largest_components, "settled"), "bucket")
    members = members.withColumn("kind", kind)
    loads = members.groupBy("bucket").pivot("kind", list(kinds)).agg(_load(part_sets))
    n_parts = [F.zeroifnull(_ceil_to_bigint(F.col(str(kind)))) for kind in kinds]
    plans = loads.select(
        "bucket", F.array(F.lit(0), *accumulate(n_parts)).alias("starts")
    )

    row_kind, starts = F.col("kind"), F.col("starts")

    def get_candidate_parts(kind: int) -> Column:
        first, last = starts[kind], starts[kind + 1] - 1
        must_compare = (row_kind.bitwiseOR(kind) == full_mask) & (first <= last)
        return F.when(must_compare, F.sequence(first, last)).otherwise(F.array())

    return (
        lookup_join(members, materialize(plans, "tile-plans"), "bucket")
        .withColumn(
            "part", starts[row_kind] + _part(starts[row_kind + 1] - starts[row_kind])
        )
        .withColumn("other", F.explode(F.concat(*map(get_candidate_parts, kinds))))
    )


def _join_tiles(members: DataFrame, rule: PrefixRule) -> DataFrame:
    """Find the edges between each ``part`` of a bucket and its ``other`` part, possibly the same.

    If ``members`` has a ``component`` column, return only enough edges to connect the components.
    Most tiles hold one or two sets and cost less than a Python call, so they are batched.
    """

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _TILE):
            is_core = Ragged(batch["is_core"].to_numpy(zero_copy_only=False), offsets)
            may_match = (is_core.lengths > 1) & (is_core.sums(is_core.values) > 0)
            for tile in map(
                batch.slice, is_core.starts[may_match], is_core.lengths[may_match]
            ):
                if edges := _find_tile_edges(tile, rule):
                    yield pa.record_batch(list(zip(*edges)), schema=_LINKS)

    # Sort by id so that a retried task picks the same edges, as some may already have been read.
    return (
        members.withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "doc_id")
        .mapInArrow(join_batches, "a bigint, b bigint, similarity double")
    )


def _find_tile_edges(
    tile: pa.RecordBatch, rule: PrefixRule
) -> list[tuple[int, int, float]]:
    ids, sizes, n_listed, matches, parts = (
        tile[name].to_numpy()
        for name in ("doc_id", "size", "n_listed", "matches", "part")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    tokens = varint.decode(Ragged.from_arrow(tile["listed"]).values)
    index = PrefixIndex(
        rule, Ragged(tokens, lengths_to_offsets(n_listed)), sizes, parts == high
    )
    spanning_only = "component" in tile.column_names
    components = tile["component"].to_numpy().copy() if spanning_only else None
    edges = []
    for probe in np.flatnonzero(parts == low):
        candidates = index.candidates(probe, matches[probe])
        if low == high:
            candidates = candidates[candidates < probe]
        if spanning_only:
            neighbors = index.connect(probe, candidates, components)
        else:
            neighbors = zip(*index.verify(probe, candidates))
        edges += [
            (*sorted((ids[probe], ids[other])), jaccard) for other, jaccard in neighbors
        ]
    return edges
