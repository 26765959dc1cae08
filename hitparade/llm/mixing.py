"""Mix sources to target weights using only DataFrame functions.

Each source's target is filled with complete epochs, then by weighted sampling without replacement.
A document's sampling key is an exponential random value divided by its quality weight. Documents
are selected in key order until the source's target is reached (Efraimidis and Spirakis,
"Weighted random sampling with a reservoir", Information Processing Letters, 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.draws import uniform
from hitparade.llm.corpus import (
    ROW_COLUMN,
    deduplicate_by_key,
    unpack_row,
    broadcast_if_small,
    pack_row,
)
from hitparade.llm.kernels.words import WORD_PATTERN
from hitparade.operators.joins import lookup_join
from hitparade.operators.ordering import exclusive_running_sum, with_row_index
from hitparade.sources.scratch import materialize, releases_intermediates

BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 42

# Clamp quality weights to these bounds so that every sampling key is finite.
_LOWEST_QUALITY, _HIGHEST_QUALITY = 1e-9, 1e9


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def cyclic_weights(documents: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with null last."""
    sources = documents.select("source").distinct()
    ranked = with_row_index(sources, [F.col("source").asc_nulls_last()], "nth")
    return ranked.select(
        "source",
        F.lit(list(weight_cycle))[F.col("nth") % len(weight_cycle)].alias("weight"),
    )


@releases_intermediates
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The budget is ``budget_share`` times the total word count, allocated to sources by their
    ``weight`` in ``weights``. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed. Documents are never split, so a source can miss its target by up to
    half a document. ``quality`` is an expression over ``documents`` giving the sampling weight,
    which is uniform by default. Results are deterministic for a given seed.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words), ``copies``
    and ``source``. Null sources form one group, and sources without a positive weight get no
    budget. Null texts have zero words, and null or NaN quality is treated as the minimum. Sampling
    key ties are broken by ``doc_id``. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the maximum text. Other columns are ignored. Empty input
    gives an empty plan.
    """
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    quality = F.least(
        F.greatest(quality, F.lit(_LOWEST_QUALITY)), F.lit(_HIGHEST_QUALITY)
    )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("name")).alias("source")
    sampling_key = -F.log(uniform(seed, F.col("doc_id"))) / quality
    keyed = deduplicate_by_key(documents).select(
        "doc_id",
        source_key,
        word_count(F.col("text")).alias("size"),
        sampling_key.alias("key"),
    )
    keyed = materialize(keyed, "keys")
    sources = _source_targets(
        keyed, weights.select(source_key, "weight"), budget_share, max_epochs
    )

    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    epochs = F.zeroifnull(F.floor(F.try_divide(target, source_size)))
    is_sampled = F.col("words_before") + size / 2 < target - epochs * source_size
    copies = epochs + is_sampled.cast("bigint")
    return _with_cumulative_words(lookup_join(keyed, sources, "source")).select(
        "doc_id",
        size,
        source_size,
        target,
        (copies * size).alias("taken"),
        copies.alias("copies"),
        F.col("source")["name"].alias("source"),
    )


def _source_targets(
    keyed: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's word count, document count and target word count."""
    sizes = keyed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.join(weights, "source", "left"), "sources")
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_epochs

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * budget_share - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _with_cumulative_words(keyed: DataFrame) -> DataFrame:
    """Add ``words_before``, the exclusive running word count per source in sampling key order.

    Keys are bucketed on a log scale so that this scales to large sources. For any weights, the
    density of log(key) is below 1/e, so a source with n documents averages under sqrt(n) per bucket.
    """
    bucketed = keyed.withColumn("slice", F.floor(F.log("key") * F.sqrt("n")))
    bucket_start = exclusive_running_sum(
        "size", Window.partitionBy("source").orderBy("slice")
    )
    bucket_offsets = (
        bucketed.groupBy("source", "slice")
        .agg(F.sum("size").alias("size"))
        .select("source", "slice", bucket_start.alias("start"))
    )
    offset_in_bucket = exclusive_running_sum(
        "size", Window.partitionBy("source", "slice").orderBy("key", "doc_id")
    )
    joined = bucketed.join(bucket_offsets, ["source", "slice"])
    return joined.withColumn("words_before", F.col("start") + offset_in_bucket)


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each document per ``plan``, preserving all columns."""
    copy_counts = materialize(
        plan.where(F.col("copies") > 0).select("doc_id", "copies"), "mix"
    )
    replicated = (
        deduplicate_by_key(documents)
        .select(pack_row(documents))
        .join(
            broadcast_if_small(copy_counts, row_bytes=F.lit(16)),
            F.col(ROW_COLUMN)["doc_id"] == F.col("doc_id"),
        )
        .select(ROW_COLUMN, F.explode(F.sequence(F.lit(1), "copies")))
    )
    return unpack_row(replicated, {})
