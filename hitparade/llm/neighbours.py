"""Pair each document with its predecessor, for example to compare successive versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.corpus import (
    ROW_COLUMN,
    deduplicate_by_key,
    unpack_row,
    select_texts,
    pack_row,
)
from hitparade.operators.ranges import (
    array_literal,
    even_range_count,
    sample_range_bounds,
    range_index,
)

# Oversample split points by this factor to get ranges of roughly equal size.
_SPLIT_POINTS_PER_RANGE = 8


def with_previous_text(
    documents: DataFrame, metadata: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``previous``, the preceding text in id order, wrapping around.

    Documents are range-partitioned by id, and the last document of each range is replicated to the
    next. Texts are therefore shuffled once, and each task processes one range at a time.
    ``metadata`` must have at most one row per ``doc_id``. Its other columns are attached in the
    same shuffle, avoiding the extra shuffle of a join.

    Null text is treated as empty, and a single document is its own predecessor. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text.
    """
    texts = select_texts(deduplicate_by_key(documents.select("doc_id", "text"))).fillna(
        "", "text"
    )
    n_split_points = _SPLIT_POINTS_PER_RANGE * even_range_count(texts.sparkSession)
    upper_bounds = sorted(
        sample_range_bounds(texts, F.col("doc_id"), n_split_points, min_rows=4)[
            ::-_SPLIT_POINTS_PER_RANGE
        ]
    )
    metadata = texts.select("doc_id").limit(0) if metadata is None else metadata
    metadata = metadata.select("doc_id", pack_row(metadata))

    source_range, text = F.col("home"), F.col("text")
    is_range_end = text.isNotNull() & (
        F.col("doc_id") == F.get(array_literal(upper_bounds), source_range)
    )
    range_offsets = F.when(is_range_end, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    window = Window.partitionBy("range").orderBy(
        F.desc("visit"), "doc_id", text.isNotNull()
    )
    has_metadata = F.lag("doc_id").over(window) == F.col("doc_id")
    doc_metadata = F.when(has_metadata, F.lag(ROW_COLUMN).over(window))
    previous = F.coalesce(F.lag(text).over(window), F.lag(text, 2).over(window))
    paired = (
        texts.unionByName(
            metadata.join(texts, "doc_id", "left_semi"), allowMissingColumns=True
        )
        .withColumn("home", range_index(F.col("doc_id"), upper_bounds))
        .withColumn("visit", F.explode(range_offsets))
        .withColumn(
            "range", (source_range + F.col("visit")) % max(len(upper_bounds), 1)
        )
        .withColumns({ROW_COLUMN: doc_metadata, "previous": previous})
        .where((F.col("visit") == 0) & text.isNotNull())
    )
    return unpack_row(
        paired, {name: F.col(name) for name in ("doc_id", "text", "previous")}
    )
