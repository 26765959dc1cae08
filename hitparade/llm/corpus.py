"""Helpers for deduplicating, sampling and adding result columns to document tables.

A document table has an integer ``doc_id`` and a ``text`` column, and may have any other columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.columns import columns
from hitparade.functions.draws import uniform

# Struct column that wraps the input row inside an operator to avoid column name collisions.
ROW_COLUMN = "row"

MAX_CLASSES = 1000

MAX_BROADCAST_BYTES = 2**27

# Per-row overhead of a broadcast hash table.
_HASHED_ROW_BYTES = 48

_SAMPLE_SEED = 17


def pack_row(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a single struct column, ``ROW_COLUMN``."""
    return F.struct(*columns(df.columns)).alias(ROW_COLUMN)


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack ``ROW_COLUMN`` and append ``new_columns``, replacing any of the same name."""
    retained_names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in retained_names),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct_col`` as columns, replacing any of the same name."""
    packed = df.select(pack_row(df), struct_col.alias("result"))
    return unpack_row(packed, {name: F.col("result")[name] for name in names})


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    Ties are broken on the remaining columns, so the result does not depend on partitioning. Only
    the keys are shuffled unless there are duplicates.
    """
    non_null = df.where(F.col(key).isNotNull())
    if (
        non_null.select(F.col(key).alias("key"))
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return non_null

    # Serialize to JSON so that columns of any type can be sorted.
    row = F.col(ROW_COLUMN)
    tiebreaker = F.to_json(F.col(ROW_COLUMN).dropFields(content))
    window = Window.partitionBy(row[key]).orderBy(row[content].desc(), tiebreaker)
    ranked = non_null.select(pack_row(df)).withColumn(
        "nth", F.row_number().over(window)
    )
    return unpack_row(ranked.where(F.col("nth") == 1), {})


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small enough.

    Broadcasting avoids shuffling the document texts it is joined to. Above ``MAX_BROADCAST_BYTES``
    a sort-merge join is hinted instead, which shuffles both sides.
    """
    n_bytes = df.agg(F.zeroifnull(F.sum(row_bytes + _HASHED_ROW_BYTES))).first()[0]
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def training_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``label`` and ``text``, stratified by label.

    Every label gets the same quota. ``labels`` has ``doc_id`` and ``label`` columns; its duplicates
    and rows with nulls are ignored, as are documents without text. Sampling is deterministic given
    the ids and labels, and only the sampled texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = labels.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"cannot learn more than {MAX_CLASSES} different labels")
    quota = max_rows // max(len(label_counts), 1)

    # Pre-filter with a per-label sampling fraction so that only a small oversample is ranked.
    fractions = [
        F.lit(item)
        for label, size in label_counts
        for item in (label, (2 * quota + 50) / size)
    ]
    fraction = F.create_map(*fractions)[F.col("label")] if fractions else F.lit(0)
    draw = uniform(_SAMPLE_SEED, F.col("doc_id"), F.col("label"))
    sampled = (
        labels.where(draw < fraction)
        .withColumn(
            "nth", F.row_number().over(Window.partitionBy("label").orderBy(draw))
        )
        .where(F.col("nth") <= quota)
    )
    return (
        select_texts(documents)
        .where(F.col("text") != "")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.max("text")).alias("text"))
    )
