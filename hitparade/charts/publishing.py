"""Write deduplicated and month-partitioned copies of the chart table."""

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.dates import month_label
from hitparade.operators.groups import apply_per_group
from hitparade.schema import DATA_COLUMNS, SONG_KEYS
from hitparade.sources.filesystem import FileSystem
from hitparade.sources.stored_table import Partitioning, StoredTable

_MONTH_COLUMN = "month"


def monthly_partitioning(date_col: str = "chart_date") -> Partitioning:
    """Partition by the month of ``date_col``, with null dates in the ``unknown`` partition."""
    return Partitioning(_MONTH_COLUMN, month_label(date_col))


def deduplicate_entries(entries: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with the deduplicated entries, and return the stored table.

    Each row keeps the ``entry_id`` of its first occurrence, and ``n_copies`` counts all
    occurrences. Nulls compare as equal.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*DATA_COLUMNS).agg(
            F.min("entry_id").alias("entry_id"), F.count("*").alias("n_copies")
        )

    # Co-locate each song's rows so that its strings compress well in the shuffle and output files.
    deduplicated = apply_per_group(entries, (*SONG_KEYS, "region"), deduplicate)
    table = StoredTable(entries.sparkSession, target)
    table.replace(deduplicated.select("entry_id", *DATA_COLUMNS, "n_copies"))
    return table.read()


def publish_months(
    entries: DataFrame, target: str, months: Collection[str] | None = None
) -> DataFrame:
    """Write entries as is to ``<target>/month=<yyyy-MM or unknown>``, and return the full table.

    Any Parquet reader can read ``target`` or a single partition. Only the partitions in ``months``
    are overwritten; by default, these are the months present in ``entries``.

    New files are staged, and published only if their row count matches the input. Each partition
    is then swapped in with two renames; if the job stops between them, rerun it. Replaced
    partitions are archived under ``_superseded``, which readers ignore.
    """
    spark = entries.sparkSession
    if months is not None:
        entries = entries.where(month_label("chart_date").isin(*months))
    daily_counts = entries.groupBy("chart_date").count()
    monthly_counts = dict(
        daily_counts.groupBy(month_label("chart_date")).sum("count").collect()
    )

    fs = FileSystem(spark, target)
    run_id = uuid.uuid4().hex
    staging_dir = f"{target}/_staging-{run_id}"
    archive_dir = f"{target}/_superseded/{run_id}"
    reader = spark.read.schema(entries.schema)
    _rebalance_by_month(entries, monthly_counts).write.partitionBy(
        _MONTH_COLUMN
    ).parquet(staging_dir)
    n_staged = reader.parquet(staging_dir).count()
    n_expected = sum(monthly_counts.values())
    if n_staged != n_expected:
        raise OSError(f"{staging_dir} holds {n_staged} rows instead of {n_expected}")

    existing_dirs = set(fs.names(target))
    for month in monthly_counts if months is None else set(months):
        partition_dir = f"{_MONTH_COLUMN}={month}"
        if partition_dir in existing_dirs:
            fs.make_folder(archive_dir)
            fs.move(f"{target}/{partition_dir}", f"{archive_dir}/{partition_dir}")
        if month in monthly_counts:
            fs.move(f"{staging_dir}/{partition_dir}", f"{target}/{partition_dir}")
    fs.remove_folder(staging_dir)
    spark.catalog.refreshByPath(target)
    return reader.parquet(target).drop(_MONTH_COLUMN)


def _rebalance_by_month(
    entries: DataFrame, monthly_counts: dict[str, int]
) -> DataFrame:
    """Add the month column and rebalance into salted buckets about the size of an average month.

    Adaptive query execution splits partitions by compressed size only, so it misses skewed months
    that consist mostly of duplicates.
    """
    total_rows = sum(monthly_counts.values())
    buckets_by_month = {
        month: n * len(monthly_counts) // total_rows
        for month, n in monthly_counts.items()
    }
    month = month_label("chart_date")
    n_buckets = F.greatest(
        F.from_json(F.lit(json.dumps(buckets_by_month)), "map<string,int>")[month],
        F.lit(1),
    )
    shuffle_keys = {
        _MONTH_COLUMN: month,
        "_part": F.pmod(F.hash("entry_id"), n_buckets),
    }
    return (
        entries.withColumns(shuffle_keys).hint("rebalance", *shuffle_keys).drop("_part")
    )


def month_summary(entries: DataFrame) -> DataFrame:
    """Return the row count, entry id range and total streams for each month."""
    return entries.groupBy(month_label("chart_date").alias("chart_month")).agg(
        F.count("*").alias("n_rows"),
        F.min("entry_id").alias("first_entry_id"),
        F.max("entry_id").alias("last_entry_id"),
        F.sum("streams").alias("total_streams"),
    )
