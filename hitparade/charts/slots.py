"""Maintain one current row per chart position (slot) as a feed inserts and updates entries.

Each row is versioned: feed messages by ``sent_at`` and ``update_id``, exported entries by
``entry_id`` alone. Any message supersedes an exported entry. The latest version wins, so
out-of-order and duplicate delivery do not affect the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.charts.publishing import monthly_partitioning
from hitparade.functions.missing import not_null
from hitparade.operators.groups import apply_per_group
from hitparade.operators.key_filter import KeyFilter
from hitparade.schema import DATA_COLUMNS, EDITION_KEYS, SLOT_KEYS
from hitparade.sources.scratch import materialize
from hitparade.sources.stored_table import StoredTable

_VERSION_COLUMNS = ("sent_at", "source_id")
_CONTENT_COLUMNS = tuple(name for name in DATA_COLUMNS if name not in SLOT_KEYS)


def _from_entries(entries: DataFrame) -> DataFrame:
    null_sent_at = F.lit(None).cast("timestamp").alias("sent_at")
    return entries.select(
        *DATA_COLUMNS, null_sent_at, F.col("entry_id").alias("source_id")
    )


def _from_feed(updates: DataFrame) -> DataFrame:
    return updates.select(
        *DATA_COLUMNS, "sent_at", F.col("update_id").alias("source_id")
    )


def _versioned_struct(rows: DataFrame) -> Column:
    """Pack the non-key columns into a struct that sorts by version."""
    return F.struct(
        *_VERSION_COLUMNS, *rows.drop(*SLOT_KEYS, *_VERSION_COLUMNS).columns
    )


def _latest_per_slot(rows: DataFrame) -> DataFrame:
    """Return the latest row for each slot."""
    latest = F.max(_versioned_struct(rows)).alias("newest")
    return (
        rows.where(not_null(*SLOT_KEYS))
        .groupBy(*SLOT_KEYS)
        .agg(latest)
        .select(*SLOT_KEYS, "newest.*")
    )


def _latest_exported_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per slot, range-partitioned by date for writing by month."""
    return apply_per_group(
        _from_entries(entries).where(not_null(*SLOT_KEYS)),
        SLOT_KEYS,
        _latest_per_slot,
        ordered=True,
    )


def _fields(side: str, names: tuple[str, ...]) -> Column:
    """Select fields of ``side`` into a struct, where nulls compare equal and sort first."""
    return F.struct(*(F.col(side)[name].alias(name) for name in names))


def _slot_filter(rows: DataFrame, stored: DataFrame) -> KeyFilter:
    """Build a filter for the ``stored`` rows whose slot key may appear in ``rows``."""
    slots = rows.select(
        *(F.col(name).cast(stored.schema[name].dataType) for name in SLOT_KEYS)
    )
    return KeyFilter(slots, SLOT_KEYS)


def _compute_upserts(slots: StoredTable, updates: DataFrame) -> DataFrame:
    """Return the slots to upsert, each with its ``new`` row and its ``old`` row, if any.

    Only the affected monthly partitions are read. Stored rows are pre-filtered by key, so few
    slots outside the batch are shuffled.
    """

    def pack_side(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*SLOT_KEYS, _versioned_struct(rows).alias(side))

    def pair_versions(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SLOT_KEYS).agg(
            F.max("new").alias("new"), F.max("old").alias("old")
        )

    new = materialize(_from_feed(updates).where(not_null(*SLOT_KEYS)), "feed-batch")
    stored = slots.read(slots.partitions_of(new))
    candidates, _ = _slot_filter(new, stored).split(stored)
    old = materialize(candidates, "named-slots")
    combined = pack_side(new, "new").unionByName(
        pack_side(old, "old"), allowMissingColumns=True
    )
    paired = apply_per_group(combined, EDITION_KEYS, pair_versions).where(
        not_null("new")
    )
    is_newer = _fields("new", _VERSION_COLUMNS) > _fields("old", _VERSION_COLUMNS)
    return materialize(paired.where(is_newer), "slot-changes")


class ChartStore:
    """The chart table stored in ``folder``, with one row per slot, partitioned by month.

    The first time a message overwrites a slot, the exported content is saved in the row. Outcomes
    are computed against that baseline, so they do not depend on delivery order or batching.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._slots = StoredTable(spark, f"{folder}/slots", monthly_partitioning())
        self._quarantine = StoredTable(spark, f"{folder}/quarantine")

    def store(self, entries: DataFrame) -> None:
        """Overwrite the table from an export, deduplicating to the latest row per slot."""
        self._quarantine.replace(_from_entries(entries).where(~not_null(*SLOT_KEYS)))
        null_content = F.when(F.lit(False), F.struct(*_CONTENT_COLUMNS))
        self._slots.replace(
            _latest_exported_entries(entries).withColumn("exported", null_content)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert feed messages, rewriting only the affected monthly partitions.

        The merge is idempotent. If it fails partway, the previous version of the table remains
        readable.
        """
        invalid = _from_feed(updates).where(~not_null(*SLOT_KEYS))
        self._quarantine.append(invalid.subtract(self.quarantine()))

        changes = _compute_upserts(self._slots, updates)
        replaces_export = F.col("old").isNotNull() & F.col("old.sent_at").isNull()
        exported = F.when(replaces_export, _fields("old", _CONTENT_COLUMNS)).otherwise(
            F.col("old.exported")
        )
        months = self._slots.partitions_of(changes)
        stored = self._slots.read(months)
        key_filter = _slot_filter(changes, stored)
        candidates, _ = key_filter.split(stored)
        false_positives = materialize(candidates, "doubtful-slots").join(
            changes, list(SLOT_KEYS), "left_anti"
        )
        upserts = changes.select(*SLOT_KEYS, "new.*", exported.alias("exported"))
        rebalanced = self._slots.rebalanced(false_positives.unionByName(upserts))

        # Scan each month separately so that no task has to sort its rows by output partition.
        monthly_scans = [self._slots.read([month]) for month in months] or [stored]
        _, unchanged = key_filter.split(
            reduce(lambda rows, scan: rows.union(scan), monthly_scans)
        )
        self._slots.replace(unchanged.unionByName(rebalanced), months)

    def read(self) -> DataFrame:
        """Return the current rows, each with its ``outcome``.

        The outcome is ``kept`` until a message is applied to the slot. After that, it describes
        the change relative to the export: ``inserted``, ``updated`` or ``unchanged``.
        """
        outcome = (
            F.when(F.col("sent_at").isNull(), "kept")
            .when(F.col("exported").isNull(), "inserted")
            .when(F.col("exported") == F.struct(*_CONTENT_COLUMNS), "unchanged")
            .otherwise("updated")
        )
        return self._slots.read().select(*DATA_COLUMNS, outcome.alias("outcome"))

    def quarantine(self) -> DataFrame:
        """Return the distinct entries and messages that have an incomplete slot key."""
        return self._quarantine.read()


class TitleCounts:
    """Slot counts and stream totals per chart and title, maintained incrementally in ``folder``.

    Each batch looks up the rows it replaces, then appends its own rows and the resulting count
    deltas, so write volume is bounded by the batch size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._slots = StoredTable(spark, f"{folder}/slots", monthly_partitioning())
        self._counts = StoredTable(spark, f"{folder}/counts", condense=self._added_up)

    def store(self, entries: DataFrame) -> None:
        """Initialize the counts from an export. Existing tables are left unchanged on restart."""
        if not self._slots.exists():
            self._slots.replace(_latest_exported_entries(entries))
        if not self._counts.exists():
            self._counts.replace(self._added_up(self._weighted(self._slots.read(), 1)))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply a batch of messages, skipping it if already applied. Batch ids must increase."""
        if self.has_batch(batch_id):
            return
        changes = _compute_upserts(self._slots, updates)
        old_rows, new_rows = (
            changes.select(*SLOT_KEYS, f"{side}.*") for side in ("old", "new")
        )
        deltas = self._weighted(old_rows, -1).union(self._weighted(new_rows, 1))

        # Write the counts first: until the slots are committed, a retry computes the same changes.
        self._counts.append(self._added_up(deltas), batch=batch_id)
        self._slots.append(self._slots.rebalanced(new_rows), batch=batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been fully applied."""
        return self._slots.has_batch(batch_id)

    def read(self) -> DataFrame:
        """Return ``n`` and ``total_streams`` for each chart and title with at least one slot."""
        total = F.when(F.col("n_reported") > 0, F.col("streams")).alias("total_streams")
        counts = self._added_up(self._counts.read()).where(F.col("n") > 0)
        return counts.select("chart", "title", "n", total)

    @staticmethod
    def _weighted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.where(not_null("title")).select(
            "chart",
            "title",
            F.lit(sign).cast("bigint").alias("n"),
            (F.col("streams").isNotNull().cast("bigint") * sign).alias("n_reported"),
            (F.col("streams") * sign).alias("streams"),
        )

    @staticmethod
    def _added_up(deltas: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n", "n_reported", "streams"))
        return deltas.groupBy("chart", "title").agg(*sums)
