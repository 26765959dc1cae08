"""Streaming rolling means that handle out-of-order data."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from hitparade.functions.missing import finite_or_null, not_null
from hitparade.operators.ordering import top_per_group, with_row_index
from hitparade.operators.ranges import covering_intervals, range_index, in_intervals
from hitparade.operators.rolling import (
    WINDOW_ROWS,
    full_window_mean,
    with_rolling_aggregates,
)
from hitparade.sources.scratch import materialize
from hitparade.sources.stored_table import COMPACTION_INTERVAL, StoredTable
from hitparade.streaming.job import StreamJob

_POINT_KEYS = ("user_name", "step")
_SPAN_KEYS = ["user_name", "span"]

# Steps are indexed in spans of 2**10.
_SPAN_BITS = 10


def _span_start() -> Column:
    return F.shiftleft(F.shiftright("step", _SPAN_BITS), _SPAN_BITS).alias("span")


def _sort_by_step(df: DataFrame) -> DataFrame:
    """Range-partition and sort by step to enable file- and page-level data skipping."""
    return df.repartitionByRange("step", "user_name").sortWithinPartitions("step")


class LiveRollingMean(StreamJob):
    """Maintains each user's total ``reading`` per step and its trailing mean over ``window`` rows.

    A point can arrive at any time and updates every mean whose window includes it. A user's
    history is too large for one state store key, so it is kept in a table sorted by step, with an
    index of the spans (step ranges) in which each user has rows. Each batch looks up the spans
    around its points, pushes their bounds down to the scan, and appends revisions of the affected
    rows along with any new spans. Compaction runs every ``compact_every`` batches and drops the
    superseded revisions among them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: int = WINDOW_ROWS,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark,
            f"{folder}/revisions",
            columns="user_name string, step bigint, reading double, smoothed double, revision long",
            condense=lambda revisions_df: _sort_by_step(
                _get_latest_revisions(revisions_df)
            ),
            compact_every=compact_every,
        )
        self._spans = StoredTable(
            spark, f"{folder}/spans", columns="user_name string, span bigint"
        )
        self._window = window

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        points_df = stream_df.where(not_null(*_POINT_KEYS))
        return points_df.select(
            *_POINT_KEYS, finite_or_null(F.col("reading")).alias("added")
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        batch_spans = materialize(
            rows.select("user_name", _span_start()).distinct(), "touched-spans"
        )
        nearby_spans = materialize(self._nearby(batch_spans), "nearby-spans")
        history_df = (
            self.table.read()
            .where(
                in_intervals(
                    F.col("step"),
                    covering_intervals(nearby_spans, F.col("span"), _SPAN_BITS),
                )
            )
            .withColumn("span", _span_start())
            .join(nearby_spans, _SPAN_KEYS, "left_semi")
        )
        revision = F.lit(batch_id).cast("bigint")
        revisions_df = self._revised(history_df, rows).withColumn("revision", revision)
        self._spans.append(
            batch_spans.join(nearby_spans, _SPAN_KEYS, "left_anti"), batch=batch_id
        )
        self.table.append(_sort_by_step(revisions_df), batch=batch_id)

    def result(self) -> DataFrame:
        return _get_latest_revisions(self.table.read()).drop("revision")

    def _nearby(self, batch_spans: DataFrame) -> DataFrame:
        """Return the stored spans that overlap or surround ``batch_spans``.

        Each span has at least one row, so ``window - 1`` spans on either side cover every window.
        """
        span, zone = F.col("span"), F.col("zone")
        intervals = covering_intervals(batch_spans, span, _SPAN_BITS)
        spans = self._spans.read().join(
            batch_spans.select("user_name"), "user_name", "left_semi"
        )
        gap_spans = spans.where(~in_intervals(span, intervals)).withColumn(
            "zone", range_index(span, [high for _, high in intervals])
        )
        directions = (zone > 0, span.asc()), (zone < len(intervals), span.desc())
        following, preceding = (
            top_per_group(
                gap_spans.where(condition),
                ["user_name", "zone"],
                [order],
                self._window - 1,
            )
            for condition, order in directions
        )
        return spans.where(in_intervals(span, intervals)).union(
            following.union(preceding).select(*_SPAN_KEYS)
        )

    def _revised(self, history_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Recompute the rows whose window contains a new point."""

        def build_aggregates(window_spec: WindowSpec) -> dict[str, Column]:
            return {
                "smoothed": full_window_mean(
                    F.col("reading"), window_spec, self._window
                ),
                "is_revised": F.max("has_new_point").over(window_spec),
            }

        previous = F.max_by("reading", "revision")
        increment = F.sum("added")
        step_totals_df = (
            history_df.unionByName(points_df, allowMissingColumns=True)
            .groupBy(*_POINT_KEYS)
            .agg(
                F.coalesce(previous + increment, previous, increment).alias("reading"),
                F.bool_or(F.col("revision").isNull()).alias("has_new_point"),
            )
        )
        indexed_df = with_row_index(step_totals_df, _POINT_KEYS)
        smoothed_df = with_rolling_aggregates(
            indexed_df, "row_idx", build_aggregates, ["user_name"], self._window
        )
        return smoothed_df.where("is_revised").select(
            *_POINT_KEYS, "reading", "smoothed"
        )


def _get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.groupBy(*_POINT_KEYS).agg(
        F.max_by("reading", "revision").alias("reading"),
        F.max_by("smoothed", "revision").alias("smoothed"),
        F.max("revision").alias("revision"),
    )
