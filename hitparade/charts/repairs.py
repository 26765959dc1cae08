"""Build a cleaned copy of the chart table, with a cell-level change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.charts.identity import find_spelling_variants
from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.operators.groups import apply_per_group
from hitparade.operators.joins import lookup_join
from hitparade.operators.key_filter import KeyFilter
from hitparade.schema import DATA_COLUMNS
from hitparade.sources.scratch import materialize, temporary_tables
from hitparade.sources.stored_table import StoredTable

_SPELLING_COLUMNS = ("title", "region")
_IMPUTED_COLUMNS = ("title", "artist", "is_explicit")
_TRACK_DAY_KEY = ("track_id", "chart_date")


def repair_entries(entries: DataFrame, target: str) -> DataFrame:
    """Write the repaired entries and their change log under ``target``, overwriting prior output.

    Titles and regions are normalized to their canonical spelling. A missing title, artist or
    explicit flag is imputed from the same track's nearest entry by date, with ties broken by
    earlier date and then lowest id. Ranks below 1 and negative streams become null. No rows are
    dropped, and the repair is idempotent.

    Returns the table ``<target>/entries``, with each row's ``n_changes``. The table
    ``<target>/log`` has ``entry_id``, ``column_name``, ``old_value`` and ``new_value``.
    """
    spark = entries.sparkSession
    table = StoredTable(spark, f"{target}/entries")
    log = StoredTable(spark, f"{target}/log")
    is_changed = {
        name: ~F.col(name).eqNullSafe(F.col("old")[name]) for name in DATA_COLUMNS
    }
    n_changes = sum(flag.cast("bigint") for flag in is_changed.values())
    changes = F.array(
        *(F.when(flag, _change_log_struct(name)) for name, flag in is_changed.items())
    )
    with temporary_tables(spark):
        corrections = {
            name: _spelling_corrections(entries, name) for name in _SPELLING_COLUMNS
        }
        candidates, clean = _split_repair_candidates(entries, corrections)
        fill_values = apply_per_group(
            entries.where(not_null(*_TRACK_DAY_KEY)), "track_id", _nearest_fill_values
        )
        repaired = _apply_repairs(
            candidates, materialize(fill_values, "donations"), corrections
        )
        repaired = repaired.select(
            "entry_id",
            *DATA_COLUMNS,
            n_changes.alias("n_changes"),
            F.array_compact(changes).alias("changes"),
        )
        repaired = materialize(repaired, "repaired")
        log.replace(repaired.select("entry_id", F.inline("changes")))
        clean = clean.select(
            "entry_id", *DATA_COLUMNS, F.lit(0).cast("bigint").alias("n_changes")
        )
        table.replace(clean.union(repaired.drop("changes")))
    return table.read()


def _change_log_struct(name: str) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.col("old")[name].cast("string").alias("old_value"),
        F.col(name).cast("string").alias("new_value"),
    )


def _spelling_corrections(entries: DataFrame, name: str) -> DataFrame:
    """Map each non-canonical spelling in a column to its canonical form."""
    variants = find_spelling_variants(entries, name).select(name, f"usual_{name}")
    return materialize(
        variants.where(F.col(name) != F.col(f"usual_{name}")), "variants"
    )


def _split_repair_candidates(
    entries: DataFrame, corrections: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split entries into repair candidates and clean rows, so clean rows are never shuffled."""
    is_candidate = (
        ~not_null(*_IMPUTED_COLUMNS)
        | (F.col("chart_rank") < 1)
        | (F.col("streams") < 0)
    )
    rows = entries.select("entry_id", *DATA_COLUMNS)
    for name, variants in corrections.items():
        rows = KeyFilter(variants, name).mark(rows, f"unusual_{name}")
        is_candidate |= F.col(f"unusual_{name}")
    is_candidate = is_candidate.eqNullSafe(True)
    return rows.where(is_candidate), rows.where(~is_candidate)


def _apply_repairs(
    entries: DataFrame, fill_values: DataFrame, corrections: dict[str, DataFrame]
) -> DataFrame:
    """Repair rows, keeping their original values in ``old``. Lookup tables contain only changes."""
    rows = lookup_join(
        entries.withColumn("old", F.struct(*DATA_COLUMNS)), fill_values, _TRACK_DAY_KEY
    )
    rows = rows.withColumns(
        {name: F.coalesce(name, f"donated_{name}") for name in _IMPUTED_COLUMNS}
    )
    for name, variants in corrections.items():
        rows = lookup_join(rows, variants, name)
        rows = rows.withColumn(name, F.coalesce(f"usual_{name}", name))
    streams = F.when(F.col("streams") >= 0, F.col("streams"))
    return rows.withColumns({"chart_rank": valid_rank(), "streams": streams})


def _nearest_fill_values(entries: DataFrame) -> DataFrame:
    """For each track and day with nulls, find the nearest non-null value of each imputed column.

    Entries are pre-aggregated, so the windows process only one row per track and day.
    """
    day = F.col("chart_date")
    first_non_null = [
        F.min_by(n, F.when(not_null(n), F.col("entry_id"))).alias(n)
        for n in _IMPUTED_COLUMNS
    ]
    has_gap = F.bool_or(~not_null(*_IMPUTED_COLUMNS)).alias("has_gap")
    track_days = entries.groupBy(*_TRACK_DAY_KEY).agg(has_gap, *first_non_null)

    def nearest_value(name: str) -> Column:
        dated_value = F.when(not_null(name), F.struct(day, F.col(name)))
        before, after = (
            F.last(dated_value, ignorenulls=True).over(
                Window.partitionBy("track_id").orderBy(order)
            )
            for order in (day.asc(), day.desc())
        )
        later_is_nearer = F.datediff(after.chart_date, day) < F.datediff(
            day, before.chart_date
        )
        return F.coalesce(F.when(later_is_nearer, after), before, after)[name]

    filled = track_days.withColumns(
        {f"donated_{name}": nearest_value(name) for name in _IMPUTED_COLUMNS}
    )
    return filled.where("has_gap").drop("has_gap", *_IMPUTED_COLUMNS)
