"""Wide-format numeric series: an index column followed by one column per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.columns import (
    column,
    quote_identifier,
    require_columns,
    require_no_name_conflicts,
)
from hitparade.functions.draws import standard_normal
from hitparade.functions.missing import finite_or_null
from hitparade.operators.filters import drop_missing
from hitparade.operators.ordering import with_row_index
from hitparade.operators.rolling import WINDOW_ROWS, rolling_mean

# Users whose series are shown by default.
DEFAULT_USERS = ("Alice", "Bob", "Charly")

# A pivot shuffles twice. Conditional aggregation shuffles once, so prefer it for a few names.
_MAX_NAMES_WITHOUT_PIVOT = 16


def generate_normal_series(
    spark: SparkSession,
    names: Sequence[str] = DEFAULT_USERS,
    n_rows: int = 20,
    seed: int = 42,
    smooth: bool = False,
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Generate a zero-based ``row_idx`` and one deterministic standard normal series per name.

    Each value depends only on the seed, name and row index, so existing values are unaffected by
    selecting other series or adding rows. ``smooth`` adds each series' trailing mean as
    ``<name>_mean``.
    """
    mean_cols = {f"{name}_mean": column(name) for name in names} if smooth else {}
    require_no_name_conflicts(names, ["row_idx", *mean_cols])
    samples_df = spark.range(n_rows).select(
        F.col("id").alias("row_idx"),
        *(
            standard_normal(seed, F.lit(name), F.col("id")).alias(name)
            for name in names
        ),
    )
    if not mean_cols:
        return samples_df
    return rolling_mean(
        samples_df.withColumns(mean_cols), list(mean_cols), window=window, gapless=True
    )


def select_series(
    df: DataFrame,
    index: str,
    key_col: str,
    value_col: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot long-format points into one column per series, in the order given by ``names``.

    Each cell is the sum of the series' finite values at that index, or null if there are none.
    Every index gets a row, regardless of the selection. If ``names`` is None, all series are
    returned in sorted order; this raises an error if they exceed ``spark.sql.pivotMaxValues``.
    """
    df = drop_missing(df, index)
    names = (
        _collect_series_names(df, key_col)
        if names is None
        else list(dict.fromkeys(names))
    )
    require_no_name_conflicts(names, [index])
    if not names:
        return df.select(column(index)).distinct()
    grouped = df.groupBy(column(index))
    finite_value = finite_or_null(column(value_col))
    if len(names) > _MAX_NAMES_WITHOUT_PIVOT:
        return grouped.pivot(quote_identifier(key_col), names).agg(F.sum(finite_value))
    return grouped.agg(
        *(
            F.sum(F.when(column(key_col) == name, finite_value)).alias(name)
            for name in names
        )
    )


def _collect_series_names(df: DataFrame, key_col: str) -> list[str]:
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    key_rows = (
        drop_missing(df, key_col).select(column(key_col)).distinct().take(limit + 1)
    )
    if len(key_rows) > limit:
        raise ValueError(
            f"{key_col} has over {limit} values, too many for columns; choose some, or keep the points "
            f"in long form and smooth them with rolling_mean(keys=[{key_col!r}])"
        )
    return sorted(row[0] for row in key_rows)


def smooth_series(
    df: DataFrame,
    names: Sequence[str] | None = None,
    smooth: bool = False,
    index: str = "row_idx",
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Return the index and the selected series (all by default) for a line chart.

    If ``smooth`` is set, replace values with trailing means and drop rows where any selected
    series has no mean, preserving the original index. Otherwise, values and rows are unchanged.
    """
    input_cols = df.columns
    names = (
        [name for name in input_cols if name != index] if names is None else list(names)
    )
    require_columns(df, [index, *names])

    # Use positional aliases: series names may differ only by case, which Spark ignores.
    aliases = {name: f"_series{position}" for position, name in enumerate(input_cols)}
    selected_cols = [aliases[name] for name in names]
    result_df = df.toDF(*aliases.values()).select(aliases[index], *selected_cols)
    if smooth and selected_cols:
        result_df = drop_missing(
            rolling_mean(result_df, selected_cols, aliases[index], window),
            selected_cols,
        )
    return result_df.toDF(index, *names)


def downsample_series(df: DataFrame, index: str, n_buckets: int = 500) -> DataFrame:
    """Downsample series into ``n_buckets`` contiguous, equal-sized buckets, preserving peaks.

    Return one row per bucket and series, with the bucket's first and last index and the count,
    minimum, maximum and mean of its finite values.
    """
    indexed_df = with_row_index(df, index, "_position")
    n_rows = F.lit(max(indexed_df.count(), 1))
    bucket = F.call_function("div", F.col("_position") * n_buckets, n_rows)
    summaries = []
    for name in df.drop(column(index)).columns:
        value = finite_or_null(column(name))
        summaries.append(
            F.struct(
                F.lit(name).alias("series_name"),
                F.min(column(index)).alias(f"first_{index}"),
                F.max(column(index)).alias(f"last_{index}"),
                F.count(value).alias("n_values"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.avg(value).alias("mean_value"),
            )
        )
    return (
        indexed_df.groupBy(bucket.alias("bucket"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("bucket", F.inline_outer("summaries"))
    )
