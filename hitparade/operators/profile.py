"""Data profiling for flat tables. Each profile scans the table once, regardless of column count."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import columns, as_name_list
from hitparade.functions.missing import is_missing, not_null, nan_to_null
from hitparade.operators.ordering import top_per_group


def aggregate_per_column(
    df: DataFrame,
    build_aggs: Callable[[str], dict[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column and ``by`` group, with ``column_name`` and its named aggregates."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(expr.alias(alias) for alias, expr in build_aggs(name).items()),
        )
        for name in df.columns
    ]
    summary = df.groupBy(*columns(by)).agg(F.array(*column_stats).alias("_columns"))
    return summary.select(*columns(by), F.inline_outer("_columns"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` (including rows with missing values) and ``n_cols``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).cast("bigint").alias("n_cols"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's 0-based ``ordinal``, name, data type and count of non-missing values."""
    names, dtypes = df.columns, dict(df.dtypes)
    profile = aggregate_per_column(
        df,
        lambda name: {
            "ordinal": F.lit(names.index(name)).cast("bigint"),
            "dtype": F.lit(dtypes[name]),
            "non_null": F.count(nan_to_null(df, name)),
        },
    )
    return profile.select("ordinal", "column_name", "dtype", "non_null")


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column, including columns that have none."""
    return aggregate_per_column(
        df, lambda name: {"n_missing": F.count_if(is_missing(df, name))}
    )


def missing_by_group(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Return each column's missing count and share per group. Null keys form their own group."""
    counts = aggregate_per_column(
        df,
        lambda name: {
            "n_rows": F.count("*"),
            "n_missing": F.count_if(is_missing(df, name)),
        },
        by=as_name_list(keys),
    )
    return counts.withColumn("missing_share", F.try_divide("n_missing", "n_rows"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns. Complete rows have an empty ``pattern``."""
    flags = {f"_missing{i}": name for i, name in enumerate(df.columns)}
    counts = df.groupBy(
        *(is_missing(df, name).alias(flag) for flag, name in flags.items())
    ).count()
    missing_cols = F.array_compact(
        F.array(*(F.when(F.col(flag), name) for flag, name in flags.items()))
    )
    return counts.select(
        F.array_join(missing_cols, ",").alias("pattern"),
        F.size(missing_cols).cast("bigint").alias("n_columns"),
        F.col("count").alias("n_rows"),
    )


def distinct_count(df: DataFrame, name: str) -> DataFrame:
    """Return one row with the exact count of distinct non-missing values in a column."""
    return df.agg(F.count_distinct(nan_to_null(df, name)).alias("n_distinct"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact count of distinct non-missing values in each column."""
    return aggregate_per_column(
        df, lambda name: {"n_distinct": F.count_distinct(nan_to_null(df, name))}
    )


def _aggregate_per_value(
    df: DataFrame, names: Sequence[str], aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate to one row per column and value. Missing values have a null ``value_text``.

    Values are grouped in their original data types before being cast to strings.
    """
    temp_cols = {f"_value{i}": name for i, name in enumerate(names)}
    grouped_column = F.coalesce(
        *(
            F.when(F.grouping(temp_col) == 0, name)
            for temp_col, name in temp_cols.items()
        )
    )
    return (
        df.withColumns(
            {temp_col: nan_to_null(df, name) for temp_col, name in temp_cols.items()}
        )
        .groupingSets([[temp_col] for temp_col in temp_cols], *temp_cols)
        .agg(
            grouped_column.alias("column_name"),
            *(expr.alias(alias) for alias, expr in aggs.items()),
        )
        .select(
            "column_name",
            F.coalesce(
                *(F.col(temp_col).cast("string") for temp_col in temp_cols)
            ).alias("value_text"),
            *aggs,
        )
    )


def column_top_values(df: DataFrame, n: int = 10) -> DataFrame:
    """Return each column's ``n`` most frequent non-missing values as strings.

    Ties are broken by the string value.
    """
    counts = _aggregate_per_value(df, df.columns, {"n": F.count("*")}).where(
        not_null("value_text")
    )
    top_values = top_per_group(counts, "column_name", [F.desc("n"), "value_text"], n)
    return top_values.select("column_name", "pos", "value_text", "n")


def profile_drift(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure per-column data drift between the stored table and an incoming feed.

    Returns each table's share of missing values (null for an empty table), the feed's distinct
    value count, and how many of those values are absent from the stored column.
    """
    names = stored.columns
    from_feed = F.col("_from_feed")
    combined = stored.withColumn("_from_feed", F.lit(False)).unionByName(
        feed.select(*columns(names), F.lit(True).alias("_from_feed"))
    )
    value_counts = _aggregate_per_value(
        combined,
        names,
        {"n_stored": F.count_if(~from_feed), "n_feed": F.count_if(from_feed)},
    )
    column_names_df = stored.sparkSession.range(1).select(
        F.explode(F.lit(names)).alias("column_name")
    )
    is_null = F.col("value_text").isNull()
    in_feed = ~is_null & (F.col("n_feed") > 0)

    def missing_share(count_col: str) -> Column:
        return F.try_divide(
            F.sum(F.when(is_null, F.col(count_col)).otherwise(0)), F.sum(count_col)
        )

    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            missing_share("n_stored").alias("stored_missing_share"),
            missing_share("n_feed").alias("feed_missing_share"),
            F.count_if(in_feed).alias("feed_distinct"),
            F.count_if(in_feed & (F.col("n_stored") == 0)).alias("feed_unseen"),
        )
    )
