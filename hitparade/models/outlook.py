"""Forecasts for songs in a top chart: next-day streams and chart retention.

Both models train on rows before a ``start`` date and predict for rows on or after it.
Features are backward-looking, so future data cannot leak into a prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitparade.charts.songs import daily_streams
from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.models.regression import clip, fit_linear, fit_logistic
from hitparade.operators.joins import lookup_join
from hitparade.schema import SONG_KEYS, TOP_CHART
from hitparade.sources.scratch import materialize

_SERIES_KEYS = ("region", *SONG_KEYS)
_LAGS = (1, 2, 3, 4)

# A larger change in log streams within a few days is treated as a data error, not a trend.
_MAX_CHANGE = 0.7


def _daily_series_window() -> WindowSpec:
    """Return a window per song and region, ordered by day, with at most one row per day."""
    return Window.partitionBy(*_SERIES_KEYS).orderBy("day")


def forecast_streams(entries: DataFrame, start: date) -> DataFrame:
    """Forecast each song's ``next_day_streams`` in each region.

    Regresses the next change in log streams on the weekday and the changes over the last four
    days. If a count is an outlier relative to the previous two, the forecast uses the previous
    day's count as its baseline.
    """
    window = _daily_series_window()
    level, day = F.col("level"), F.col("day")
    lagged = {lag: F.lag(level, lag).over(window) for lag in _LAGS}
    is_consecutive = F.lag(day, max(_LAGS)).over(window).eqNullSafe(day - max(_LAGS))
    was_stable = _null_if_outlier(lagged[1] - lagged[2]).isNotNull()
    is_spike = was_stable & _null_if_outlier(level - lagged[1]).isNull()
    next_change = F.when(
        F.lead(day).over(window) == day + 1, F.lead(level).over(window) - level
    )
    changes = {
        f"change{lag}": F.when(is_consecutive, level - lagged[lag]) for lag in _LAGS
    }
    features_df = materialize(
        daily_streams(
            entries.where((F.col("chart") == TOP_CHART) & (F.col("streams") > 0))
        )
        .withColumns({"level": F.log("streams"), "day": F.unix_date("chart_date")})
        .withColumns(
            {
                "level": F.when(is_consecutive & is_spike, lagged[1]).otherwise(level),
                "unbroken": is_consecutive,
                "next_change": next_change,
                **changes,
            }
        ),
        "forecast-points",
    )

    # Lag features also capture weekly seasonality, so rows without them get separate weekday terms.
    day_category = F.weekday("chart_date") + 7 * F.col("unbroken").cast("int")
    features = {
        f"kind{kind}": (day_category == kind).cast("double") for kind in range(1, 14)
    }
    features |= {name: F.zeroifnull(_null_if_outlier(F.col(name))) for name in changes}
    features_df = features_df.withColumns(features)
    is_train = (F.date_add("chart_date", 1) < start) & _null_if_outlier(
        F.col("next_change")
    ).isNotNull()
    model = fit_linear(features_df.where(is_train), list(features), "next_change")
    forecast = F.exp(level + clip(model.score(), _MAX_CHANGE)).alias("next_day_streams")
    to_predict = features_df.where(F.col("chart_date") >= start)
    return to_predict.select(*_SERIES_KEYS, "chart_date", "streams", forecast)


def _null_if_outlier(change: Column) -> Column:
    return F.when(F.abs(change) <= _MAX_CHANGE, change)


def predict_stays(entries: DataFrame, start: date, days_ahead: int = 7) -> DataFrame:
    """Predict each song's probability of being in the same top chart ``days_ahead`` days later.

    Fits a logistic regression on relative rank, streams relative to the edition's mean, their
    trend over the last week, how often the song charted that week, and its age. Days with no
    edition ``days_ahead`` days later are excluded from training.
    """
    window = _daily_series_window()
    last_week = window.rangeBetween(-7, -1)
    age = F.col("day") - F.min("day").over(window)
    depth = F.col("depth")
    strength = F.col("strength")
    youth = F.col("youth")
    base_features = {
        "depth": F.coalesce(depth, F.avg(depth).over(last_week), F.lit(0.5)),
        "strength": F.zeroifnull(clip(strength, 1.5)),
        "trend": F.zeroifnull(
            clip(2 * (strength - F.avg(strength).over(last_week)), 1.0)
        ),
        "steadiness": F.count("*").over(last_week) / 7,
        "novelty": F.exp(-age / 3),
        "youth": F.exp(-age / 30),
    }
    derived_features = {
        "near_exit": depth**3,
        "early_depth": youth * depth,
        "early_trend": youth * F.col("trend"),
    }
    label = F.count("*").over(window.rangeBetween(days_ahead, days_ahead))
    features_df = materialize(
        _build_chart_features(entries, days_ahead)
        .withColumns({"stays": label, **base_features})
        .select(*_SERIES_KEYS, "chart_date", "is_followed", "stays", *base_features),
        "stay-cases",
    ).withColumns(derived_features)
    is_train = F.col("is_followed") & (F.date_add("chart_date", days_ahead) < start)
    model = fit_logistic(
        features_df.where(is_train), [*base_features, *derived_features], "stays"
    )
    return features_df.where(F.col("chart_date") >= start).select(
        *_SERIES_KEYS, "chart_date", model.probability().alias("stay_probability")
    )


def _build_chart_features(entries: DataFrame, days_ahead: int) -> DataFrame:
    """Build features per song and top-chart edition, normalised to be comparable across regions.

    ``depth`` is the rank divided by the chart's length, and ``strength`` is log streams minus the
    chart's mean. ``is_followed`` is true if there is an edition ``days_ahead`` days later.
    """
    top_entries = entries.where(
        (F.col("chart") == TOP_CHART) & not_null(*_SERIES_KEYS, "chart_date")
    )
    day = F.unix_date("chart_date")
    horizon_window = (
        Window.partitionBy("region").orderBy(day).rangeBetween(days_ahead, days_ahead)
    )
    editions = (
        top_entries.groupBy("region", "chart_date")
        .agg(
            F.max(valid_rank()).alias("length"),
            F.avg(F.log("streams")).alias("mean_level"),
        )
        .withColumn("is_followed", F.count("*").over(horizon_window) > 0)
    )
    songs = top_entries.groupBy(*_SERIES_KEYS, "chart_date").agg(
        F.min(valid_rank()).alias("rank"), F.log(F.max("streams")).alias("level")
    )
    return lookup_join(
        songs, materialize(editions, "editions"), ["region", "chart_date"]
    ).select(
        *_SERIES_KEYS,
        "chart_date",
        "is_followed",
        day.alias("day"),
        (F.col("rank") / F.col("length")).alias("depth"),
        (F.col("level") - F.col("mean_level")).alias("strength"),
    )
