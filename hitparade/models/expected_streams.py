"""Expected streams by top-chart rank, for imputation and anomaly detection."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.models.regression import clip
from hitparade.operators.joins import lookup_join
from hitparade.schema import SONG_KEYS, TOP_CHART
from hitparade.sources.scratch import materialize

# Ranks are binned on a log scale, so ranks in a band differ by less than about 10%.
_BANDS_PER_LOG_RANK = 10

# Radius of the smoothing window for daily effects.
_NEARBY_DAYS = 3

# Clip residuals at a factor of two to limit an outlier's influence on an effect or spread.
_MAX_LOG_RESIDUAL = math.log(2)


def _is_ranked_top_entry() -> Column:
    has_region_and_date = F.col("region").isNotNull() & F.col("chart_date").isNotNull()
    return (
        (F.col("chart") == TOP_CHART) & has_region_and_date & (F.col("chart_rank") >= 1)
    )


def _with_features(df: DataFrame) -> DataFrame:
    band = F.floor(F.log(valid_rank()) * _BANDS_PER_LOG_RANK)
    return df.withColumns({"band": band, "weekday": F.weekday("chart_date")})


@dataclass(frozen=True)
class StreamsModel:
    """Additive model of log streams: an intercept plus one ``effect`` per small lookup table.

    The effects are region, rank band, their interaction, weekday, and a smoothed daily effect per
    region. Effects for keys unseen in training default to 0, so every row gets a prediction.
    """

    base: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, entries: DataFrame) -> Self:
        """Fit on ranked top-chart entries with positive streams, in two passes."""
        train_df = _with_features(
            entries.where(_is_ranked_top_entry() & (F.col("streams") > 0))
        )
        n = F.count("*").alias("n")

        band_stats = train_df.groupBy("region", "band").agg(
            n, F.avg(F.log("streams")).alias("observed")
        )
        band_stats = materialize(band_stats, "place-levels")
        model = cls(band_stats.agg(_mean(F.col("observed"))).first()[0] or 0.0)
        for keys in (["region"], ["band"], ["region", "band"]):
            model = model._with_effect(model._expect(band_stats), keys)

        residual = clip(F.log("streams") - F.col("log_expected"), _MAX_LOG_RESIDUAL)
        daily = model._expect(train_df).groupBy("region", "chart_date", "weekday")
        daily = materialize(
            daily.agg(n, F.avg(residual).alias("observed")), "day-levels"
        )
        date_model = cls(0.0)
        date_model = date_model._with_effect(date_model._expect(daily), ["weekday"])
        date_model = date_model._with_effect(
            _nearby(date_model._expect(daily)), ["region", "chart_date"]
        )
        return cls(model.base, model.effects + date_model.effects)

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add the ``log_expected`` prediction and its ``band`` and ``weekday`` features."""
        return self._expect(_with_features(entries))

    def _expect(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("log_expected", F.lit(self.base))
        for effects in self.effects:
            df = (
                lookup_join(df, effects, effects.drop("effect").columns)
                .withColumn(
                    "log_expected", F.col("log_expected") + F.zeroifnull("effect")
                )
                .drop("effect")
            )
        return df

    def _with_effect(self, group_stats: DataFrame, keys: list[str]) -> Self:
        """Return a model with an added effect: the weighted mean residual grouped by ``keys``."""
        mean_residual = _mean(F.col("observed") - F.col("log_expected")).alias("effect")
        effects = materialize(group_stats.groupBy(*keys).agg(mean_residual), "effects")
        return type(self)(self.base, (*self.effects, effects))


def _mean(value: Column) -> Column:
    return F.sum(value * F.col("n")) / F.sum("n")


def _nearby(daily: DataFrame) -> DataFrame:
    """Explode each day across its smoothing window, halving the weight per day of offset."""
    offset = F.col("offset")
    return (
        daily.withColumn(
            "offset", F.explode(F.sequence(F.lit(-_NEARBY_DAYS), F.lit(_NEARBY_DAYS)))
        )
        .withColumn("chart_date", F.date_add("chart_date", offset))
        .withColumn("n", F.col("n") * F.pow(0.5, F.abs(offset)))
    )


def impute_streams(entries: DataFrame, test_every: int = 5) -> DataFrame:
    """Impute missing stream counts for ranked top-chart entries.

    Days of the month that are multiples of ``test_every`` are held out of training and estimated
    too (``is_test``), so that the imputation error can be measured.
    """
    ranked = entries.where(_is_ranked_top_entry())
    is_held_out = F.dayofmonth("chart_date") % test_every == 0
    to_predict = ranked.where(
        F.col("streams").isNull() | (is_held_out & (F.col("streams") > 0))
    )
    return (
        StreamsModel.fit(ranked.where(~is_held_out))
        .predict(to_predict)
        .select(
            "entry_id",
            F.col("streams").isNotNull().alias("is_test"),
            F.exp("log_expected").alias("estimated_streams"),
        )
    )


def find_suspicious_streams(
    entries: DataFrame, min_score: float = 5.0, min_factor: float = 2.0
) -> DataFrame:
    """Return entries with anomalous stream counts, each with a ``reason``.

    ``negative`` and ``zero`` counts are invalid in any chart. A ranked top-chart entry is
    ``inflated`` or ``deflated`` if it differs from ``expected_streams`` by at least ``min_factor``
    and its absolute ``score`` is at least ``min_score``. ``score`` is the signed log residual
    divided by the RMS residual of its rank band, since top ranks vary far more than the rest.
    """
    predictions = StreamsModel.fit(entries).predict(entries.where(not_null("streams")))
    residual = F.when(_is_ranked_top_entry(), F.log("streams") - F.col("log_expected"))
    spreads = predictions.groupBy("band").agg(
        F.sqrt(F.avg(clip(residual, _MAX_LOG_RESIDUAL) ** 2)).alias("spread")
    )
    score = residual / F.greatest("spread", F.lit(0.01))
    is_outlier = (F.abs(score) >= min_score) & (F.abs(residual) >= math.log(min_factor))
    reason = (
        F.when(F.col("streams") < 0, "negative")
        .when(F.col("streams") == 0, "zero")
        .when(is_outlier & (residual > 0), "inflated")
        .when(is_outlier, "deflated")
    )
    return (
        lookup_join(predictions, materialize(spreads, "spreads"), "band")
        .select(
            "entry_id",
            *SONG_KEYS,
            "region",
            "chart_date",
            "chart_rank",
            "streams",
            F.when(_is_ranked_top_entry(), F.exp("log_expected")).alias(
                "expected_streams"
            ),
            score.alias("score"),
            reason.alias("reason"),
        )
        .where(not_null("reason"))
    )
