"""Machine learning jobs on the chart table. Their tests measure accuracy on held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hitparade.models import expected_streams, lifecycles, outlook, tastes
from hitparade.sources import tables

# Models train on charts before this date and predict from this date onward.
PREDICTION_START = date(2024, 2, 19)


def streams_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing stream counts in the top charts and estimate them for held-out days."""
    return expected_streams.impute_streams(tables.chart_entries(spark, data_dir))


def suspicious_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag entries whose stream counts are invalid or outliers for their chart position."""
    return expected_streams.find_suspicious_streams(
        tables.chart_entries(spark, data_dir)
    )


def streams_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day streams for every charting song in each region."""
    return outlook.forecast_streams(
        tables.chart_entries(spark, data_dir), PREDICTION_START
    )


def chart_stay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a song will still be in a region's top chart a week later."""
    return outlook.predict_stays(
        tables.chart_entries(spark, data_dir), PREDICTION_START
    )


def song_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster songs into five lifecycle patterns based on their first eight weeks in a region."""
    return lifecycles.cluster_song_shapes(tables.chart_entries(spark, data_dir))


def region_song_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten songs most likely to chart next in each region."""
    return tastes.suggest_songs(tables.chart_entries(spark, data_dir), PREDICTION_START)


def region_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment regions by their song and artist preferences."""
    return tastes.taste_segments(tables.chart_entries(spark, data_dir))
