"""Models outperform simple baselines on held-out rows, without data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitparade.models.expected_streams import impute_streams, find_suspicious_streams
from hitparade.models.lifecycles import cluster_song_shapes
from hitparade.models.outlook import forecast_streams, predict_stays
from hitparade.models.tastes import suggest_songs, taste_segments
from hitparade.plans import learning
from hitparade.sources import tables
from tests.support import assert_same_table, bag, data_dir, day, run_sql

SERIES_KEYS = ["region", "title", "artist"]
SAMPLE_KEYS = [*SERIES_KEYS, "chart_date"]
PREDICTION_START = pd.Timestamp(learning.PREDICTION_START)


def to_pandas(df):
    return df.toArrow().to_pandas(date_as_object=False)


def load_charts(scale="sf0.01", where="chart = 'top'"):
    arrow_table = run_sql(data_dir(scale), f"FROM chart_entries WHERE {where}")
    return arrow_table.to_pandas(date_as_object=False)


def shift_dates_back(pdf, days):
    return pdf.assign(chart_date=pdf.chart_date - np.timedelta64(days, "D"))


def median_abs_log_error(predicted, actual):
    return np.log(predicted / actual).abs().median()


def test_imputation_outperforms_regional_median(spark):
    ranked = (
        load_charts().dropna(subset=["region", "chart_date"]).query("chart_rank >= 1")
    )
    is_held_out = (ranked.chart_date.dt.day % 5 == 0) & (ranked.streams > 0)
    medians = (
        ranked[(ranked.streams > 0) & ~is_held_out].groupby("region").streams.median()
    )
    estimates = to_pandas(learning.streams_imputation(spark, data_dir("sf0.01")))
    assert sorted(estimates.entry_id[estimates.is_test]) == sorted(
        ranked.entry_id[is_held_out]
    )
    null_stream_ids = ranked.entry_id[ranked.streams.isna()]
    assert sorted(estimates.entry_id[~estimates.is_test]) == sorted(null_stream_ids)
    assert (estimates.estimated_streams > 0).all()
    scored = ranked[is_held_out].merge(estimates)
    baseline_error = median_abs_log_error(scored.region.map(medians), scored.streams)
    assert (
        median_abs_log_error(scored.estimated_streams, scored.streams)
        < 0.3 * baseline_error
    )


def test_imputation_ignores_held_out_streams_and_covers_unseen_regions(entries):
    def run_imputation(held_out_streams):
        held_out_row = {"chart_date": day(4), "streams": held_out_streams}
        rows = [held_out_row, {"region": "New", "streams": None}, {}, {"streams": 0}]
        return sorted(impute_streams(entries(rows)).collect())

    assert run_imputation(1) == run_imputation(10**9)
    assert run_imputation(1) == [
        (0, True, pytest.approx(100)),
        (1, False, pytest.approx(100)),
    ]


def test_flags_exactly_the_injected_anomalies(entries):
    rng = random.Random(0)
    rows = [
        {
            "region": region,
            "chart_date": day(day_offset),
            "chart_rank": rank,
            "streams": int(
                base_streams / rank * rng.lognormvariate(0, 0.5 if rank == 1 else 0.05)
            ),
        }
        for region, base_streams in [("Large", 10**7), ("Small", 10**4)]
        for day_offset in range(40)
        for rank in range(1, 21)
    ]
    anomalies = {
        110: (5, "inflated"),
        915: (900, "inflated"),
        333: (0.1, "deflated"),
        7: (0, "zero"),
    }
    for row_idx, (factor, _) in anomalies.items():
        rows[row_idx]["streams"] = int(rows[row_idx]["streams"] * factor)
    rows += [
        {"region": None, "streams": -1},
        {"chart_rank": None, "streams": 5},
        {"streams": None},
    ]
    flagged = dict(
        find_suspicious_streams(entries(rows)).select("entry_id", "reason").collect()
    )
    expected = {row_idx: reason for row_idx, (_, reason) in anomalies.items()}
    assert flagged == expected | {1600: "negative"}


def test_forecast_outperforms_naive_baseline(spark):
    daily_streams = (
        load_charts()
        .query("streams > 0")
        .groupby(SAMPLE_KEYS, as_index=False)
        .streams.max()
    )
    forecasts = to_pandas(learning.streams_forecast(spark, data_dir("sf0.01")))
    expected = daily_streams[daily_streams.chart_date >= PREDICTION_START]
    assert bag(forecasts[daily_streams.columns].to_numpy()) == bag(expected.to_numpy())
    assert (forecasts.next_day_streams > 0).all()
    scored = forecasts.merge(
        shift_dates_back(daily_streams, 1).rename(columns={"streams": "actual"})
    )
    baseline_error = median_abs_log_error(scored.streams, scored.actual)
    assert (
        median_abs_log_error(scored.next_day_streams, scored.actual)
        < 0.5 * baseline_error
    )


def test_stay_predictions_outperform_base_rate(spark):
    samples = load_charts()[SAMPLE_KEYS].dropna().drop_duplicates()
    next_week = shift_dates_back(samples, 7)
    labeled = samples.merge(next_week[["region", "chart_date"]].drop_duplicates())
    labeled = labeled.merge(next_week.assign(stays=1), how="left").fillna({"stays": 0})
    base_rate = labeled.stays[
        labeled.chart_date < PREDICTION_START - pd.Timedelta(days=7)
    ].mean()
    predictions = to_pandas(learning.chart_stay_prediction(spark, data_dir("sf0.01")))
    assert bag(predictions[SAMPLE_KEYS].to_numpy()) == bag(
        samples[samples.chart_date >= PREDICTION_START].to_numpy()
    )
    assert predictions.stay_probability.between(0, 1).all()
    scored = predictions.merge(labeled)
    baseline_error = ((scored.stays - base_rate) ** 2).mean()
    assert ((scored.stays - scored.stay_probability) ** 2).mean() < 0.7 * baseline_error


@pytest.mark.parametrize("model", [forecast_streams, predict_stays])
def test_future_rows_do_not_leak_into_predictions(spark, model):
    df = tables.chart_entries(spark, data_dir("sf0.001"))
    up_to_cutoff = F.col("chart_date") <= learning.PREDICTION_START
    full_data_result = (
        model(df, learning.PREDICTION_START).where(up_to_cutoff).toArrow()
    )
    assert full_data_result.num_rows > 0
    point_in_time_result = model(
        df.where(up_to_cutoff), learning.PREDICTION_START
    ).toArrow()
    assert_same_table(full_data_result, point_in_time_result)


def test_models_return_neutral_predictions_without_training_data(entries):
    assert forecast_streams(
        entries([{}]), day(0)
    ).first().next_day_streams == pytest.approx(100)
    assert (
        predict_stays(entries([{"chart_rank": None}]), day(0)).first().stay_probability
        == 0.5
    )


def test_clusters_explain_most_song_shape_variance(spark):
    days = load_charts()[SAMPLE_KEYS].dropna().drop_duplicates()
    days["debut_date"] = days.groupby(SERIES_KEYS).chart_date.transform("min")
    days["week"] = (days.chart_date - days.debut_date).dt.days // 7
    eligible = days[
        ((days.chart_date.max() - days.debut_date).dt.days >= 55) & (days.week < 8)
    ]
    shapes = (
        eligible.groupby([*SERIES_KEYS, "debut_date", "week"])
        .size()
        .unstack(fill_value=0)
    )
    actual = to_pandas(learning.song_shape_clusters(spark, data_dir("sf0.01")))
    actual = actual.set_index([*SERIES_KEYS, "debut_date"]).sort_index()
    assert actual.n_days.to_dict() == shapes.sum(axis=1).to_dict()
    assert sorted(actual.cluster.unique()) == [0, 1, 2, 3, 4]
    assert actual.groupby("cluster").n_days.mean().is_monotonic_increasing
    inertia = (
        ((shapes - shapes.groupby(actual.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia < 0.2 * ((shapes - shapes.mean()) ** 2).to_numpy().sum()


def test_clustering_handles_fewer_shapes_than_clusters_and_excludes_recent_debuts(
    entries,
):
    chart_days = {"Flash": [0, 0], "Spark": [1], "Lasting": range(57), "Young": [2]}
    rows = [
        {"title": title, "chart_date": day(n)}
        for title, days in chart_days.items()
        for n in days
    ]
    clusters_df = cluster_song_shapes(
        entries([*rows, {"title": None}, {"chart": "viral"}])
    )
    expected = [("Flash", 1, 0), ("Spark", 1, 0), ("Lasting", 56, 1)]
    assert bag(clusters_df.select("title", "n_days", "cluster")) == bag(expected)


def test_suggestions_outperform_random_baseline(spark):
    charted = load_charts("sf0.1", "true")[SAMPLE_KEYS].dropna()
    train_keys = set(
        charted[charted.chart_date < PREDICTION_START][SERIES_KEYS].itertuples(
            index=False, name=None
        )
    )
    test_keys = set(
        charted[charted.chart_date >= PREDICTION_START][SERIES_KEYS].itertuples(
            index=False, name=None
        )
    )
    songs = {row[1:] for row in train_keys}
    n_charted = bag(row[:1] for row in train_keys)
    debuts = {
        row
        for row in test_keys - train_keys
        if row[1:] in songs and row[:1] in n_charted
    }
    expected_random_hits = sum(10 / (len(songs) - n_charted[row[:1]]) for row in debuts)
    suggestions = learning.region_song_suggestions(spark, data_dir("sf0.1")).select(
        *SERIES_KEYS
    )
    suggestions = set(bag(suggestions))
    assert len(suggestions) == 10 * len(n_charted) and not suggestions & train_keys
    assert len(suggestions & debuts) > 50 * expected_random_hits


def test_every_uncharted_song_is_a_candidate_even_without_a_similar_region(entries):
    titles_by_region = {"A": "pqrs", "B": "pq", "Apart": "z", "All": "pqrsz"}
    rows = [
        {"region": region, "title": title, "chart_date": day(-900)}
        for region, titles in titles_by_region.items()
        for title in titles
    ]
    rows += [{"region": "B", "title": "r"}, {"region": "Later", "title": "later"}]
    suggestions = sorted(
        suggest_songs(entries(rows), day(0), n=3).drop("artist").collect()
    )
    expected = {"A": "z", "Apart": "pqr", "B": "rsz"}
    assert suggestions == [
        (region, pos, title)
        for region, titles in expected.items()
        for pos, title in enumerate(titles, 1)
    ]


def test_taste_segmentation_recovers_synthetic_segments(entries):
    rng = random.Random(0)
    expected = {"a1": "a1 a2 a3 a4", "b1": "b1 b2 b3", "c1": "c1 c2 c3 c4 c5"}
    rows = [
        {"region": region, "title": f"{song_pool}{i}", "artist": f"{song_pool}{i // 3}"}
        for segment, regions in expected.items()
        for region in regions.split()
        for song_pool in (segment, "world")
        for i in rng.sample(range(90), 60)
    ]
    rows += [{"region": "island", "title": "own"}, {"region": None}]
    segments = to_pandas(taste_segments(entries(rows))).sort_values("region")
    actual = segments.groupby("segment").region.agg(" ".join).to_dict()
    assert actual == expected | {"island": "island"}
    non_singletons = segments[segments.segment_size > 1]
    assert (
        non_singletons.similarity_inside > 2 * non_singletons.similarity_outside
    ).all()
