"""Test that models beat simple baselines on the holdout set without leaking holdout data."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from tests.brute_force import haversine_distance_m
from tests.support import assert_same_rows, rows, select
from waystation import read_feed, read_table
from waystation.models import stop_matching
from waystation.models.demand_forecast import forecast_week
from waystation.models.holdout import is_held_out
from waystation.models.ride_times import predict_held_out_ride_times
from waystation.models.route_modes import predict_route_modes
from waystation.models.stop_matching import score_stop_pairs
from waystation.plans import learning

HOPS_SQL = """SELECT trip_id, stop_sequence, right(route_id, 1) IN ('0', '5') AS is_held_out,
                 lead(arrival_secs) OVER along - departure_secs AS secs,
                 lead(shape_dist_traveled) OVER along - shape_dist_traveled AS metres
          FROM (SELECT DISTINCT * FROM timed_rows) JOIN routed_trips USING (trip_id)
          WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
          QUALIFY secs >= 0 AND metres > 0"""


def test_ride_time_model_beats_average_speed_baseline(spark, larger_sample_dir):
    hops = select(larger_sample_dir, HOPS_SQL)
    secs, metres = np.sum([hop[3:] for hop in hops if not hop[2]], axis=0)
    held_out = [hop for hop in hops if hop[2]]
    results = rows(learning.ride_time_model(spark, larger_sample_dir))
    assert_same_rows(
        [row[:3] for row in results], [(*hop[:2], hop[3]) for hop in held_out]
    )
    baseline_error = sum(abs(hop[3] - hop[4] * secs / metres) for hop in held_out)
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in results)
        < 0.4 * baseline_error
    )


def test_ride_time_model_ignores_held_out_arrivals(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    delayed_arrival = when(is_held_out("route_id"), "99:00:00").otherwise(
        col("arrival_time")
    )
    altered_df = feed.stop_times.join(feed.trips, "trip_id").withColumn(
        "arrival_time", delayed_arrival
    )
    before, after = (
        {row[:2]: row[3] for row in rows(predict_held_out_ride_times(feed_variant))}
        for feed_variant in (feed, feed.replacing(stop_times=altered_df))
    )
    assert before and all(0 <= secs == after[hop] for hop, secs in before.items())


def test_route_mode_model_beats_majority_class_baseline(
    compiling_spark, largest_sample_dir
):
    predictions = learning.route_mode_model(
        compiling_spark, largest_sample_dir
    ).collect()
    assert all(
        (route.split == "unlabelled") == (route.route_type is None)
        for route in predictions
    )
    held_out = [route for route in predictions if route.split == "held_out"]
    accuracy_gains = [
        (r.predicted_type == r.route_type) - (r.route_type == 3) for r in held_out
    ]
    assert len(accuracy_gains) >= 100
    assert np.mean(accuracy_gains) >= 0.15


@pytest.mark.parametrize("training_type", [3, None])
def test_route_mode_model_predicts_only_training_labels(spark, odd_dir, training_type):
    feed = read_feed(spark, odd_dir)
    label_col = when(is_held_out("route_id"), 99).otherwise(training_type)
    result_df = predict_route_modes(
        feed.replacing(routes=feed.routes.withColumn("route_type", label_col))
    )
    assert {route.predicted_type for route in result_df.collect()} == {training_type}


def test_stop_matching(spark, larger_sample_dir):
    scored_pairs = learning.stop_match_model(spark, larger_sample_dir).collect()
    assert all(0 <= pair.score <= 1 for pair in scored_pairs)
    labelled = [pair for pair in scored_pairs if pair.same_place is not None]
    assert all(pair.stop_a[-1] in "05" for pair in labelled)
    true_matches = {pair for pair in labelled if pair.same_place}
    stations = dict(
        select(larger_sample_dir, "SELECT stop_id, station FROM keyed_stops")
    )

    def f1_score(predicted):
        return 2 * len(true_matches & predicted) / (len(true_matches) + len(predicted))

    baseline_f1 = f1_score(
        {pair for pair in labelled if stations[pair.stop_a] == stations[pair.stop_b]}
    )
    assert f1_score({pair for pair in labelled if pair.score >= 0.5}) >= max(
        0.98, baseline_f1
    )

    platforms = select(
        larger_sample_dir,
        """SELECT stop_id, parent_station, (stop_lat, stop_lon) FROM keyed_stops
           WHERE station IS NOT NULL AND is_positioned AND coalesce(location_type, 0) = 0""",
    )
    expected = [
        (a, b, None if None in (parent_a, parent_b) else parent_a == parent_b)
        for (a, parent_a, coords_a), (b, parent_b, coords_b) in combinations(
            sorted(platforms), 2
        )
        if haversine_distance_m(coords_a, coords_b) <= 400
        and (None in (parent_a, parent_b) or a[-1] in "05")
    ]
    assert_same_rows([pair[:3] for pair in scored_pairs], expected)


def test_stop_matching_ignores_held_out_labels(spark, larger_sample_dir, monkeypatch):
    feed = read_feed(spark, larger_sample_dir)
    candidate_pairs = stop_matching.candidate_pairs
    scores = rows(score_stop_pairs(feed).drop("same_place"))
    flipped_labels_df = candidate_pairs(feed).withColumn(
        "same_place", col("same_place") != is_held_out("stop_a")
    )
    monkeypatch.setattr(stop_matching, "candidate_pairs", lambda _: flipped_labels_df)
    assert_same_rows(score_stop_pairs(feed).drop("same_place"), scores)


def test_stop_matching_falls_back_to_names_without_labels(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    stations = dict(select(odd_dir, "SELECT stop_id, station FROM keyed_stops"))
    results = rows(
        score_stop_pairs(feed.replacing(stops=feed.stops.drop("parent_station")))
    )
    assert results and all(
        score == (stations[a] == stations[b]) for a, b, _, score in results
    )


def test_station_clusters(spark, larger_sample_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for station, hour, n_calls in select(
        larger_sample_dir,
        """SELECT station, departure_hour % 24, count(*)
           FROM calls WHERE departure_hour IS NOT NULL GROUP BY ALL""",
    ):
        hourly_counts[station][hour] = n_calls
    results = rows(learning.station_profile_clusters(spark, larger_sample_dir))
    totals = {
        name: counts.sum()
        for name, counts in hourly_counts.items()
        if counts.sum() >= 20
    }
    assert {row[0]: row[1] for row in results} == totals
    profiles = np.array([hourly_counts[row[0]] / row[1] for row in results])
    clusters = np.array([row[2] for row in results])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(results)), clusters]
    assert [row[3] for row in results] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.97
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_forecast_beats_mean_and_seasonal_naive_baselines(
    compiling_spark, largest_sample_dir
):
    requests = select(
        largest_sample_dir, "SELECT start_stop, CAST(asked_at AS DATE) FROM journeys"
    )
    counts = defaultdict(int)
    for name_and_day in requests:
        counts[name_and_day] += 1
    training_days = [date(2025, 3, 3) + timedelta(n) for n in range(21)]
    squared_errors = np.zeros(3)
    forecast_df = learning.request_demand_forecast(compiling_spark, largest_sample_dir)
    for name, day, actual, forecast in rows(forecast_df):
        assert actual == counts[name, day]
        mean = np.mean([counts[name, training_day] for training_day in training_days])
        squared_errors += (
            np.array([forecast, mean, counts[name, day - timedelta(7)]]) - actual
        ) ** 2
    assert 0 < squared_errors[0] < 0.9 * squared_errors[1:].min()


def test_forecast_ignores_target_week_requests(spark, odd_dir):
    requests_df = read_table(spark, odd_dir, "journey_requests")
    week_start = date(2025, 3, 10)
    history_df = requests_df.filter(to_date("asked_at") < week_start)
    expected = rows(forecast_week(history_df, week_start).drop("n_requests"))
    assert expected
    assert_same_rows(
        forecast_week(requests_df, week_start).drop("n_requests"), expected
    )
