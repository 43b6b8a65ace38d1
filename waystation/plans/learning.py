"""Machine learning jobs, each of which trains a model and applies it to unseen rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waystation.models import (
    demand_forecast,
    ride_times,
    route_modes,
    station_profiles,
    stop_matching,
)
from waystation.plans.inputs import read_journey_requests
from waystation.sources.table_folder import read_feed


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by their time-of-day service profile."""
    return station_profiles.cluster_stations(read_feed(spark, data_dir))


def ride_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ride times between the stops of held-out routes."""
    return ride_times.predict_held_out_ride_times(read_feed(spark, data_dir))


def route_mode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the transport mode of unlabelled and held-out routes."""
    return route_modes.predict_route_modes(read_feed(spark, data_dir))


def stop_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs of nearby platforms by the probability that they are the same place."""
    return stop_matching.score_stop_pairs(read_feed(spark, data_dir))


def request_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 3, 24)
) -> DataFrame:
    """Forecast daily journey requests per origin name for the week starting on ``first_day``."""
    return demand_forecast.forecast_week(
        read_journey_requests(spark, data_dir), first_day
    )
