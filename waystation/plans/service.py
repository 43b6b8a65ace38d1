"""Service level jobs: headways, service spans, station activity and vehicle requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystation.operators import (
    activity,
    bands,
    blocks,
    calendar,
    coverage,
    frequency,
    sketches,
)
from waystation.plans.inputs import resolve_output_root, read_lookup_requests
from waystation.sources import sinks
from waystation.sources.table_folder import read_feed


def route_frequency_requests(
    spark: SparkSession, data_dir: str, service_ids: list[str] | None = None
) -> DataFrame:
    """Compute the average headway for each requested route number, station and time window."""
    return frequency.route_frequency(
        read_feed(spark, data_dir),
        read_lookup_requests(spark, data_dir, "frequency"),
        service_ids,
    )


def route_frequency_network(
    spark: SparkSession,
    data_dir: str,
    start_hour: int = frequency.PEAK_START_HOUR,
    end_hour: int = frequency.PEAK_END_HOUR,
    service_ids: list[str] | None = None,
) -> DataFrame:
    """Compute the average headway per route number and station, by default in the morning peak."""
    return frequency.route_frequency_network(
        read_feed(spark, data_dir), start_hour, end_hour, service_ids
    )


def departure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive departures to reveal service gaps and bunching."""
    return frequency.departure_gaps(read_feed(spark, data_dir))


def peak_headways_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute morning-peak headways and expected wait times for each date."""
    return frequency.peak_headways_daily(read_feed(spark, data_dir))


def headway_bands(
    spark: SparkSession, data_dir: str, band_cost_secs: int = bands.BAND_COST_SECS
) -> DataFrame:
    """Segment each route number's service day into a few time bands of consistent headway."""
    return bands.headway_bands(read_feed(spark, data_dir), band_cost_secs)


def approx_headway_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide headway quantiles by mode and hour."""
    return frequency.headway_quantiles(read_feed(spark, data_dir))


def busiest_stops_by_departures(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    service_ids: list[str] | None = None,
) -> DataFrame:
    """Return the stations with the most departures."""
    return activity.busiest_stops(
        read_feed(spark, data_dir), top_n, "departures", service_ids
    )


def busiest_stops_by_routes(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    service_ids: list[str] | None = None,
) -> DataFrame:
    """Return the stations served by the most routes."""
    return activity.busiest_stops(
        read_feed(spark, data_dir), top_n, "routes", service_ids
    )


def busiest_stops_daily(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the stations with the most departures on each service date."""
    return activity.busiest_stops_daily(read_feed(spark, data_dir), top_n)


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures by hour and mode."""
    return activity.station_hourly_profile(read_feed(spark, data_dir))


def approx_station_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct trips and routes per station."""
    output_root = resolve_output_root(spark, output_dir)
    return sketches.estimate_station_traffic(
        sinks.publish_traffic_sketches(read_feed(spark, data_dir), output_root)
    )


def service_span_requests(
    spark: SparkSession, data_dir: str, service_ids: list[str] | None = None
) -> DataFrame:
    """Return the service span for each requested route number and direction."""
    return activity.service_span(
        read_feed(spark, data_dir),
        read_lookup_requests(spark, data_dir, "span"),
        service_ids,
    )


def service_span_network(
    spark: SparkSession, data_dir: str, service_ids: list[str] | None = None
) -> DataFrame:
    """Return the first and last departures and active hours per route number and direction."""
    return activity.service_span_network(read_feed(spark, data_dir), service_ids)


def service_span_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service span and longest gap per route number and service date."""
    return activity.service_span_daily(read_feed(spark, data_dir))


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service runs, with its trip count."""
    feed = read_feed(spark, data_dir)
    return calendar.service_dates(feed.running_dates, feed.trips)


def service_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up runs, vehicle hours and vehicle kilometres by route, mode, operator and network."""
    return activity.service_volume_rollup(read_feed(spark, data_dir))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles per route and service date."""
    return activity.peak_vehicles(read_feed(spark, data_dir))


def vehicle_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain each day's trips into vehicle blocks, minimizing fleet size without deadheading."""
    return blocks.vehicle_blocks(read_feed(spark, data_dir))


def service_coverage_grid(
    spark: SparkSession, data_dir: str, radius_m: float = 400
) -> DataFrame:
    """Measure the service available within walking distance of each grid point."""
    return coverage.service_coverage(read_feed(spark, data_dir), radius_m)
