"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output_dir`` processes only new files. Event-time jobs withhold
results that a later file could still change until the input is marked ``final``. Without an
``output_dir`` a job cannot be resumed, so the input is always treated as final.

``disorder_hours`` bounds how far out of order requests can arrive, so a job can evict old state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waystation.plans.inputs import hours_to_timedelta, resolve_output_root
from waystation.sources.table_folder import read_feed, get_table_glob
from waystation.streaming.alerts import DemandAlerts
from waystation.streaming.feed_files import FeedIngest
from waystation.streaming.followups import JourneyFollowups
from waystation.streaming.requests import (
    ConnectionAnswers,
    SearchSessions,
    StationDemand,
)
from waystation.streaming.stop_times import StationTotals, TripAssembly


def stream_connection_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    disorder_hours: float | None = None,
) -> DataFrame:
    """Answer each incoming journey request with direct routes, exactly once."""
    output_root = resolve_output_root(spark, output_dir)
    job = ConnectionAnswers(
        read_feed(spark, data_dir), output_root, hours_to_timedelta(disorder_hours)
    )
    return job.catch_up(get_table_glob(data_dir, "journey_requests"))


def stream_station_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    disorder_hours: float | None = None,
) -> DataFrame:
    """Count incoming journey requests per origin station and hour."""
    output_root = resolve_output_root(spark, output_dir)
    job = StationDemand(
        read_feed(spark, data_dir),
        output_root,
        disorder=hours_to_timedelta(disorder_hours),
    )
    return job.catch_up(get_table_glob(data_dir, "journey_requests"))


def stream_search_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    disorder_hours: float | None = None,
) -> DataFrame:
    """Group each rider's incoming journey requests into search sessions."""
    job = SearchSessions(
        spark,
        resolve_output_root(spark, output_dir),
        hours_to_timedelta(disorder_hours),
    )
    return job.catch_up(get_table_glob(data_dir, "journey_requests"))


def stream_journey_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    final: bool = False,
    kiosks: Sequence[int] = (1,),
) -> DataFrame:
    """Join each incoming journey request to the same rider's lookups in the next 15 minutes."""
    job = JourneyFollowups(spark, resolve_output_root(spark, output_dir), kiosks=kiosks)
    sources = (
        get_table_glob(data_dir, name)
        for name in ("journey_requests", "lookup_requests")
    )
    return job.catch_up(*sources, final=final or not output_dir)


def stream_demand_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    final: bool = False,
) -> DataFrame:
    """Emit an alert when a station's demand surges or a busy station stops receiving requests."""
    job = DemandAlerts(
        read_feed(spark, data_dir), resolve_output_root(spark, output_dir)
    )
    return job.catch_up(
        get_table_glob(data_dir, "journey_requests"), final=final or not output_dir
    )


def stream_station_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each station's departures, routes and service span."""
    output_root = resolve_output_root(spark, output_dir)
    job = StationTotals(read_feed(spark, data_dir), output_root)
    return job.catch_up(get_table_glob(data_dir, "stop_times"))


def stream_trip_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each trip's stop list from stop times that arrive in any order."""
    output_root = resolve_output_root(spark, output_dir)
    return TripAssembly(spark, output_root).catch_up(
        get_table_glob(data_dir, "stop_times")
    )


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Switch each operator to its latest complete release as its files arrive."""
    output_root = resolve_output_root(spark, output_dir)
    return FeedIngest(spark, output_root).catch_up(
        get_table_glob(data_dir, "feed_files")
    )
