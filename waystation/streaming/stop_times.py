"""Streaming jobs over stop times. Redelivered rows are deduplicated, however late they arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from waystation.feed import Feed, scattered_rows_by_trip
from waystation.functions.clock import parse_time_secs, format_time_secs
from waystation.schemas import STOP_TIMES
from waystation.sources.parted import TableUpsert
from waystation.sources.scratch import Materializer, materialize
from waystation.streaming.job import UpsertingJob


class StationTotals(UpsertingJob):
    """Maintains each station's departure count, exact route count and first and last departure.

    Spark's state holds running totals per stop and route, so state rows stay small even for hubs.
    Stations are hashed into ``n_partitions``, and a batch rewrites only the affected partitions.
    """

    layout = STOP_TIMES

    def __init__(self, feed: Feed, root: str, n_partitions: int = 16):
        partition_expr = f"pmod(hash(stop_name_normal), {n_partitions})"
        super().__init__(
            feed.stops.sparkSession,
            root,
            stop_routes=partition_expr,
            totals=partition_expr,
        )
        self._feed = feed

    @cached_property
    def _trips(self) -> DataFrame:
        return materialize(self._feed.routed_trips.select("trip_id", "route_id"))

    def updates(self, stream_df: DataFrame) -> DataFrame:
        departures = (
            _select_departure_times(stream_df)
            .dropDuplicates(list(STOP_TIMES.key))
            .join(self._trips, "trip_id")
        )
        bounds = "departure_secs AS first_secs", "departure_secs AS last_secs"
        partial_totals = departures.selectExpr(
            "stop_id", "route_id", "1L AS n_departures", *bounds
        )
        return partial_totals.groupBy("stop_id", "route_id").agg(
            *_departure_aggregates()
        )

    def changes(
        self, batch_df: DataFrame, materializer: Materializer
    ) -> dict[str, TableUpsert]:
        enriched_df = materializer(
            batch_df.join(self._feed.named_stops.drop("stop_name"), "stop_id")
        )
        stop_routes = TableUpsert(
            enriched_df, enriched_df.select("stop_name_normal", "stop_id", "route_id")
        )
        stations = enriched_df.select("stop_name_normal").distinct()
        totals = (
            self.tables.touched_parts("stop_routes", stop_routes)[1]
            .groupBy("stop_name_normal")
            .agg(*_departure_aggregates(), expr("count(DISTINCT route_id) AS n_routes"))
            .join(stations, "stop_name_normal")
        )
        return {"stop_routes": stop_routes, "totals": TableUpsert(totals, stations)}

    def result(self) -> DataFrame:
        return self.tables.read("totals").select(
            "stop_name_normal",
            "n_departures",
            "n_routes",
            format_time_secs("first_secs").alias("first_departure"),
            format_time_secs("last_secs").alias("last_departure"),
        )


class TripAssembly(UpsertingJob):
    """Maintains one row per trip with its ordered stops, regardless of input order.

    Trips are hashed into ``n_partitions``, and a batch rewrites only the affected partitions.
    """

    layout = STOP_TIMES

    def __init__(self, spark: SparkSession, root: str, n_partitions: int = 16):
        super().__init__(spark, root, trips=f"pmod(hash(trip_id), {n_partitions})")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return scattered_rows_by_trip(
            _select_departure_times(stream_df), "stop_id", "departure_secs"
        ).select(
            "trip_id",
            expr("bigint(size(halts)) AS n_calls"),
            expr("array_join(halts.stop_id, '>', '?') AS stop_ids"),
            format_time_secs("halts[0].departure_secs").alias("first_departure"),
            format_time_secs("element_at(halts, -1).departure_secs").alias(
                "last_departure"
            ),
        )

    def changes(
        self, batch_df: DataFrame, materializer: Materializer
    ) -> dict[str, TableUpsert]:
        return {"trips": TableUpsert(batch_df, batch_df.select("trip_id"))}

    def result(self) -> DataFrame:
        return self.tables.read("trips")


def _select_departure_times(stop_times: DataFrame) -> DataFrame:
    departure = parse_time_secs("departure_time").alias("departure_secs")
    return stop_times.select("trip_id", "stop_sequence", "stop_id", departure)


def _departure_aggregates() -> list[Column]:
    return [
        expr("sum(n_departures) AS n_departures"),
        expr("min(first_secs) AS first_secs"),
        expr("max(last_secs) AS last_secs"),
    ]
