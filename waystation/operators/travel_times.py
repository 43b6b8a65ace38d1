"""Travel times between stations on a service date, with any number of transfers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waystation.feed import Feed
from waystation.functions.clock import MAX_CLOCK_SECS, DAY_SECS, format_time_secs
from waystation.graph.iteration import iterate_until_converged
from waystation.graph.reach_counts import count_reachable_nodes
from waystation.graph.two_ended import HUB_EDGES
from waystation.operators.boards import (
    ride_boards,
    rides_where,
    timed_rides,
    timed_trips,
)
from waystation.operators.bundles import arrival_of, departure_of
from waystation.operators.departures import MIN_CHANGE_SECS
from waystation.operators.frequency import PEAK_END_HOUR, PEAK_START_HOUR
from waystation.operators.network import LINK_KEY
from waystation.operators.reachability import chosen_station
from waystation.operators.skew import aggregate_for_skew_join, repartition_for_fanout
from waystation.sources.scratch import materialize

_LEAVES = departure_of("ride")
_ARRIVES = arrival_of("ride")


def earliest_arrivals(
    feed: Feed,
    service_date: date,
    start_secs: int = 8 * 3600,
    origin: str | None = None,
) -> DataFrame:
    """Return the earliest arrival at each station from ``origin``, which defaults to the hub.

    A journey may have any number of rides; ``n_rides`` is the minimum needed for that arrival.
    """
    trips, origin_df = _prepare_search_inputs(feed, service_date, origin)
    return _search_earliest_arrivals(trips, origin_df, start_secs).select(
        "stop_name_normal",
        format_time_secs("arrival").alias("arrival"),
        expr(f"int(arrival - {start_secs}) AS travel_secs"),
        "n_rides",
    )


def last_departures(
    feed: Feed,
    service_date: date,
    deadline_secs: int = DAY_SECS,
    destination: str | None = None,
) -> DataFrame:
    """Return each station's latest departure that reaches ``destination`` by the deadline.

    ``destination`` defaults to the hub. This is `earliest_arrivals` with trips and time reversed.
    """
    trips, destination_df = _prepare_search_inputs(feed, service_date, destination)
    reversed_stops_expr = f"""transform(reverse(halts), halt -> named_struct(
        'station', halt.station,
        'arrivals', transform(halt.departures, secs -> {MAX_CLOCK_SECS} - secs),
        'departures', transform(halt.arrivals, secs -> {MAX_CLOCK_SECS} - secs)))"""
    reversed_trips = trips.withColumn("halts", expr(reversed_stops_expr))
    return _search_earliest_arrivals(
        reversed_trips, destination_df, MAX_CLOCK_SECS - deadline_secs
    ).select(
        "stop_name_normal",
        format_time_secs(f"{MAX_CLOCK_SECS} - arrival").alias("last_departure"),
        "n_rides",
    )


def station_accessibility(
    feed: Feed,
    service_date: date,
    start_hour: int = PEAK_START_HOUR,
    end_hour: int = PEAK_END_HOUR,
    minutes: Sequence[int] = (15, 30, 45),
    hub_edges: int = HUB_EDGES,
) -> DataFrame:
    """Count the other stations reachable from each station within each limit in ``minutes``.

    Journeys depart in [``start_hour``, ``end_hour``) and are timed from that departure to the final
    arrival. The counts are exact. Paths beyond a station with more than ``hub_edges`` links are
    searched once for all origins, without expanding them into origin-destination rows.
    """
    station_numbers = feed.station_numbers
    limits_secs = [60 * limit for limit in minutes]
    trips = timed_trips(feed, station_numbers)
    end_secs = 3600 * end_hour
    max_travel_secs = max(limits_secs)
    rides = rides_where(
        timed_rides(_filter_by_service_date(feed, trips, service_date)),
        f"""{_LEAVES} >= {3600 * start_hour} AND {_ARRIVES} < {end_secs + max_travel_secs}
            AND {_ARRIVES} - {_LEAVES} <= {max_travel_secs}""",
    ).selectExpr("*", "explode(array(true, false)) AS is_early")
    boards = ride_boards(
        rides_where(rides, f"({_LEAVES} < {end_secs}) = is_early"), "is_early"
    )
    boards = materialize(boards).withColumnsRenamed(
        dict(zip(LINK_KEY, ("node", "next")))
    )
    counts = count_reachable_nodes(
        boards, limits_secs, end_secs, MIN_CHANGE_SECS, hub_edges
    )
    count_exprs = (
        f"nvl(counts[{i}], 0) AS n_within_{limit}" for i, limit in enumerate(minutes)
    )
    return (
        aggregate_for_skew_join(
            trips.selectExpr("explode(halts.station) AS station"), ["station"]
        )
        .join(station_numbers, "station")
        .join(counts.withColumnRenamed("node", "station"), "station", "left")
        .selectExpr("stop_name_normal", *count_exprs)
    )


def _filter_by_service_date(
    feed: Feed, trips: DataFrame, service_date: date
) -> DataFrame:
    services = feed.running_dates.filter(col("service_date") == service_date)
    return trips.join(services, "service_id", "left_semi")


def _prepare_search_inputs(
    feed: Feed, service_date: date, station: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the date's trip bundles and a DataFrame of ``station``, which defaults to the hub."""
    trips = timed_trips(feed)
    stop_patterns = trips.selectExpr(
        "halts.station AS stations", "size(trip_ids) AS n_trips"
    )
    return _filter_by_service_date(feed, trips, service_date), chosen_station(
        stop_patterns, station
    )


def _search_earliest_arrivals(
    trips: DataFrame, origin: DataFrame, start_secs: int
) -> DataFrame:
    """Find the earliest ``arrival`` and its ``n_rides`` for every other reachable station.

    Each iteration scans the bundles departing from stations whose arrival has just improved.
    Bundles are partitioned once and cached, so an iteration shuffles only arrivals, and individual
    rides are never materialized.
    """
    bundles = repartition_for_fanout(
        trips.select("bundle", "halts"), "bundle"
    ).sortWithinPartitions("bundle")
    stop_positions = trips.selectExpr(
        "bundle", "posexplode(halts.station) AS (place, node)"
    )
    # Self-loops carry each station's state forward, using negative IDs that no real bundle has.
    self_loops = aggregate_for_skew_join(stop_positions, ["node"]).selectExpr(
        "~abs(bigint(hash(node)))", "NULL", "node"
    )
    stop_positions = repartition_for_fanout(
        stop_positions.union(self_loops), "node"
    ).sortWithinPartitions("node")
    ready_time_expr = f"best.arrival + IF(best.n_rides = 0, 0, {MIN_CHANGE_SECS})"
    arrivals_expr = """zip_with(departures, there.arrivals,
                           (leaves, arrives) -> IF(ready <= leaves AND leaves <= arrives,
                                                   bigint(arrives), NULL))"""
    candidate_expr = f"named_struct('arrival', array_min({arrivals_expr}), 'n_rides', best.n_rides + 1)"

    def relax_arrivals(reached: DataFrame) -> DataFrame:
        candidates = (
            reached.join(stop_positions.hint("merge"), "node")
            .filter("is_new OR bundle < 0")
            .join(bundles.hint("merge"), "bundle", "left")
            .selectExpr(
                "*",
                f"{ready_time_expr} AS ready",
                "halts[place].departures AS departures",
            )
            .selectExpr(
                "*", "explode_outer(slice(halts, place + 2, size(halts))) AS there"
            )
            .selectExpr(
                "nvl(there.station, node) AS next",
                "bundle < 0 AS stays",
                f"IF(stays, best, {candidate_expr}) AS offer",
            )
        )
        best_expr = "min(offer) FILTER (WHERE offer.arrival IS NOT NULL)"
        best_arrivals = aggregate_for_skew_join(
            candidates.withColumnRenamed("next", "node"),
            ["node"],
            expr(f"{best_expr} AS best"),
            expr(f"NOT {best_expr} <=> min(offer) FILTER (WHERE stays) AS is_new"),
        )
        return best_arrivals.filter("best IS NOT NULL")

    initial_expr = (
        f"named_struct('arrival', bigint({start_secs}), 'n_rides', 0) AS best"
    )
    stop_positions.persist()
    bundles.persist()
    try:
        reached = iterate_until_converged(
            origin.selectExpr("station AS node", initial_expr, "true AS is_new"),
            relax_arrivals,
        )
    finally:
        stop_positions.unpersist()
        bundles.unpersist()
    return reached.selectExpr("node AS stop_name_normal", "best.*").filter(
        "n_rides > 0"
    )
