"""Station connectivity and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waystation.feed import Feed
from waystation.operators.skew import rebalance_by

LINK_KEY = ["from_station", "to_station"]


def partition_trips_by_route(feed: Feed) -> DataFrame:
    """Return trips with their stop times (``halts``), partitioned by route for local aggregation."""
    return rebalance_by(feed.trip_calls("arrival_secs", "departure_secs"), "route_id")


def build_timed_hops(feed: Feed) -> DataFrame:
    """Return each trip's hops between different stations, with ``departure`` and ``arrival``."""
    return explode_hops(partition_trips_by_route(feed))


def explode_hops(trips: DataFrame) -> DataFrame:
    """Explode each trip's stop times (``halts``) into hops, as in `build_timed_hops`."""
    return (
        trips.selectExpr("*", "posexplode(halts) AS (place, here)")
        .selectExpr("*", "get(halts, place + 1) AS next")
        .filter("here.station != next.station")
        .selectExpr(
            "trip_id",
            "route_id",
            "service_id",
            "here.station AS from_station",
            "next.station AS to_station",
            "here.departure_secs AS departure",
            "next.arrival_secs AS arrival",
        )
    )


def station_links(feed: Feed) -> DataFrame:
    """Return the directed links between consecutive stations, with traffic counts and ride times."""
    hops = build_timed_hops(feed).selectExpr(
        "*", f"{_ride_secs_sql('departure', 'arrival')} AS secs"
    )
    # Pre-aggregating gives an exact median with only one counter per distinct ride time.
    hop_counts = hops.groupBy(*LINK_KEY, "route_id", "secs").agg(
        expr("count(*) AS n_hops")
    )
    return hop_counts.groupBy(*LINK_KEY).agg(
        expr("sum(n_hops) AS n_hops"),
        expr("count(DISTINCT route_id) AS n_routes"),
        expr("min(secs) AS min_secs"),
        expr("percentile(secs, 0.5, n_hops) AS median_secs"),
        expr("max(secs) AS max_secs"),
    )


def direct_reach_matrix(feed: Feed) -> DataFrame:
    """Return trip count, route count and fastest time per directly connected ordered station pair."""
    # A looping trip yields some pairs more than once. To count it once, use only its first visit
    # to the origin and its last visit to the destination.
    flagged_stops_sql = """transform(halts, (halt, place) -> named_struct(
        'station', halt.station,
        'arrival_secs', halt.arrival_secs,
        'departure_secs', halt.departure_secs,
        'is_first', NOT loops OR array_position(stations, halt.station) = place + 1,
        'is_last', NOT loops
                   OR array_position(reverse(stations), halt.station) = size(stations) - place))"""
    pairs = (
        partition_trips_by_route(feed)
        .selectExpr("route_id", "halts", "halts.station AS stations")
        .selectExpr("*", "size(array_distinct(stations)) < size(stations) AS loops")
        .selectExpr("route_id", f"{flagged_stops_sql} AS halts")
        .selectExpr("*", "posexplode_outer(halts) AS (place, here)")
        .selectExpr(
            "route_id", "here", "explode(slice(halts, place + 2, size(halts))) AS there"
        )
    )
    by_route = pairs.groupBy(
        expr("here.station AS from_station"),
        expr("there.station AS to_station"),
        "route_id",
    ).agg(
        expr("count_if(here.is_first AND there.is_last) AS n_trips"),
        expr(
            f"min({_ride_secs_sql('here.departure_secs', 'there.arrival_secs')}) AS fastest_secs"
        ),
    )
    return by_route.groupBy(*LINK_KEY).agg(
        expr("sum(n_trips) AS n_trips"),
        expr("count(*) AS n_routes"),
        expr("min(fastest_secs) AS fastest_secs"),
    )


def _ride_secs_sql(departure: str, arrival: str) -> str:
    return f"IF({arrival} >= {departure}, {arrival} - {departure}, NULL)"
