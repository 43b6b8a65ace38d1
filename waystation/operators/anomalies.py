"""Detect schedules that are well-formed but anomalous compared with the rest of their route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, broadcast, expr

from waystation.feed import Feed
from waystation.operators.network import LINK_KEY, explode_hops
from waystation.operators.skew import find_hot_keys, repartition_for_fanout
from waystation.sources.scratch import materialize

# A route and service with more trips than this is a hot key and is split across multiple tasks.
HOT_GROUP_TRIPS = 20_000

_ROUTE_SERVICE_KEY = ["route_id", "service_id"]


def find_overtaken_trips(feed: Feed) -> DataFrame:
    """Return trips overtaken between two stations by a later trip of the same route and service.

    Vehicles on one route rarely overtake each other, so this usually indicates a mistyped time.
    ``n_hops`` counts the affected hops, and ``worst_secs`` is the later trip's largest lead on
    arrival. To avoid a self-join, a window over each link's departure times finds the earliest
    arrival among all later departures. Trips are shuffled by route and service before exploding.
    """
    group_sizes = (
        feed.trips.groupBy(*_ROUTE_SERVICE_KEY).agg(expr("count(*) AS n_rows")).dropna()
    )
    hot_keys = broadcast(materialize(find_hot_keys(group_sizes, HOT_GROUP_TRIPS)))
    trips = feed.trip_calls(
        "arrival_secs", "departure_secs", numbers=feed.station_numbers
    )
    fields = ["station", "arrival_secs", "departure_secs"]
    trips = trips.filter("service_id IS NOT NULL")
    # Shuffle arrays of primitives, which take half the space of an array of structs.
    non_skewed_trips = trips.join(hot_keys, _ROUTE_SERVICE_KEY, "left_anti")
    non_skewed_trips = repartition_for_fanout(
        non_skewed_trips.select(
            "trip_id", *_ROUTE_SERVICE_KEY, *(f"halts.{name}" for name in fields)
        ),
        *_ROUTE_SERVICE_KEY,
    )
    later_departures_window = f"""PARTITION BY {', '.join([*_ROUTE_SERVICE_KEY, *LINK_KEY])} ORDER BY departure DESC
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    hops = explode_hops(
        non_skewed_trips.withColumn("halts", arrays_zip(*fields))
    ).filter("arrival >= departure")
    hops = hops.selectExpr(
        "*", f"min(arrival) OVER ({later_departures_window}) AS rival_arrival"
    )
    if not hot_keys.isEmpty():
        skewed_hops = explode_hops(
            trips.join(hot_keys, _ROUTE_SERVICE_KEY, "left_semi")
        ).filter("arrival >= departure")
        hops = hops.unionByName(_with_overtaking_candidates(materialize(skewed_hops)))
    return (
        hops.filter("rival_arrival < arrival")
        .groupBy("trip_id", "route_id")
        .agg(
            expr("count(*) AS n_hops"),
            expr("max(arrival - rival_arrival) AS worst_secs"),
        )
    )


def _with_overtaking_candidates(hops: DataFrame) -> DataFrame:
    """Return the hops that may be overtaken, with their ``rival_arrival``.

    Pre-aggregating limits each window partition to one row per departure second.
    """
    link_key = [*_ROUTE_SERVICE_KEY, *LINK_KEY]
    later_departures_window = f"""PARTITION BY {', '.join(link_key)} ORDER BY departure DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    overtaken_departures = (
        hops.groupBy(*link_key, "departure")
        .agg(expr("min(arrival) AS earliest"), expr("max(arrival) AS latest"))
        .selectExpr(
            "*", f"min(earliest) OVER ({later_departures_window}) AS rival_arrival"
        )
        .filter("rival_arrival < latest")
    )
    return hops.join(
        materialize(overtaken_departures.drop("earliest", "latest")),
        [*link_key, "departure"],
    )


def find_service_drops(feed: Feed, threshold_ratio: float = 0.5) -> DataFrame:
    """Return the dates when a route runs under ``threshold_ratio`` of its usual number of trips.

    This flags both holidays and accidental calendar gaps. ``usual_trips`` is the median for the
    same weekday between the route's first and last running date.
    """
    next_date_sql = (
        "lead(running_date) OVER (PARTITION BY route_id ORDER BY running_date)"
    )
    median_trips_sql = (
        "median(n_trips) OVER (PARTITION BY route_id, weekday(service_date))"
    )
    return (
        feed.routed_trips.groupBy("route_id", "service_id")
        .count()
        .join(feed.running_dates, "service_id")
        .groupBy("route_id", expr("service_date AS running_date"))
        .agg(expr("sum(count) AS n_running"))
        .selectExpr(
            "*", f"nvl(date_sub({next_date_sql}, 1), running_date) AS idle_until"
        )
        .selectExpr("*", "explode(sequence(running_date, idle_until)) AS service_date")
        .selectExpr("*", "IF(service_date = running_date, n_running, 0) AS n_trips")
        .selectExpr(
            "route_id", "service_date", "n_trips", f"{median_trips_sql} AS usual_trips"
        )
        .filter(f"n_trips < {threshold_ratio} * usual_trips")
    )
