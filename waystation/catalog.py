"""Spark SQL interface that exposes a feed as temporary views and its lookups as table functions.

The functions are defined in SQL (``sql/lookup_functions.sql``). Spark inlines each call into the
enclosing query, so arguments are pushed down to the scans as filters and no Python runs. As in
`waystation.ask`, station names must be normalised and all service days are combined.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waystation.feed import Feed
from waystation.functions.clock import format_time_secs
from waystation.functions.modes import mode_name
from waystation.operators.frequency import PEAK_END_HOUR, PEAK_START_HOUR
from waystation.sources.csv_feed import FeedSource, as_feed
from waystation.sources.scratch import materialize

_LOOKUP_FUNCTIONS_PATH = resources.files(__package__) / "sql" / "lookup_functions.sql"


def register_feed(feed: FeedSource, prefix: str = "") -> None:
    """Register a feed's views and lookup functions in its session, with ``prefix`` on each name.

    The views are ``routes``, ``trips``, ``stops``, ``stop_times`` and ``calls``. These functions
    return the same rows as their `waystation.ask` equivalents, unordered and without ``position``::

        stop_modes(station [, at_hour])
        timetable(station [, route, at_hour])
        route_stops(route [, direction])
        route_frequency(route, station [, start_hour, end_hour])
        service_span(route [, direction])
        direct_connections(start_stop, end_stop [, at_hour])
        transfer_connections(start_stop, end_stop [, at_hour])

    A null optional argument is treated as omitted. Temporary views and functions with these
    names are replaced, so registering again switches to a newer feed.
    """
    if not re.fullmatch(r"([A-Za-z_]\w*)?", prefix, re.ASCII):
        raise ValueError(
            f"prefix must be the start of a plain SQL name, not {prefix!r}"
        )
    feed = as_feed(feed)
    for name, view in _build_views(feed).items():
        view.createOrReplaceTempView(prefix + name)
    script = _LOOKUP_FUNCTIONS_PATH.read_text("utf-8").format(
        prefix=prefix, peak_start=PEAK_START_HOUR, peak_end=PEAK_END_HOUR
    )
    for statement in filter(str.strip, script.split(";\n")):
        feed.spark.sql(statement)


def _build_views(feed: Feed) -> dict[str, DataFrame]:
    """Build the DataFrame for each view.

    Routes, trips and stops are materialized, so names are normalised once and sizes are known.
    """
    routes = materialize(feed.routes.withColumn("mode", mode_name()))
    trips = materialize(feed.trips)
    stops = materialize(feed.stops)
    stop_times = feed.stop_times.withColumn("time", format_time_secs("departure_secs"))
    named_stops = stops.filter("stop_name IS NOT NULL").select(
        *feed.named_stops.columns
    )
    calls = (
        stop_times.join(named_stops, "stop_id")
        .join(trips, "trip_id")
        .join(routes, "route_id")
    )
    return {
        "routes": routes,
        "trips": trips,
        "stops": stops,
        "stop_times": stop_times,
        "calls": calls.withColumn("route_number", col("route_short_name")),
    }
