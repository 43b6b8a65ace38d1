"""Single-request wrappers around the batch operators.

Each function builds a one-row request DataFrame from its arguments and runs the matching batch
operator, so both APIs return the same rows. ``feed`` is a `Feed`, or the path of a feed folder
or of a published feed. Station names must be normalised: ``"also ter"``, not ``"Alsó tér"``.
Route numbers may be integers or strings.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waystation.feed import Feed
from waystation.operators import activity, departures, frequency, schedule
from waystation.operators import connections as searches
from waystation.operators.itineraries import JourneyPlanner
from waystation.schemas import JOURNEY_REQUESTS, LOOKUP_REQUESTS, TableSchema
from waystation.sources.csv_feed import FeedSource, as_feed

_Operator = Callable[[Feed, DataFrame], DataFrame]


def stop_modes(feed: FeedSource, stop_name: str, hour: int | None = None) -> DataFrame:
    """Return the routes and modes that serve a station, optionally filtered by hour."""
    return _run_lookup(schedule.stop_modes, feed, stop_name=stop_name, hour_filter=hour)


def timetable(
    feed: FeedSource,
    stop_name: str,
    route: int | str | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Return a station's departures in time order, optionally filtered by route number and hour."""
    station_departures = _run_lookup(
        schedule.timetable,
        feed,
        stop_name=stop_name,
        route_number=route,
        hour_filter=hour,
    )
    return station_departures.orderBy("position")


def route_stops(feed: FeedSource, route: int | str, direction_id: int = 0) -> DataFrame:
    """Return the ordered stops of a route number in one direction."""
    stops = _run_lookup(
        schedule.route_stops, feed, route_number=route, direction_id=direction_id
    )
    return stops.orderBy("position")


def route_frequency(
    feed: FeedSource,
    route: int | str,
    stop_name: str,
    start_hour: int = frequency.PEAK_START_HOUR,
    end_hour: int = frequency.PEAK_END_HOUR,
    service_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return a route number's average headway at a station within a time window, per direction."""
    return _run_lookup(
        partial(frequency.route_frequency, service_ids=service_ids),
        feed,
        route_number=route,
        stop_name=stop_name,
        start_hour=start_hour,
        end_hour=end_hour,
    )


def service_span(
    feed: FeedSource,
    route: int | str,
    direction_id: int = 0,
    service_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return the service start and end times of a route number in one direction."""
    operator = partial(activity.service_span, service_ids=service_ids)
    return _run_lookup(operator, feed, route_number=route, direction_id=direction_id)


def direct_connections(
    feed: FeedSource, start_stop: str, end_stop: str, hour: int | None = None
) -> DataFrame:
    """Return the routes that go from one station to another without a transfer."""
    return _search(searches.direct_connections, feed, start_stop, end_stop, hour)


def transfer_connections(
    feed: FeedSource, start_stop: str, end_stop: str, hour: int | None = None
) -> DataFrame:
    """Return the route pairs that go from one station to another with one transfer."""
    return _search(searches.transfer_connections, feed, start_stop, end_stop, hour)


def connections(
    feed: FeedSource,
    start_stop: str,
    end_stop: str,
    hour: int | None = None,
    prefer: str = "direct",
) -> DataFrame:
    """Return direct or one-transfer routes, falling back from the preferred type to the other."""
    return _search(
        partial(searches.connections, prefer=prefer), feed, start_stop, end_stop, hour
    )


def next_departures(
    feed: FeedSource,
    stop_name: str,
    at: datetime,
    route: int | str | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Return a station's next departures after a local datetime, for trips that actually run."""
    feed = as_feed(feed)
    request_df = _build_request_df(
        feed, LOOKUP_REQUESTS, stop_name=stop_name, asked_at=str(at), route_number=route
    )
    upcoming = departures.next_departures(
        _filter_to_trips_serving(feed, stop_name), request_df, top_n
    )
    return upcoming.drop("request_id").orderBy("position")


def plan_journey(
    feed: FeedSource | JourneyPlanner,
    start_stop: str,
    end_stop: str,
    travel_date: date,
    hour: int | None = None,
) -> DataFrame:
    """Return the legs of each non-dominated itinerary on a date, earliest arrival first.

    For repeated queries, pass a `JourneyPlanner` to prepare the feed's rides and walks only once.
    """
    planner = (
        feed if isinstance(feed, JourneyPlanner) else JourneyPlanner(as_feed(feed))
    )
    journey = {
        "start_stop": start_stop,
        "end_stop": end_stop,
        "travel_date": travel_date,
    }
    legs = planner.plan(
        _build_request_df(planner.feed, JOURNEY_REQUESTS, **journey, hour_filter=hour)
    )
    return legs.drop("request_id").orderBy("option_no", "leg_no")


def _build_request_df(feed: Feed, schema: TableSchema, **params: object) -> DataFrame:
    params = {"request_id": 0} | params
    values = ", ".join(f"CAST(:{name} AS {schema.columns[name]})" for name in params)
    return feed.spark.sql(f"VALUES ({values}) AS question({', '.join(params)})", params)


def _filter_to_stations(feed: Feed, *stations: str) -> Feed:
    stops = feed.stops.filter(col("stop_name_normal").isin(*stations))
    return feed.with_stop_times_of(stops.select("stop_id"))


def _filter_to_trips_serving(feed: Feed, *stations: str) -> Feed:
    return feed.with_stop_times_of(
        _filter_to_stations(feed, *stations).stop_times.select("trip_id")
    )


def _run_lookup(operator: _Operator, source: FeedSource, **params: object) -> DataFrame:
    """Run a lookup on stop times filtered by hours and station, or by route if no station is set."""
    feed = as_feed(source)
    if (hour := params.get("hour_filter")) is not None:
        feed = feed.in_hours(int(hour), int(hour) + 1)
    elif None not in (hour_range := (params.get("start_hour"), params.get("end_hour"))):
        feed = feed.in_hours(*map(int, hour_range))
    if "stop_name" in params:
        filtered_feed = _filter_to_stations(feed, params["stop_name"])
    else:
        trips = feed.routed_trips.filter(
            col("route_short_name") == str(params["route_number"])
        )
        filtered_feed = feed.with_stop_times_of(trips.select("trip_id"))
    return operator(
        filtered_feed, _build_request_df(feed, LOOKUP_REQUESTS, **params)
    ).drop("request_id")


def _search(
    operator: _Operator,
    source: FeedSource,
    start_stop: str,
    end_stop: str,
    hour: int | None,
) -> DataFrame:
    """Run a connection search on the trips that serve the origin or the destination."""
    feed = as_feed(source)
    filtered_feed = _filter_to_trips_serving(feed, start_stop, end_stop)
    request_df = _build_request_df(
        feed,
        JOURNEY_REQUESTS,
        start_stop=start_stop,
        end_stop=end_stop,
        hour_filter=hour,
    )
    return operator(filtered_feed, request_df).drop("request_id")
