"""Find routes between two stations, either direct or with one transfer.

Requests have ``request_id``, ``start_stop``, ``end_stop`` and ``hour_filter``. Station names must
already be normalised, and the hour filter applies only to the departure from the origin. These
searches check connectivity, not timing: service days are pooled and the second leg of a transfer
may depart before the first arrives. Use `journeys` for time-feasible connections.

Each requested station pair is searched once, regardless of how many requests contain it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct, when, xxhash64

from waystation.feed import STOP_LIST, Feed, stations_along
from waystation.functions.hours import admits_hour, merge_hours
from waystation.functions.modes import mode_name
from waystation.operators.boardings import boarding_hours
from waystation.operators.leg_pages import LegPages, page_id_sql, join_leg_page
from waystation.operators.network import LINK_KEY
from waystation.operators.requests import deduplicate_requests
from waystation.operators.skew import (
    collect_bounded_lists,
    aggregate_for_skew_join,
    salted_join,
    repartition_for_fanout,
)
from waystation.sources.csv_feed import FeedSource, as_feed
from waystation.sources.scratch import materialize

PAIR_KEY = ["start_stop", "end_stop"]
TRANSFER_COLUMNS = [
    "first_route",
    "first_route_destination",
    "transfer_station",
    "second_route",
    "second_route_destination",
]

_ENDPOINT_JOIN_CONDITION = "start_stop = from_station AND end_stop = to_station"
_SOLE_ROUTE_SQL = "IF(min(route_id) = max(route_id), min(route_id), NULL) AS sole_route"

# Target number of stop pairs generated per task. Larger routes are split across several tasks.
RIDES_PER_TASK = 1_000_000


def direct_connections(feed: FeedSource, requests: DataFrame) -> DataFrame:
    """Return direct connections, with one row per request, route and headsign."""
    return find_direct_rides(as_feed(feed), requests).drop("route_id")


def find_direct_rides(feed: Feed, requests: DataFrame) -> DataFrame:
    """Return the `direct_connections` rows, including ``route_id``."""
    direct_options = build_legs(
        feed, between=aggregate_for_skew_join(requests, PAIR_KEY), spelt=False
    )
    matches = join_direct_routes(direct_options, _journeys(requests))
    return matches.select(
        "request_id", "route_id", "route_number", "mode", "destination"
    )


def transfer_connections(feed: FeedSource, requests: DataFrame) -> DataFrame:
    """Return each request's connections with exactly one transfer between different routes.

    Transfers are returned even when a direct route exists. ``transfer_station`` uses the name of
    the stop where the first leg ends.
    """
    journeys, pages = _numbered(as_feed(feed), requests)
    pairs = collect_bounded_lists(
        journeys.dropna(subset=PAIR_KEY), PAIR_KEY, "requests"
    )
    options = _explode_transfer_options(
        _join_transfer_legs(pages, pairs).selectExpr("*", "inline_outer(requests)")
    )
    return options.filter(admits_hour("hours", "hour_filter")).select(
        "request_id", *TRANSFER_COLUMNS
    )


def connections(
    feed: FeedSource, requests: DataFrame, prefer: str = "direct"
) -> DataFrame:
    """Return each request's ``"direct"`` or ``"transfer"`` routes, with a fallback if none match.

    Each request gets one ``status``: the preferred type, if found in the requested hour;
    ``fallback_direct`` or ``fallback_transfer``, which ignore the hour; ``none``, if no first and
    second leg connect; or ``same_route_only``, if they connect only on the same route. The last two
    produce a single row with null route columns.
    """
    if prefer not in ("direct", "transfer"):
        raise ValueError(f"prefer must be 'direct' or 'transfer', not {prefer!r}")
    journeys, pages = _numbered(as_feed(feed), requests)
    direct = materialize(_lookup_direct_options(pages, journeys))
    transfer_eligible = (
        join_direct_routes(direct, journeys, "left_anti")
        if prefer == "direct"
        else journeys
    )
    direct = direct.selectExpr(
        "from_station AS start_stop",
        "to_station AS end_stop",
        "mode",
        "route_number AS first_route",
        "destination AS first_route_destination",
        "hours",
    )
    transfer_legs = materialize(
        _join_transfer_legs(
            pages, transfer_eligible.select(*PAIR_KEY).dropna().distinct()
        )
    )
    transfer_hours = _explode_transfer_options(transfer_legs).selectExpr(
        *PAIR_KEY, "meeting", "hours AS transfer"
    )
    available_hours = aggregate_for_skew_join(
        transfer_hours.unionByName(
            direct.selectExpr(*PAIR_KEY, "hours AS direct"), allowMissingColumns=True
        ),
        PAIR_KEY,
        *(merge_hours(kind).alias(kind) for kind in ("direct", "transfer", "meeting")),
    )
    hour_sql = f"IF(status = '{prefer}', hour_filter, NULL) AS hour"
    classified = journeys.join(available_hours, PAIR_KEY, "left").withColumn(
        "status", _connection_status(prefer)
    )
    classified = materialize(
        classified.selectExpr("request_id", *PAIR_KEY, "status", hour_sql)
    )
    direct_results = classified.filter("status IN ('direct', 'fallback_direct')").join(
        direct, PAIR_KEY
    )
    transfer_requests = classified.filter("status IN ('transfer', 'fallback_transfer')")
    transfer_results = _explode_transfer_options(
        salted_join(transfer_requests, transfer_legs, PAIR_KEY)
    )
    unserved = classified.filter("status IN ('none', 'same_route_only')")
    return (
        direct_results.unionByName(transfer_results, allowMissingColumns=True)
        .filter(admits_hour("hours", "hour"))
        .unionByName(unserved, allowMissingColumns=True)
        .select("request_id", "status", "mode", *TRANSFER_COLUMNS)
    )


def build_legs(
    feed: Feed,
    between: DataFrame | None = None,
    numbers: DataFrame | None = None,
    spelt: bool = True,
) -> DataFrame:
    """Build the direct legs of each route and headsign, with their departure ``hours``.

    Returns one row per ``from_station``, ``to_station``, ``to_name``, ``route_id`` and
    ``destination``. Trips with the same stops are merged before stop pairs are generated, so the
    table scales with network size rather than service frequency. If given, ``between`` restricts
    the legs to a table of distinct `PAIR_KEY` values, and ``numbers`` maps station names to numeric
    IDs. With ``spelt=False``, name variants are merged, as in `build_direct_options`.
    """
    stops = feed.named_stops.withColumn("station", col("stop_name_normal"))
    if numbers is not None:
        stops = feed.named_stops.join(numbers, "stop_name_normal")
    arrival_aliases = {"station": "to_station"} | (
        {"stop_name": "to_name"} if spelt else {}
    )
    stops = stops.select("stop_id", struct(*arrival_aliases).alias("station"))
    stop_lists = boarding_hours(feed, "trip_headsign")
    routes = feed.routes.select(
        "route_id", expr("route_short_name AS route_number"), mode_name().alias("mode")
    )
    n_rides = expr("sum(1L * size(hours) * size(hours)) DIV 2 AS n_rides")
    bucket_counts = stop_lists.groupBy("route_id").agg(n_rides)
    bucket_counts = bucket_counts.selectExpr(
        "route_id", f"n_rides DIV {RIDES_PER_TASK} + 1 AS n_shares"
    )
    salted_patterns = (
        stop_lists.selectExpr(
            "route_id", "trip_headsign AS destination", "hours", STOP_LIST
        )
        .join(routes.join(bucket_counts, "route_id"), "route_id")
        .join(stations_along(stop_lists, stops), "stop_list")
        .selectExpr(
            "* EXCEPT (stop_list)", "explode(sequence(0, n_shares - 1)) AS share"
        )
    )
    route_columns = ["route_id", "destination", "route_number", "mode"]
    n_tasks = (stop_lists.agg(n_rides).first().n_rides or 0) // RIDES_PER_TASK
    # A route's legs from one station all hash to the same bucket, so they are aggregated locally.
    legs = (
        repartition_for_fanout(salted_patterns, "route_id", "share", at_least=n_tasks)
        .selectExpr("*", "posexplode(stations) AS (place, here)")
        .filter("pmod(hash(here.station), n_shares) = share")
        .select(
            *route_columns,
            "share",
            expr("hours[place] AS hours"),
            expr("here.station AS from_station"),
            expr("inline(slice(stations, place + 2, size(stations)))").alias(
                *arrival_aliases.values()
            ),
        )
        .filter("from_station IS NOT NULL AND to_station IS NOT NULL")
        .groupBy("from_station", *arrival_aliases.values(), *route_columns, "share")
        .agg(merge_hours("hours").alias("hours"))
        .drop("share")
    )
    return (
        legs
        if between is None
        else legs.join(between, expr(_ENDPOINT_JOIN_CONDITION), "left_semi")
    )


def build_direct_options(all_legs: DataFrame) -> DataFrame:
    """Merge `build_legs` rows across name variants of the arrival station."""
    group_columns = [
        "from_station",
        "to_station",
        "route_id",
        "route_number",
        "mode",
        "destination",
    ]
    return all_legs.groupBy(*group_columns).agg(merge_hours("hours").alias("hours"))


def join_direct_routes(
    options: DataFrame, journeys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated journey requests to `build_direct_options` rows on endpoints and hour."""
    return journeys.join(
        options,
        expr(_ENDPOINT_JOIN_CONDITION) & admits_hour("hours", "hour_filter"),
        how,
    )


def add_transfer_candidates(pairs: DataFrame, rides: DataFrame) -> DataFrame:
    """Expand each station pair to one row per candidate transfer station, ``via``.

    ``rides`` holds the ``from_station`` and ``to_station`` of every direct connection. A transfer
    station neighbours both endpoints, so only the endpoint with fewer rides is expanded. This
    avoids enumerating a hub's neighbours for every station paired with it.
    """
    neighbours = rides.selectExpr(
        """stack(2, from_station, true, to_station, to_station, false, from_station)
           AS (station, outward, via)"""
    ).distinct()
    keyed_pairs = with_ride_counts(pairs, rides).selectExpr(
        *pairs.columns,
        "n_outward <= n_inward AS outward",
        "IF(outward, start_stop, end_stop) AS station",
    )
    return keyed_pairs.join(neighbours, ["station", "outward"]).select(
        *pairs.columns, "via"
    )


def with_ride_counts(pairs: DataFrame, rides: DataFrame) -> DataFrame:
    """Inner-join the ride counts from each start (``n_outward``) and to each end (``n_inward``)."""
    out_degrees = aggregate_for_skew_join(rides, ["from_station"], count("*")).toDF(
        "start_stop", "n_outward"
    )
    in_degrees = aggregate_for_skew_join(rides, ["to_station"], count("*")).toDF(
        "end_stop", "n_inward"
    )
    return pairs.join(out_degrees, "start_stop").join(in_degrees, "end_stop")


def distinct_requested_pairs(journeys: DataFrame) -> DataFrame:
    """Return the distinct origin-destination pairs, repartitioned for downstream fan-out."""
    return repartition_for_fanout(
        journeys.select(*PAIR_KEY).distinct(), xxhash64(*PAIR_KEY)
    )


def _journeys(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(requests, *PAIR_KEY, "hour_filter")


def _numbered(feed: Feed, requests: DataFrame) -> tuple[DataFrame, LegPages]:
    """Materialize journeys and legs with numeric station IDs. Unknown names map to null."""
    journeys = _journeys(requests)
    numbers = feed.station_numbers
    for endpoint in PAIR_KEY:
        journeys = journeys.join(
            numbers.toDF(endpoint, "station"), endpoint, "left"
        ).drop(endpoint)
        journeys = journeys.withColumnRenamed("station", endpoint)
    journeys = materialize(journeys)
    return journeys, LegPages(materialize(build_legs(feed, numbers=numbers)), journeys)


def _lookup_direct_options(pages: LegPages, journeys: DataFrame) -> DataFrame:
    """Return the `build_direct_options` rows for the requested station pairs."""
    pairs = pages.sized(journeys.select(*PAIR_KEY).distinct(), "start_stop")
    paged_pairs = pairs.withColumn("page", expr(page_id_sql("start_stop", "end_stop")))
    matched_legs = (
        join_leg_page(
            paged_pairs,
            pages.legs_at("start_stop").drop("to_name"),
            "start_stop",
            "legs",
        )
        .selectExpr(*PAIR_KEY, "inline(legs)")
        .filter("via = end_stop")
    )
    return build_direct_options(
        matched_legs.withColumnsRenamed(dict(zip(PAIR_KEY, LINK_KEY)))
    )


def _join_transfer_legs(pages: LegPages, pairs: DataFrame) -> DataFrame:
    """Join pairs to ``firsts`` and ``seconds``, arrays of legs that connect at a ``via`` station.

    Legs with identical display fields are merged. Each connecting pair of legs is in exactly one row.
    """
    paged_pairs = pages.with_end_pages(materialize(pages.sized(pairs, *PAIR_KEY)))
    leg_key = ["page", "via", "route_number", "destination"]
    second_legs = (
        pages.legs_at("end_stop")
        .groupBy("end_stop", *leg_key)
        .agg(expr(_SOLE_ROUTE_SQL))
    )
    first_legs = pages.legs_at("start_stop").groupBy("start_stop", *leg_key, "to_name")
    first_legs = first_legs.agg(
        merge_hours("hours").alias("hours"),
        expr("collect_list(struct(route_id, hours)) routes"),
    )
    page_sql = page_id_sql("start_stop", "leg.via")
    with_second_legs = (
        join_leg_page(paged_pairs, second_legs, "end_stop", "seconds")
        .withColumn(
            "page",
            expr(f"explode(array_distinct(transform(seconds, leg -> {page_sql})))"),
        )
        .selectExpr(
            *pairs.columns,
            "page",
            f"filter(seconds, leg -> {page_sql} = page) AS seconds",
        )
    )
    via_filter_template = "filter({0}, leg -> array_contains(vias, leg.via)) AS {0}"
    return (
        join_leg_page(with_second_legs, first_legs, "start_stop", "firsts")
        .selectExpr("*", "array_intersect(firsts.via, seconds.via) AS vias")
        .filter("size(vias) > 0")
        .selectExpr(
            *pairs.columns,
            via_filter_template.format("firsts"),
            via_filter_template.format("seconds"),
        )
    )


def _explode_transfer_options(transfer_legs: DataFrame) -> DataFrame:
    """Explode `_join_transfer_legs` output to one row per connecting first and second leg.

    ``hours`` holds the hours in which the legs use different routes, or null if there are none.
    The combinations are already distinct, so no shuffle is needed to deduplicate them.
    """
    other_hours_sql = (
        "filter(one.routes, route -> route.route_id != two.sole_route).hours"
    )
    merged_hours_sql = f"""aggregate({other_hours_sql}, get({other_hours_sql}, 0),
                           (a, b) -> named_struct('low', a.low | b.low, 'high', a.high | b.high))"""
    hours_sql = f"IF(array_contains(one.routes.route_id, two.sole_route), {merged_hours_sql}, one.hours)"
    return (
        transfer_legs.selectExpr("* EXCEPT (firsts)", "explode_outer(firsts) AS one")
        .selectExpr("* EXCEPT (seconds)", "explode_outer(seconds) AS two")
        .filter("one.via = two.via")
        .selectExpr(
            "* EXCEPT (one, two)",
            "one.route_number AS first_route",
            "one.destination AS first_route_destination",
            "one.to_name AS transfer_station",
            "two.route_number AS second_route",
            "two.destination AS second_route_destination",
            "one.hours AS meeting",
            # The explode stops downstream filters from re-evaluating the hours for each predicate.
            f"explode(array({hours_sql})) AS hours",
        )
    )


def _connection_status(prefer: str) -> Column:
    has_direct = expr("direct IS NOT NULL")
    has_transfer = expr("transfer IS NOT NULL")
    if prefer == "direct":
        cases = (
            when(admits_hour("direct", "hour_filter"), "direct")
            .when(has_transfer, "fallback_transfer")
            .when(expr("meeting IS NULL"), "none")
            .when(has_direct, "fallback_direct")
        )
    else:
        cases = (
            when(admits_hour("transfer", "hour_filter"), "transfer")
            .when(~admits_hour("meeting", "hour_filter"), "none")
            .when(has_direct, "fallback_direct")
            .when(has_transfer, "fallback_transfer")
        )
    return cases.otherwise("same_route_only")
