"""Chain each day's trips into vehicle blocks, minimizing fleet size without deadheading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from waystation.feed import Feed
from waystation.graph.chains import find_chain_ends
from waystation.operators.calendar import summarize_by_date, running_dates_by
from waystation.operators.skew import find_hot_keys, repartition_for_fanout
from waystation.sources.scratch import materialize
from waystation.tasks.duties import chain_duties

MIN_LAYOVER_SECS = 300

# A fleet and date with more runs than this is a hot key and is chained across multiple tasks.
CROWDED_RUNS = 1_000_000

_FLEET_DAY_KEY = ["fleet", "service_date"]
_STATION_QUEUE_KEY = [*_FLEET_DAY_KEY, "station"]


def vehicle_blocks(feed: Feed, min_layover_secs: int = MIN_LAYOVER_SECS) -> DataFrame:
    """Return each active trip's ``block_id`` (its vehicle's first trip), ``position`` and layover.

    Vehicles are assigned separately per date, agency and mode. In order of start time and id, each
    trip gets the vehicle that has waited longest at its origin, or a new one if none has waited at
    least ``min_layover_secs``. Trips without a valid start and a later valid end are excluded.
    """
    trips = materialize(
        feed.trip_calls(
            "arrival_secs", "departure_secs", numbers=feed.station_numbers
        ).selectExpr(
            "trip_id",
            "service_id",
            "struct(agency_id, route_type) AS fleet",
            "halts[0].station AS origin",
            "halts[0].departure_secs AS start_secs",
            "element_at(halts, -1).station AS terminus",
            "element_at(halts, -1).arrival_secs AS end_secs",
        )
    ).filter("start_secs < end_secs")
    active_dates = running_dates_by("fleet", trips, feed.running_dates)
    return summarize_by_date(
        trips, active_dates, partial(_chain_runs, layover=min_layover_secs)
    ).select(
        "service_date", "trip_id", "fleet.*", "block_id", "position", "layover_secs"
    )


def _chain_runs(dated: DataFrame, layover: int) -> DataFrame:
    """Chain the runs of each fleet and date in a single task, falling back to joins for hot keys."""
    dated = dated.select(
        *_FLEET_DAY_KEY, "trip_id", "origin", "start_secs", "terminus", "end_secs"
    )
    group_sizes = dated.groupBy(*_FLEET_DAY_KEY).agg(expr("count(*) AS n_rows"))
    hot_keys = broadcast(materialize(find_hot_keys(group_sizes, CROWDED_RUNS)))
    output_schema = f"""fleet {dict(dated.dtypes)['fleet']}, service_date date, trip_id string,
                block_id string, position int, layover_secs int"""
    blocks = (
        repartition_for_fanout(
            dated.join(hot_keys, _FLEET_DAY_KEY, "left_anti"), *_FLEET_DAY_KEY
        )
        .groupBy(*_FLEET_DAY_KEY)
        .applyInArrow(lambda runs: chain_duties(runs, layover), output_schema)
    )
    if hot_keys.isEmpty():
        return blocks
    skewed_blocks = _chain_runs_with_joins(
        dated.join(hot_keys, _FLEET_DAY_KEY, "left_semi"), layover
    )
    return blocks.union(skewed_blocks.select(blocks.columns))


def _chain_runs_with_joins(dated: DataFrame, layover: int) -> DataFrame:
    runs = materialize(dated.withColumn("run", monotonically_increasing_id()))
    linked_runs = materialize(_match_previous_runs(runs, layover))
    block_positions = find_chain_ends(linked_runs.select("run", "previous")).toDF(
        "run", "first_run", "n_before"
    )
    return (
        linked_runs.join(block_positions, "run")
        .join(runs.selectExpr("run AS first_run", "trip_id AS block_id"), "first_run")
        .withColumn("position", expr("int(n_before + 1)"))
    )


def _match_previous_runs(runs: DataFrame, layover: int) -> DataFrame:
    """Match each ``run`` to its vehicle's ``previous`` run, if any, and compute ``layover_secs``.

    Every run releases a vehicle regardless of which one it used, so each station is an independent
    FIFO queue: the n-th vehicle released goes to the n-th departure that finds one available. A
    vehicle is added whenever a departure finds the queue empty. Counts are aggregated per second,
    which bounds the window partition size even at a hub.
    """
    station_time_key = [*_STATION_QUEUE_KEY, "secs"]
    events = runs.selectExpr(
        "fleet",
        "service_date",
        "run",
        "trip_id",
        f"""stack(2, true, origin, start_secs, false, terminus, end_secs + {layover})
            AS (starts, station, secs)""",
    )
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(_STATION_QUEUE_KEY)} ORDER BY secs)"
    )
    queue_counts = (
        events.groupBy(*station_time_key)
        .agg(
            expr("count_if(starts) AS n_starts"), expr("count_if(NOT starts) AS n_ends")
        )
        .selectExpr(
            "*",
            f"sum(n_starts) {cumulative_window} AS n_started",
            f"sum(n_ends) {cumulative_window} AS n_freed",
        )
        .selectExpr(
            "*",
            f"n_started + least(0, min(n_freed - n_started) {cumulative_window}) AS n_reused",
        )
        .selectExpr("*", f"lag(n_reused, 1, 0) {cumulative_window} AS n_reused_before")
    )
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(station_time_key)}, starts ORDER BY trip_id) AS turn"
    ranked_events = materialize(
        events.join(queue_counts, station_time_key)
        .selectExpr("*", row_number_sql)
        .selectExpr(
            "*", "turn + IF(starts, n_reused_before, n_freed - n_ends) AS wanted"
        )
        .selectExpr(
            *events.columns,
            "IF(starts AND wanted > n_reused, -wanted, wanted) AS ticket",
        )
    )
    released_vehicles = ranked_events.filter("NOT starts").selectExpr(
        *_STATION_QUEUE_KEY, "ticket", "run previous", "secs free_at"
    )
    return (
        ranked_events.filter("starts")
        .join(released_vehicles, [*_STATION_QUEUE_KEY, "ticket"], "left")
        .selectExpr(
            *events.columns[:4],
            "previous",
            f"secs - free_at + {layover} AS layover_secs",
        )
    )
