"""Merge all stop patterns of a line into one ordered station list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, expr, monotonically_increasing_id

from waystation.feed import Feed
from waystation.graph.runs import find_cycles, topological_keys
from waystation.operators.patterns import build_stop_patterns
from waystation.operators.schedule import LINE_KEY
from waystation.operators.skew import (
    add_distributed_row_number,
    aggregate_for_skew_join,
)
from waystation.sources.scratch import materialize


def build_master_stop_lists(feed: Feed) -> DataFrame:
    """Build an ordered list of the distinct stations served by each route number and direction.

    Stations are sorted topologically by their order in the stop patterns. Where patterns conflict
    and form a cycle, its stations stay together, ordered by their average relative position along
    their trips. Branches also stay contiguous, busiest first, and a station on a loop is placed at
    its first visit. The same ordering applies to lines of any size. ``share`` is the fraction of
    the line's trips that stop at the station.
    """
    visits = materialize(
        build_stop_patterns(feed)
        .dropna(subset=LINE_KEY)
        .selectExpr(
            *LINE_KEY, "n_trips", "first_trip", "array_distinct(stations) AS stations"
        )
        .selectExpr("*", "posexplode(stations) AS (place, station)")
        .selectExpr(
            "* EXCEPT (stations)", "1000 * place DIV size(stations) AS progress"
        )
    )
    stations = materialize(
        visits.groupBy(*LINE_KEY, "station")
        .agg(
            expr("sum(n_trips) AS n_trips"),
            expr("sum(IF(place = 0, n_trips, 0)) AS n_starts"),
            expr("sum(n_trips * progress) / sum(n_trips) AS progress"),
            expr("min(struct(-n_trips AS rarity, first_trip)) AS main_pattern"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    paths = materialize(
        visits.join(stations, [*LINE_KEY, "station"]).selectExpr(
            "first_trip AS run", "place", "node"
        )
    )
    # Collapse each cycle into a single node for the topological sort.
    stations = materialize(
        stations.join(
            find_cycles(paths, stations.select("node", "progress")), "node", "left"
        ).selectExpr("*", "nvl(cycle, node) AS knot")
    )
    components = aggregate_for_skew_join(
        stations,
        ["knot"],
        expr("min(main_pattern) AS rank"),
        expr("min(station) AS name"),
    )
    component_paths = (
        paths.join(stations, "node")
        .groupBy("run", expr("knot AS node"))
        .agg(F.min("place"))
    )
    sort_keys = topological_keys(
        materialize(component_paths.toDF("run", "node", "place")),
        components.drop("name"),
    )
    keyed_stations = stations.join(sort_keys.toDF("knot", "key"), "knot").join(
        components.drop("rank"), "knot"
    )
    line_totals = aggregate_for_skew_join(
        stations, LINE_KEY, expr("sum(n_starts) AS n_all")
    )
    sort_order = [asc(column) for column in ("key", "name", "progress", "station")]
    return (
        add_distributed_row_number(keyed_stations, LINE_KEY, sort_order)
        .join(line_totals, LINE_KEY)
        .selectExpr(
            *LINE_KEY,
            "int(position) AS position",
            "station AS stop_name_normal",
            "n_trips",
            "n_trips / n_all AS share",
        )
    )
