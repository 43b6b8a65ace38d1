"""Repair a feed and publish it as a valid CSV feed folder, quarantining the rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waystation.feed import Feed
from waystation.functions.clock import format_time_secs
from waystation.operators.repair import mend_stop_times
from waystation.operators.skew import aggregate_for_skew_join
from waystation.schemas import STOP_TIMES
from waystation.sources.csv_feed import CSV_OPTIONS, csv_header
from waystation.sources.scratch import materialize
from waystation.sources.stored import publishing, write_concurrently


def publish_repaired_feed(feed: Feed, root: str) -> DataFrame:
    """Publish the calls retained by `mend_stop_times` and return them with their ``source``.

    The version folder contains ``feed``, a feed folder of the retained calls with their stops,
    routes and trips (in file order), and ``quarantine``, a Parquet table of all other distinct
    stop times with their original values and rejection ``reason``.
    """
    stop_times = mend_stop_times(feed)
    calls = stop_times.filter("outcome = 'call'").withColumns(
        {
            f"{event}_time": format_time_secs(f"{event}_secs")
            for event in ("arrival", "departure")
        }
    )
    trips = feed.trips.drop("trip_headsign_normal").join(
        aggregate_for_skew_join(calls, ["trip_id"]), "trip_id"
    )
    trips = materialize(trips)
    tables = {
        "routes": feed.routes.join(
            aggregate_for_skew_join(trips, ["route_id"]), "route_id"
        ),
        "trips": trips.orderBy("trip_ord"),
        "stops": feed.stops.join(
            aggregate_for_skew_join(calls, ["stop_id"]), "stop_id"
        ),
        "stop_times": calls,
    }
    quarantined = stop_times.filter("outcome != 'call'").selectExpr(
        *STOP_TIMES.columns, "outcome AS reason"
    )
    with publishing(feed.spark, root) as folder:

        def write_table(name: str, df: DataFrame) -> None:
            writer = df.select(csv_header(name)).write.options(**CSV_OPTIONS)
            writer.csv(f"{folder}/feed/{name}.txt")

        write_concurrently(tables, write_table)
        quarantined.write.parquet(f"{folder}/quarantine")
    return calls.select(
        *STOP_TIMES.key, "stop_id", "arrival_time", "departure_time", "source"
    )
