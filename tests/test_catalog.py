"""Test the SQL functions against the equivalent batch operators."""

import pytest
from pyspark.sql import DataFrame

from tests.support import rows, make_df
from waystation import read_feed, register_feed
from waystation.operators import connections

JOURNEY_SCHEMA = "start_stop string, end_stop string, hour_filter int"
ROUTE_SCHEMA = "route_number string, direction_id int"
HOUR_WINDOW_SCHEMA = "start_hour int, end_hour int"


@pytest.fixture(scope="module")
def odd_feed(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    register_feed(feed, "odd_")
    return feed


@pytest.fixture(scope="module")
def arguments(odd_feed):
    """Return arguments for four queries on the busiest stops, routes and hour, with some null."""

    def get_values_by_frequency(column):
        counts_df = odd_feed.calls.groupBy(column).count().dropna()
        return [
            value
            for value, _ in sorted(rows(counts_df), key=lambda row: (-row[1], row[0]))
        ]

    hub, second_stop, third_stop, *_ = get_values_by_frequency("stop_name_normal")
    route, other_route, *_ = get_values_by_frequency("route_short_name")
    hour, *_ = get_values_by_frequency("departure_hour")
    return {
        "stop_name": [hub, hub, second_stop, hub],
        "start_stop": [hub, hub, second_stop, hub],
        "end_stop": [second_stop, second_stop, third_stop, hub],
        "route_number": [route, route, other_route, None],
        "direction_id": [None, 1, 0, 0],
        "hour_filter": [None, hour, None, None],
        "start_hour": [None, hour, 0, None],
        "end_hour": [None, 30, 100, None],
    }


def test_functions_compose_with_sql_and_accept_named_arguments(spark, tiny):
    register_feed(tiny, "tiny_")
    departures_df = spark.sql(
        "SELECT * FROM tiny_timetable('covek hid', at_hour => 8, route => 9)"
    )
    assert rows(departures_df) == [("08:20:00", "9", "Fő tér")]
    trips_by_mode_df = spark.sql(
        """SELECT mode, count(*) FROM tiny_stop_modes('also ter') JOIN tiny_trips USING (route_id)
           GROUP BY mode ORDER BY mode"""
    )
    assert rows(trips_by_mode_df) == [("1", 1), ("tram", 4)]
    assert rows(spark.sql("FROM tiny_service_span(1)")) == [
        ("07:30:00", "08:00:00", 0.5)
    ]
    assert rows(spark.sql("FROM tiny_service_span('no such route')")) == []
    assert rows(spark.sql("FROM tiny_stop_modes(NULL)")) == []


def test_rejects_invalid_prefix(tiny):
    with pytest.raises(ValueError, match="prefix must be"):
        register_feed(tiny, "a b")
