"""Test individual queries on the tiny feed against hand-computed results."""

import pytest

from tests import tiny_feed
from tests.support import assert_same_rows, rows, make_df
from waystation import ask, load_feed
from waystation.operators import connections

JOURNEY_REQUEST_SCHEMA = (
    "request_id bigint, start_stop string, end_stop string, hour_filter int"
)
TRAM = ("R1", "1", "tram", "Alsó tér / Dűlő út")
METRO = ("007", "M2", "1", "Metró")


def make_journey_requests_df(spark, requests):
    return make_df(
        spark,
        JOURNEY_REQUEST_SCHEMA,
        [(n, *request) for n, request in enumerate(requests)],
    )


def flatten_with_request_ids(results):
    return [(n, *row) for n, result_rows in enumerate(results) for row in result_rows]


@pytest.fixture(scope="module")
def extended(spark, tmp_path_factory):
    """Return the tiny feed with two additional bus trips."""
    trips_csv = tiny_feed.FEED_FILES["trips"] + "R2,TX,WK,Hárs,1\nR3,TY,WK,Malom,1\n"
    extra_stop_times = (
        "TX,G1,12:00:00,1\nTX,H1,12:05:00,2\nTY,F1,12:00:00,1\nTY,M1,12:05:00,2\n"
    )
    folder = tmp_path_factory.mktemp("extended")
    tiny_feed.write(
        folder,
        trips=trips_csv,
        stop_times=tiny_feed.FEED_FILES["stop_times"] + extra_stop_times,
    )
    return load_feed(spark, folder)


@pytest.mark.parametrize(
    ("station", "hour", "expected"),
    [
        ("also ter", None, [TRAM, METRO]),
        ("also ter", 14, [METRO]),
        ("malom", 24, [("R6", "901", "bus", "Liget körjárat")]),
        ("malom", 0, []),
        ("Alsó tér", None, []),
    ],
)
def test_stop_modes(tiny, station, hour, expected):
    assert_same_rows(ask.stop_modes(tiny, station, hour), expected)


def test_query_accepts_feed_path(spark, tiny_folder):
    assert rows(ask.stop_modes(tiny_folder, "hars")) == [
        ("R5", "83", "trolleybus", "Gát / Jég")
    ]


def test_timetable_is_sorted_by_time_and_includes_all_services(tiny):
    assert rows(ask.timetable(tiny, "also ter")) == [
        (1, "07:30:00", "1", "Cövek híd"),
        (2, "08:00:00", "1", "Dűlő út"),
        (3, "08:00:00", "1", "Dűlő út"),
        (4, "09:15:00", "1", "Alsó tér"),
        (5, "14:00:00", "M2", "Cövek híd"),
    ]


def test_timetable_filters_by_route_and_hour(tiny):
    assert rows(ask.timetable(tiny, "covek hid", 9, 8)) == [
        (1, "08:20:00", "9", "Fő tér")
    ]


@pytest.mark.parametrize(
    ("route", "direction", "expected"),
    [
        (1, 0, [(1, 1, "Alsó tér"), (2, 2, "Bükk utca"), (3, 10, "Cövek híd")]),
        ("9", 0, [(1, 0, "COVEK HID"), (2, 1, "Erdő sor"), (3, 2, "Fő tér")]),
        (9, 1, []),
    ],
)
def test_route_stops_use_first_trip_in_file(tiny, route, direction, expected):
    assert rows(ask.route_stops(tiny, route, direction)) == expected


def test_direct_connections(spark, tiny):
    tram_to_terminus = ("1", "tram", "Dűlő út")
    expected = {
        ("also ter", "covek hid", None): [
            ("1", "tram", "Cövek híd"),
            tram_to_terminus,
            ("M2", "1", "Cövek híd"),
        ],
        ("also ter", "covek hid", 8): [tram_to_terminus],
        ("covek hid", "fo ter", None): [("9", "bus", "Fő tér")] * 2,
        ("fo ter", "covek hid", None): [],
        ("liget", "liget", None): [("901", "bus", "Liget")],
    }
    result_df = connections.direct_connections(
        tiny, make_journey_requests_df(spark, expected)
    )
    assert_same_rows(result_df, flatten_with_request_ids(expected.values()))
    assert rows(ask.direct_connections(tiny, "also ter", "covek hid", 8)) == [
        tram_to_terminus
    ]


def test_transfer_connections(spark, extended):
    via_metro = ("M2", "Cövek híd", "COVEK HID", "9", "Fő tér")
    expected = {
        ("also ter", "fo ter", None): [
            ("1", "Cövek híd", "Cövek híd", "9", "Fő tér"),
            ("1", "Dűlő út", "Cövek híd", "9", "Fő tér"),
            via_metro,
        ],
        ("also ter", "erdo sor", 14): [via_metro],
        ("also ter", "dulo ut", None): [
            ("M2", "Cövek híd", "COVEK HID", "1", "Dűlő út")
        ],
        ("erdo sor", "malom", None): [("9", "Fő tér", "Fő tér", "9", "Malom")],
    }
    result_df = connections.transfer_connections(
        extended, make_journey_requests_df(spark, expected)
    )
    assert_same_rows(result_df, flatten_with_request_ids(expected.values()))
    assert rows(ask.transfer_connections(extended, "also ter", "erdo sor", 14)) == [
        via_metro
    ]


@pytest.mark.parametrize(
    ("prefer", "statuses"),
    [
        (
            "direct",
            {
                ("also ter", "covek hid", 8): "direct",
                ("also ter", "fo ter", 3): "fallback_transfer",
                ("also ter", "liget", None): "none",
                ("gat", "hars", 3): "none",
                (None, "hars", None): "none",
                ("bukk utca", "dulo ut", 3): "fallback_direct",
                ("gat", "jeg", None): "same_route_only",
            },
        ),
        (
            "transfer",
            {
                ("also ter", "fo ter", 8): "transfer",
                ("also ter", "fo ter", 3): "none",
                ("bukk utca", "dulo ut", None): "fallback_direct",
                ("gat", "jeg", None): "same_route_only",
            },
        ),
    ],
)
def test_each_request_gets_one_status(spark, tiny, prefer, statuses):
    result_df = connections.connections(
        tiny, make_journey_requests_df(spark, statuses), prefer
    )
    assert {row[:2] for row in rows(result_df)} == set(enumerate(statuses.values()))


def test_fallback_ignores_hour_filter(extended):
    assert rows(ask.connections(extended, "gat", "jeg", 10, prefer="transfer")) == [
        ("fallback_transfer", None, "9", "Hárs", "Hárs", "83", "Jég")
    ]


def test_route_frequency(tiny):
    assert rows(ask.route_frequency(tiny, 1, "also ter")) == [(0, 2, 30.0)]
    assert rows(ask.route_frequency(tiny, 1, "also ter", service_ids=["WE"])) == [
        (0, 1, None)
    ]


def test_service_span(tiny):
    assert rows(ask.service_span(tiny, 1)) == [("07:30:00", "08:00:00", 0.5)]
    assert rows(ask.service_span(tiny, 1, service_ids=["WE"])) == [
        ("08:00:00", "08:00:00", 0.0)
    ]
    assert rows(ask.service_span(tiny, 1, service_ids=[])) == []
