"""Boundary-case tests on small timetables with hand-computed expected results."""

from datetime import date, datetime

from tests.support import assert_same_rows, make_input_df, rows
from waystation.operators import (
    changes,
    network,
)

SINGLE_DAY_CALENDAR = {
    "calendar": [],
    "calendar_dates": [
        {"service_id": "daily", "date": "20250312", "exception_type": 1}
    ],
}


def test_release_diff_reports_first_matching_change_type(spark):
    def make_release(release_no, trips, stop_times):
        files = {
            "routes.txt": "route_id,route_short_name,route_type",
            "stops.txt": "stop_id,stop_name",
            "trips.txt": f"trip_id,route_id {trips}",
            "stop_times.txt": f"trip_id,stop_sequence,stop_id,departure_time {stop_times}",
        }
        metadata = {
            "feed_id": 1,
            "release_no": release_no,
            "received_at": datetime(2025, 3, 1),
        }
        return [
            metadata | {"file_name": name, "content": lines.replace(" ", "\n")}
            for name, lines in files.items()
        ]

    files = [
        *make_release(
            1,
            "same,R old,R moved,R late,R named,R",
            "same,1,A,8:00:00 moved,1,A, late,1,A,",
        ),
        *make_release(2, "incomplete,R", "")[1:],
        *make_release(
            3,
            "same,R new,R moved,S late,S named,S",
            "same,1,A,08:00:00 moved,1,B,9:00:00 late,1,A,9:00:00",
        ),
    ]
    expected_changes = {
        "old": "removed",
        "new": "added",
        "moved": "rerouted",
        "late": "retimed",
        "named": "relabelled",
    }
    diff = changes.diff_releases(make_input_df(spark, "feed_files", files))
    assert_same_rows(
        diff,
        [(1, 3, trip_id, 1, change) for trip_id, change in expected_changes.items()],
    )
