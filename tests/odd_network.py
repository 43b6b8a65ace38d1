"""Generate a small network, requests and raw feed releases with far more bad data than real feeds.

All data is synthetic, and much of the text is deliberately malformed.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from waystation.schemas import WEEKDAYS

HUB = "hub"
LONG_NAME = "the square with the very long name behind the old market hall"
TOWN_STATIONS = [
    HUB,
    "ash",
    "ask",
    "birch",
    "cedar",
    "elm",
    "fir",
    "larch",
    "maple",
    "oak",
    "сад",
    "",
]
COAST_STATIONS = ["cape", "cove", "dune", "pier", "reef", LONG_NAME]
REMOTE_STATIONS = ["isle a", "isle b", "pit a", "pit b", "well"]
UNSERVED_STATIONS = [
    "a",
    "ab",
    "ba",
    "birhc",
    "сады",
    "𝔞sh",
    LONG_NAME.replace("old", "od") + "s",
]

# Each line's stations, and whether the line is bidirectional.
LINES = [
    ([HUB, "ash", "birch", "cedar"], True),
    ([HUB, "ash", "birch", "cedar"], True),
    (["elm", HUB, "fir", "larch"], True),
    ([HUB, "maple", "oak", "сад", HUB], False),
    (["cedar", "ask", "elm", ""], True),
    (["ash", "birch", "cedar", "ask"], False),
    (["larch", "cape"], True),
    (["cape", "cove", "dune", "cove"], True),
    (["dune", "pier"], True),
    (["pier", "reef"], False),
    (["reef", LONG_NAME], False),
    ([LONG_NAME, "dune"], False),
    (["isle a", "isle b"], True),
    (["oak", "pit a"], False),
    (["pit a", "pit b"], True),
    (["well", "fir"], False),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    stops, platforms = _generate_stops(rng)
    trips, stop_times = _trips(rng, platforms)
    return {
        "routes": _generate_routes(),
        "stops": stops,
        "trips": trips,
        "stop_times": _add_duplicates(rng, stop_times),
        **_generate_calendars(),
        "journey_requests": _add_duplicates(rng, _journeys(rng)),
        "lookup_requests": _add_duplicates(rng, _generate_lookup_requests(rng)),
        "feed_files": _add_duplicates(rng, _generate_feed_files(rng)),
    }


def _add_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    with_duplicates = (
        records + rng.sample(records, len(records) // 10) + records[:1] * 30
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _sample_with_outliers(rng: Random, typical, *outliers, share: float = 0.9):
    return typical if rng.random() < share else rng.choice(outliers)


def _generate_routes() -> list[dict]:
    short_names = ["1", "1", "01", "NA", None, "M2", "7", "8"]
    descriptions = [
        'Ash, "the long way"',
        " Élm\t",
        None,
        "two\r\nlines",
        "back\\slash",
        "",
    ]
    return [
        {
            "route_id": f"0{n}",
            "agency_id": ["north", "south", None][n % 3],
            "route_short_name": short_names[n] if n < len(short_names) else str(n * 10),
            "route_type": 4 if n == len(LINES) else [3, 0, 11, 109, None][n % 5],
            "route_desc": descriptions[n % len(descriptions)],
        }
        for n in range(len(LINES) + 1)
    ]


def _generate_stops(rng: Random) -> tuple[list[dict], dict[str, list[str]]]:
    # The town straddles the date line and the coast surrounds the North Pole.
    def sample_coordinates(name: str) -> tuple[float, float]:
        if name in COAST_STATIONS:
            return 90 - rng.uniform(0, 0.005), rng.uniform(-180, 180)
        if name in REMOTE_STATIONS:
            return 40 + REMOTE_STATIONS.index(name) + rng.uniform(0, 0.005), 8.0
        return (
            10 + rng.uniform(0, 0.016),
            (rng.uniform(-0.008, 0.008) + 360) % 360 - 180,
        )

    stops, platforms = [], {}
    for name in TOWN_STATIONS + COAST_STATIONS + REMOTE_STATIONS + UNSERVED_STATIONS:
        spellings = [name, f" {name.upper()}\t", name.title().replace("a", "á") + " "]
        for spelling in [*spellings[: rng.randint(1, 3)], *rng.choice([[], [name]])]:
            lat, lon = _sample_with_outliers(
                rng, sample_coordinates(name), (0.0, 0.0), (None, 3.0), (91.0, 0.0)
            )
            stop_id = f"00{len(stops)}"
            platforms.setdefault(name, []).append(stop_id)
            stops.append(
                {
                    "stop_id": stop_id,
                    "stop_name": spelling,
                    "stop_lat": lat,
                    "stop_lon": lon,
                    "location_type": rng.choice([0, None]),
                    "parent_station": _sample_with_outliers(
                        rng, None, "hall", "gone", share=0.85
                    ),
                }
            )
    stops += [
        {
            "stop_id": "hall",
            "stop_name": "Hub",
            "location_type": 1,
            "stop_lat": -9,
            "stop_lon": 1,
        },
        {"stop_id": "nameless", "stop_lat": 10.008, "stop_lon": 180.0},
    ]
    return stops, platforms


def _trips(
    rng: Random, platforms: dict[str, list[str]]
) -> tuple[list[dict], list[dict]]:
    trips, stop_times = [], []
    trip_ordinals = rng.sample(range(10_000), 1_000)
    for line_no, (stations, is_bidirectional) in enumerate(LINES):
        for run in range(22):
            direction = run % 2 if is_bidirectional else 0
            path = stations[::-1] if direction else stations
            path = _sample_with_outliers(rng, path, path[1:], path[::2], [], share=0.8)
            trip = {
                "route_id": _sample_with_outliers(
                    rng, f"0{line_no}", None, "gone", share=0.96
                ),
                "service_id": _sample_with_outliers(
                    rng, "ALL", "WK", "WE", "FAIR", "gone", None, share=0.6
                ),
                "trip_headsign": _sample_with_outliers(
                    rng, f"Way {direction}", None, f"WÁY {direction}"
                ),
                "direction_id": _sample_with_outliers(rng, direction, None),
            }
            trip_stop_times = _generate_stop_times(
                rng, [rng.choice(platforms[station]) for station in path]
            )
            for _ in range(_sample_with_outliers(rng, 1, 2, 3, share=0.95)):
                trip_id = f"t{len(trips)}"
                trips.append(
                    trip | {"trip_id": trip_id, "trip_ord": trip_ordinals.pop()}
                )
                stop_times += [
                    stop_time | {"trip_id": trip_id} for stop_time in trip_stop_times
                ]
    stop_times += [
        stop_time | {"trip_id": "ghost"}
        for stop_time in _generate_stop_times(rng, platforms[HUB] * 2)
    ]
    return trips, stop_times


def _generate_stop_times(rng: Random, stop_ids: list[str]) -> list[dict]:
    def format_noisy_time(secs: int) -> str | None:
        unpadded = f"{secs // 3600}:{secs // 60 % 60:02d}:{secs % 60:02d}"
        padded = unpadded.zfill(8)
        outliers = [
            unpadded,
            unpadded,
            None,
            None,
            "",
            "08:61:00",
            f" {unpadded}",
            f"{padded}\n",
        ]
        return _sample_with_outliers(rng, padded, *outliers)

    hour = _sample_with_outliers(
        rng, rng.randint(7, 11), 0, 2, 23, 23, 24, 25, 70, share=0.7
    )
    secs, sequence_step, stop_times = (
        hour * 3600 + rng.randint(0, 59) * 60,
        rng.choice([1, 5]),
        [],
    )
    for position, stop_id in enumerate(stop_ids):
        departure = max(secs + _sample_with_outliers(rng, 0, 45, 60, -60, share=0.7), 0)
        stop_times.append(
            {
                "stop_id": _sample_with_outliers(
                    rng, stop_id, None, "gone", "nameless", share=0.96
                ),
                "stop_sequence": position * sequence_step,
                "arrival_time": format_noisy_time(secs),
                "departure_time": format_noisy_time(departure),
                "shape_dist_traveled": _sample_with_outliers(
                    rng, 700.0 * position, None
                ),
            }
        )
        secs = max(
            departure + 60 * _sample_with_outliers(rng, rng.randint(1, 25), 0, -30), 0
        )
    return stop_times


def _generate_calendars() -> dict[str, list[dict]]:
    weekly_services = [
        ("ALL", [1] * 7, "20250307", "20250316"),
        ("WK", [1, 1, 1, None, 1, 0, 0], "20250303", "20250314"),
        ("WE", [0, 0, 0, 0, 0, 1, 1], "20250301", "20250316"),
        ("FAIR", [1] * 7, "20250301", "20250231"),
        ("REVERSED", [1] * 7, "20250316", "20250307"),
        ("OPEN", [1] * 7, "20250307", None),
    ]
    exceptions = [
        ("FAIR", "20250312", 1),
        ("FAIR", "20250312", 1),
        ("FAIR", "2025-03-13", 1),
        ("FAIR", "2025039", 1),
        ("FAIR", None, 1),
        ("WK", "20250311", 2),
        ("WE", "20250311", 1),
        ("WE", "20250312", 1),
        ("WE", "20250312", 2),
        ("ALL", "20250310", 3),
        ("ALL", "20250310", None),
        ("EXTRA", "20250320", 1),
    ]
    return {
        "calendar": [
            {
                "service_id": service_id,
                **dict(zip(WEEKDAYS, days)),
                "start_date": start,
                "end_date": end,
            }
            for service_id, days, start, end in weekly_services
        ],
        "calendar_dates": [
            dict(zip(("service_id", "date", "exception_type"), row))
            for row in exceptions
        ],
    }


def _generate_base_request(rng: Random, request_id: int) -> dict:
    minutes = 10 * rng.randint(0, 400)
    micros = _sample_with_outliers(rng, 0, 1, share=0.7)
    asked_at = datetime(2025, 3, 8, 12) + timedelta(
        minutes=minutes, microseconds=micros
    )
    delay = timedelta(seconds=rng.choice([1, 600, 600.001, 90_000]))
    rider_id = rng.choice([1, 1, 1, 2, 3, None])
    return {
        "request_id": request_id,
        "rider_id": rider_id,
        "asked_at": asked_at,
        "received_at": asked_at + delay,
    }


def _sample_requested_name(rng: Random) -> str | None:
    station = rng.choice(
        [HUB] * 3 + TOWN_STATIONS * 2 + COAST_STATIONS + REMOTE_STATIONS
    )
    return _sample_with_outliers(
        rng, station, None, " Ásh", "brich", "ab", "as", LONG_NAME[2:], "x" * 900
    )


def _journeys(rng: Random) -> list[dict]:
    travel_dates = [date(2025, 3, day) for day in (8, 11, 12, 12, 13, 17)]
    return [
        _generate_base_request(rng, request_id)
        | {
            "start_stop": _sample_requested_name(rng),
            "end_stop": _sample_requested_name(rng),
            "hour_filter": _sample_with_outliers(
                rng, rng.choice([None, 0, 7, 8, 9, 23]), -1, 24, 70, 100
            ),
            "travel_date": _sample_with_outliers(
                rng, rng.choice(travel_dates), None, date(2030, 1, 1)
            ),
        }
        for request_id in range(700)
    ]


def _generate_lookup_requests(rng: Random) -> list[dict]:
    midnight_requests = [
        {
            "request_id": 1000 + n,
            "kind": "timetable",
            "stop_name": HUB,
            "asked_at": event_time,
        }
        for n, event_time in enumerate(
            [datetime(2025, 3, 9), datetime(2025, 3, 9, 23, 59, 59, 500)]
        )
    ]
    kinds = [
        "modes",
        "timetable",
        "timetable",
        "route_stops",
        "frequency",
        "frequency",
        "span",
    ]
    return midnight_requests + [
        _generate_base_request(rng, request_id)
        | {
            "kind": _sample_with_outliers(rng, rng.choice(kinds), "help", None),
            "stop_name": _sample_with_outliers(
                rng, _sample_requested_name(rng), HUB, "ash", share=0.5
            ),
            "route_number": rng.choice(
                [None, None, "1", "1", "01", "NA", "M2", " 1", "160"]
            ),
            "direction_id": rng.choice([None, 0, 1, 2]),
            "hour_filter": rng.choice([None, None, 0, 8, 9, 24, -1, 100]),
            "start_hour": rng.choice([None, None, -1, 8, 23]),
            "end_hour": rng.choice([None, None, 11, 100]),
        }
        for request_id in range(300)
    ]


def _generate_feed_files(rng: Random) -> list[dict]:
    files = []
    for feed_id in range(6):
        for release_no in (1, 2, 4, 5, 7, 8):
            for table_name, records in _generate_feed_release(rng).items():
                content = _render_csv(rng, records)
                content = _sample_with_outliers(
                    rng, content, "", "﻿", f"\n{content}", share=0.98
                )
                files.append(
                    {
                        "feed_id": feed_id,
                        "release_no": release_no,
                        "file_name": _sample_with_outliers(
                            rng, f"{table_name}.txt", "notes.txt", share=0.98
                        ),
                        "received_at": datetime(2025, 3, 9, rng.randint(0, 23)),
                        "content": content,
                    }
                )
    return files


def _generate_feed_release(rng: Random) -> dict[str, list[dict]]:
    def sample_records(records: list[dict]) -> list[dict]:
        return records[:1] + [record for record in records[1:] if rng.random() < 0.92]

    routes = [
        {"route_id": r, "route_short_name": "NA", "route_type": "03"}
        for r in ("7", "07")
    ]
    stops = [
        {
            "stop_id": f"0{n}",
            "stop_name": _sample_with_outliers(
                rng, f' Öak, "{n}"', "", "Elm", share=0.7
            ),
        }
        for n in range(4)
    ]
    trips = [
        {
            "trip_id": f"t{n}",
            "route_id": ["7", "07", "007"][n % 3],
            "trip_headsign": _sample_with_outliers(rng, "Oak", "", "Oak "),
            "direction_id": _sample_with_outliers(rng, "1", "", "-1", share=0.95),
        }
        for n in range(5)
    ]
    stop_times = [
        {
            "trip_id": _sample_with_outliers(rng, f"t{n}", "", share=0.98),
            "stop_sequence": _sample_with_outliers(
                rng, str(position), f"0{position}", "1", "", "x", "1234567890"
            ),
            "stop_id": _sample_with_outliers(rng, f"0{position}", "", "03", share=0.96),
            "departure_time": _sample_with_outliers(
                rng, "08:05:00", "8:05:00", "", "n/a", "25:00:00"
            ),
        }
        for n in range(1, 6)
        for position in range(2)
    ]
    return {
        "routes": routes,
        "stops": sample_records(stops),
        "trips": sample_records(trips),
        "stop_times": stop_times,
    }


def _render_csv(rng: Random, records: list[dict]) -> str:
    columns = rng.sample([*records[0], "note"], len(records[0]) + 1)
    columns = _sample_with_outliers(rng, columns, columns[1:], columns[2:], share=0.95)
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        columns,
        extrasaction="ignore",
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writeheader()
    writer.writerows(_sample_with_outliers(rng, records + records[:1], [], share=0.95))
    header, *lines = buffer.getvalue().split(line_end)[:-1]
    commas = "," * (len(columns) - 1)
    for malformed_line in (
        "",
        " ",
        f'"open{commas}',
        f'a"b{commas}',
        f'"a"b{commas}',
        f"x,{commas}",
    ):
        if rng.random() < 0.2:
            lines.insert(rng.randint(0, len(lines)), malformed_line)
    affixes = rng.choice(["", "﻿"]), rng.choice(["", line_end])
    return affixes[0] + line_end.join([header, *lines]) + affixes[1]
