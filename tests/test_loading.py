"""Test loading feed directories and the expressions that parse their text columns."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import tiny_feed
from tests.brute_force import search_key
from tests.support import assert_same_rows, rows, make_df
from waystation import FeedError, load_feed, normalize_name
from waystation.functions.clock import parse_time_secs, format_time_secs
from waystation.operators.schedule import joined_stop_times


def test_ignores_csv_layout_and_orphan_rows(spark, tiny, tmp_path):
    text = (
        tiny_feed.FEED_FILES["stop_times"].replace("08:20", "8:20")
        + "GHOST,A1,08:01:00,1\n"
    )
    reordered_csv = "\r\n".join(
        ",".join([*line.split(",")[::-1], "note"]) for line in text.splitlines()
    )
    feed = load_feed(spark, tiny_feed.write(tmp_path, stop_times=f"﻿{reordered_csv}"))
    assert_same_rows(joined_stop_times(feed), rows(joined_stop_times(tiny)))


def test_preserves_string_values(spark, tmp_path):
    routes_csv = """﻿"route_id",route_short_name,route_type,route_desc
007,040,3," Á, ""b"" \\"
#7,NA,,""
7, 1 ,x,
"""
    feed = load_feed(spark, tiny_feed.write(tmp_path, routes=routes_csv))
    assert rows(feed.routes.drop("agency_id", "route_long_name")) == [
        ("007", "040", 3, ' Á, "b" \\', 'a, "b" \\'),
        ("#7", "NA", None, None, None),
        ("7", " 1 ", None, None, None),
    ]


def test_missing_optional_columns_are_null(spark, tmp_path):
    feed = load_feed(
        spark, tiny_feed.write(tmp_path, trips="trip_id,route_id\nT1,R1\n")
    )
    assert rows(feed.trips.drop("trip_ord")) == [("T1", "R1", None, None, None, None)]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"stops": None}, "lacks stops.txt"),
        ({"stops": "stop_id\nA1\n"}, "stops lacks the needed column.*stop_name"),
        ({"trips": ""}, "trips lacks the needed column.*route_id, trip_id"),
    ],
)
def test_missing_required_file_or_column_raises(spark, tmp_path, change, message):
    with pytest.raises(FeedError, match=message):
        load_feed(spark, tiny_feed.write(tmp_path, **change))


def test_preserves_row_order_across_input_splits(spark, tmp_path):
    ids = [f"T{n * 37 % 500}" for n in range(500)]
    trips_csv = "trip_id,route_id\n" + "".join(f"{trip_id},R1\n" for trip_id in ids)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    feed = load_feed(session, tiny_feed.write(tmp_path, trips=trips_csv))
    assert [row.trip_id for row in feed.trips.orderBy("trip_ord").collect()] == ids


def test_preserves_row_order_across_part_files(spark, tmp_path):
    parts_dir = tiny_feed.write(tmp_path, trips=None) / "trips.txt"
    parts_dir.mkdir()
    for part_no, ids in {9: ["Z"], 10: ["M", "B", "X"], 11: ["A", "C"]}.items():
        records = "".join(f"{trip_id},R1\r\n" for trip_id in ids)
        (parts_dir / f"part-{part_no}.csv").write_bytes(
            f"﻿trip_id,route_id\r\n{records}".encode()
        )
    trips_df = load_feed(spark, tmp_path).trips.orderBy("trip_ord")
    assert rows(trips_df.select("trip_id", "route_id")) == [
        (trip_id, "R1") for trip_id in "ZMBXAC"
    ]


def test_reads_each_part_file_with_its_own_header(spark, tmp_path):
    feed_dir = tmp_path / "a feed, 100%"
    feed_dir.mkdir()
    parts_dir = tiny_feed.write(feed_dir, trips=None) / "trips.txt"
    parts_dir.mkdir()
    (parts_dir / "part-1.csv").write_text("trip_id,route_id\nZ,R1\n")
    (parts_dir / "part-2.csv").write_text("route_id,service_id,trip_id\nR2,WK,M\n")
    (parts_dir / "part-3.csv").write_text("trip_id,route_id\nA,R3\n")
    trips_df = load_feed(spark, feed_dir).trips.orderBy("trip_ord")
    expected = [("Z", "R1", None), ("M", "R2", "WK"), ("A", "R3", None)]
    assert rows(trips_df.select("trip_id", "route_id", "service_id")) == expected

    (parts_dir / "part-4.csv").write_text("trip_id\nB\n")
    with pytest.raises(FeedError, match="route_id"):
        load_feed(spark, feed_dir)


def test_preserves_newlines_in_quoted_fields(spark, tmp_path):
    stops_csv = (
        'stop_id,stop_name,stop_lat\nA1,"Two\n""lines""",47.5\nB1,One line,47.6\n'
    )
    feed = load_feed(spark, tiny_feed.write(tmp_path, stops=stops_csv))
    expected = [("A1", 'Two\n"lines"', 47.5), ("B1", "One line", 47.6)]
    assert_same_rows(feed.stops.select("stop_id", "stop_name", "stop_lat"), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_multiline_csv_in_splits(spark, tmp_path, line_end):
    # Synthetic headsigns as (raw, parsed) pairs, some with deliberately stray quotes.
    headsigns = [
        ("plain", "plain"),
        ('"two\nlines"', "two\nlines"),
        ('12" gauge', '12" gauge'),
        ('"a, ""b"""', 'a, "b"'),
        ('"\n\n""c"",\n"', '\n\n"c",\n'),
        ('""', None),
        ('" d\\\n\\"', " d\\\n\\"),
    ] * 20
    multi_split_value = "T0,R1,no record\n" * 100
    headsigns.insert(70, (f'"{multi_split_value}"', multi_split_value))
    records = "".join(f"T{-n},{raw},R1\n" for n, (raw, _) in enumerate(headsigns))
    text = f'﻿"trip_id",trip_headsign,route_id\n{records}\nshort\nlong,e,R2,extra'
    (tiny_feed.write(tmp_path) / "trips.txt").write_bytes(
        text.replace("\n", line_end).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")

    trips_df = load_feed(session, tmp_path).trips
    assert len(set(rows(trips_df.selectExpr("spark_partition_id()")))) > 1
    expected = [(f"T{-n}", parsed, "R1") for n, (_, parsed) in enumerate(headsigns)]
    expected += [("short", None, None), ("long", "e", "R2")]
    sorted_df = trips_df.orderBy("trip_ord").select(
        "trip_id", "trip_headsign", "route_id"
    )
    assert rows(sorted_df) == expected


def test_preserves_row_order_across_multiline_and_single_line_part_files(
    spark, tmp_path
):
    feed_dir = tmp_path / "a feed, 100%"
    feed_dir.mkdir()
    parts_dir = tiny_feed.write(feed_dir, trips=None) / "trips.txt"
    parts_dir.mkdir()
    (parts_dir / "part-9.csv").write_bytes(b'\ntrip_id,route_id\nZ,"a\r\nb\rc"\nY,d\n')
    (parts_dir / "part-10.csv").write_bytes(b"trip_id,route_id\nM,e\n")
    (parts_dir / "part-11.csv").write_bytes(b'trip_id,route_id\r\nB,"f\r\ng"\r\n')
    (parts_dir / "part-12.csv").write_bytes(b'route_id,"long\nnote",trip_id\nh,,A\n')
    trips_df = load_feed(spark, feed_dir).trips.orderBy("trip_ord")
    expected = [("Z", "a\r\nb\rc"), ("Y", "d"), ("M", "e"), ("B", "f\ng"), ("A", "h")]
    assert rows(trips_df.select("trip_id", "route_id")) == expected


def test_flags_first_trips(tiny):
    first_trips_df = (
        joined_stop_times(tiny).filter("is_first_trip").select("trip_id").distinct()
    )
    assert {trip_id for (trip_id,) in rows(first_trips_df)} == {
        "T9",
        "T3",
        "T4",
        "T5",
        "T6",
        "T7",
        "TN",
    }


def test_service_dates_require_at_least_one_calendar_file(spark, tiny, tmp_path):
    calendar_dates_csv = "service_id,date,exception_type\nWK,20250312,1\n"
    feed = load_feed(
        spark, tiny_feed.write(tmp_path, calendar_dates=calendar_dates_csv)
    )
    assert rows(feed.running_dates) == [("WK", date(2025, 3, 12))]
    with pytest.raises(FeedError, match="neither calendar"):
        tiny.on_date(date(2025, 3, 12))


def compute_search_keys(spark, names):
    keys_df = make_df(spark, "name string", [(name,) for name in names]).select(
        normalize_name("name")
    )
    return [key for (key,) in rows(keys_df)]


def test_search_keys(spark):
    expected = {
        "Cövek híd": "covek hid",
        "Cövek  HÍD": "covek  hid",
        " \tØster Łąka, Straße \n": "øster łaka, straße",
        "İSTİKLÂL I": "istiklal i",
        "Йошкар-Ола": "иошкар-ола",
        "서울": "서울",
        "ﬁ ①": "ﬁ ①",
        " ́ ": "",
        None: None,
    }
    assert compute_search_keys(spark, expected) == list(expected.values())


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text(st.characters(min_codepoint=32, max_codepoint=0x52F)), min_size=30)
)
def test_name_normalization_matches_reference_and_is_idempotent(spark, names):
    keys = compute_search_keys(spark, names)
    assert keys == [search_key(name) for name in names]
    assert compute_search_keys(spark, keys) == keys


def test_parses_only_well_formed_times(spark):
    valid = {"8:05:00": "08:05:00", "00:00:00": "00:00:00", "99:59:59": "99:59:59"}
    invalid = [
        "100:00:00",
        "08:60:00",
        "08:05",
        " 8:05:00",
        "8:05:00\n",
        "٨:05:00",
        "",
        None,
    ]
    times_df = make_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    formatted_df = times_df.withColumn("secs", parse_time_secs("text")).select(
        "text", format_time_secs("secs")
    )
    assert dict(rows(formatted_df)) == valid | dict.fromkeys(invalid)
