"""Test repairing, publishing and querying a feed."""

import shutil

import pytest

from tests.support import assert_same_rows, rows, select
from waystation import load_feed, read_feed, read_table
from waystation.operators.quality import find_duplicate_trips, find_time_errors
from waystation.plans import plain_sql
from waystation.sources.repaired_feed import publish_repaired_feed
from waystation.sources.stored import get_published_folder


def test_repaired_feed_is_valid_and_replaces_previous_version(
    spark, odd_dir, tiny, tmp_path
):
    publish_repaired_feed(tiny, str(tmp_path))
    calls_df = publish_repaired_feed(read_feed(spark, odd_dir), str(tmp_path)).drop(
        "source"
    )
    folder = get_published_folder(spark, str(tmp_path))
    feed = load_feed(spark, f"{folder}/feed")
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    joined_df = feed.stop_times.join(feed.stops, "stop_id").join(
        feed.routed_trips, "trip_id"
    )
    assert_same_rows(joined_df.select(calls_df.columns), rows(calls_df))
    assert find_time_errors(feed).isEmpty() and find_duplicate_trips(feed).isEmpty()

    key_cols = ["trip_id", "stop_sequence"]
    source_keys = select(
        odd_dir, "SELECT DISTINCT trip_id, stop_sequence FROM stop_times"
    )
    assert_same_rows(
        calls_df.select(key_cols).union(quarantine_df.select(key_cols)), source_keys
    )
    published_trips = rows(feed.trips.orderBy("trip_ord").select("trip_id"))
    source_trips = select(odd_dir, "SELECT trip_id FROM trips ORDER BY trip_ord")
    retained_trips = set(published_trips)
    assert published_trips == [trip for trip in source_trips if trip in retained_trips]
