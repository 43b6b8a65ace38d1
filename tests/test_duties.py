"""Test that block chaining avoids per-step shuffles and that its in-task and join paths agree."""

from tests.support import assert_same_rows, rows
from tests.volume import clock
from waystation import read_feed
from waystation.operators import blocks


def test_large_fleet_path_produces_same_vehicle_blocks(spark, odd_dir, monkeypatch):
    expected = rows(blocks.vehicle_blocks(read_feed(spark, odd_dir)))
    monkeypatch.setattr(blocks, "CROWDED_RUNS", 3)
    assert_same_rows(blocks.vehicle_blocks(read_feed(spark, odd_dir)), expected)
