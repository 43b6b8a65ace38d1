"""Test that streaming jobs match batch results regardless of batching, redelivery and restarts."""

import os
import shutil
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    select,
    undo_last_commit,
)
from waystation import read_feed
from waystation.plans import get_jobs, plain_sql
from waystation.sources import storage
from waystation.sources.parted import PartitionedTables
from waystation.streaming.feed_files import FeedIngest
from waystation.streaming.requests import (
    ConnectionAnswers,
    SearchSessions,
    StationDemand,
)
from waystation.streaming.stop_times import StationTotals, TripAssembly

STREAMING_JOBS = {
    "stream_connection_answers": ConnectionAnswers,
    "stream_station_demand": StationDemand,
    "stream_station_totals": StationTotals,
    "stream_search_sessions": lambda feed, root: SearchSessions(feed.spark, root),
    "stream_trip_assembly": lambda feed, root: TripAssembly(feed.spark, root),
    "stream_feed_ingest": lambda feed, root: FeedIngest(feed.spark, root),
}


def run_with_failure_at_commit(job, input_dir, after: bool):
    """Run a job, simulating a failure just before or after its next batch commits to the sink."""
    if isinstance(job, ConnectionAnswers):
        # Spark's file sink commits before the query does, so undo these commits to simulate a crash.
        job.catch_up(str(input_dir))
        for commit_log in ["_checkpoint/commits", "answers/_spark_metadata"][
            : 2 - after
        ]:
            undo_last_commit(Path(job.root, commit_log))
        return
    original_create_file = storage.create_file

    def fail_on_commit(spark, path, *args):
        if after or "_commits" not in path:
            original_create_file(spark, path, *args)
        if "_commits" in path:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "create_file", fail_on_commit)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.catch_up(str(input_dir))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_result_after_failures_and_redelivery(
    spark, odd_dir, tmp_path, name
):
    def create_job():
        return STREAMING_JOBS[name](read_feed(spark, odd_dir), str(tmp_path / "tables"))

    source_table = pq.read_table(f"{odd_dir}/{create_job().layout.name}.parquet")
    midpoint = len(source_table) // 2
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    pq.write_table(
        source_table[: midpoint + midpoint // 2], input_dir / "first.parquet"
    )
    run_with_failure_at_commit(create_job(), input_dir, after=True)
    pq.write_table(source_table[midpoint:], input_dir / "overlapping.parquet")
    run_with_failure_at_commit(create_job(), input_dir, after=False)

    job = create_job()
    assert_same_rows(job.catch_up(str(input_dir)), run_sql(odd_dir, plain_sql(name))[1])
    assert isinstance(job, ConnectionAnswers) or job.tables.n_versions() == 2
    if isinstance(job, FeedIngest):
        latest_release_join = (
            "SEMI JOIN (FROM complete WHERE is_newest) USING (feed_id, release_no)"
        )
        stops_df = job.current("stops").drop("stop_name_normal")
        assert_same_rows(
            stops_df, select(odd_dir, f"FROM release_stops {latest_release_join}")
        )


@pytest.mark.parametrize(
    "name",
    ["stream_connection_answers", "stream_station_demand", "stream_search_sessions"],
)
def test_requests_evicted_from_state_are_not_double_counted(
    spark, odd_dir, tmp_path, name
):
    tables_dir = shutil.copytree(
        odd_dir, tmp_path / "tables", ignore=shutil.ignore_patterns("*_req*")
    )
    (input_dir := tables_dir / "journey_requests.parquet").mkdir()
    sorted_requests = pq.read_table(f"{odd_dir}/journey_requests.parquet").sort_by(
        "received_at"
    )
    for batch_id, batch in enumerate(
        [sorted_requests[: len(sorted_requests) // 2], sorted_requests]
    ):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        with pytest.warns(match="out of order") if batch_id else nullcontext():
            result_df = get_jobs()[name](
                spark, str(tables_dir), str(tmp_path / "out"), disorder_hours=1
            )
    assert_same_rows(result_df, run_sql(odd_dir, plain_sql(name))[1])


def test_state_retains_only_requests_within_watermark(spark, tiny, tmp_path):
    job = ConnectionAnswers(tiny, str(tmp_path / "tables"), disorder=timedelta(hours=5))
    (input_dir := tmp_path / "inbox").mkdir()

    def ingest_and_count_state_rows(*hours):
        timestamps = {n: datetime(2025, 3, 8) + timedelta(hours=n) for n in hours}
        requests = [
            {"request_id": n, "received_at": ts} for n, ts in timestamps.items()
        ]
        pq.write_table(
            make_arrow_table("journey_requests", requests),
            input_dir / f"{hours[0]}.parquet",
        )
        query = job.start(str(input_dir), every=None)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert ingest_and_count_state_rows(*range(24), 29) == 1
    assert ingest_and_count_state_rows(24, *range(20, 100)) == 6
    assert_same_rows(job.result().select("request_id"), [(n,) for n in range(100)])


def test_late_request_merges_two_sessions_in_running_query(spark, tmp_path):
    def ingest_requests(*minutes):
        requests = [
            {"request_id": n, "rider_id": 7, "asked_at": to_timestamp(n)}
            for n in minutes
        ]
        pq.write_table(
            make_arrow_table("journey_requests", requests), tmp_path / "next"
        )
        (tmp_path / "next").rename(input_dir / f"{minutes[0]}.parquet")
        # Wait twice: the first call can miss the file if a listing began just before it arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return job.result().select("session_start", "session_end", "n_requests")

    def to_timestamp(minutes):
        return datetime(2025, 3, 12) + timedelta(minutes=minutes)

    job = SearchSessions(spark, str(tmp_path / "tables"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), every="100 milliseconds")
    try:
        assert_same_rows(
            ingest_requests(0, 100, 160),
            [(to_timestamp(n), to_timestamp(n), 1) for n in (0, 100, 160)],
        )
        assert_same_rows(
            ingest_requests(130),
            [
                (to_timestamp(0), to_timestamp(0), 1),
                (to_timestamp(100), to_timestamp(160), 3),
            ],
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert any((tmp_path / "tables" / "_checkpoint" / "state").rglob("*.changelog"))


def test_session_batch_prunes_earlier_date_partitions(spark, tmp_path, monkeypatch):
    job = SearchSessions(spark, str(tmp_path / "tables"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_request(day, hour=12):
        request_id = 24 * day + hour
        requests = [
            {
                "request_id": request_id,
                "rider_id": 7,
                "asked_at": datetime(2025, 3, day, hour),
            }
        ]
        pq.write_table(
            make_arrow_table("journey_requests", requests),
            input_dir / f"{request_id}.parquet",
        )

    for day in range(1, 5):
        write_request(day)
    assert job.catch_up(str(input_dir), files_per_batch=1).count() == 4

    files_read = set()
    original_read = PartitionedTables.read

    def read_and_track_files(tables, name, *partitions):
        df = original_read(tables, name, *partitions)
        if name == "requests":
            files_read.update(df.selectExpr("input_file_name()").collect())
        return df

    monkeypatch.setattr(PartitionedTables, "read", read_and_track_files)
    write_request(4, hour=18)
    assert job.catch_up(str(input_dir)).count() == 5
    assert len(files_read) == 1


def test_older_release_does_not_overwrite_newer_release(spark, odd_dir, tmp_path):
    files = pq.read_table(f"{odd_dir}/feed_files.parquet").sort_by(
        [("release_no", "descending")]
    )
    job = FeedIngest(spark, str(tmp_path / "tables"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(files[len(files) // 2 :], input_dir / "lower.parquet")
    pq.write_table(files[: len(files) // 2], input_dir / "higher.parquet")
    os.utime(input_dir / "higher.parquet", (1_000_000, 1_000_000))
    result_df = job.catch_up(str(input_dir), files_per_batch=1)
    assert_same_rows(result_df, run_sql(odd_dir, plain_sql("stream_feed_ingest"))[1])
