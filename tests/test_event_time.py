"""Test that event-time streams converge to the batch result while keeping state bounded."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_input_df,
    rows,
    run_sql,
    select,
    undo_last_commit,
    write_tables,
)
from waystation.plans import plain_sql, streams
from waystation.streaming.event_time import to_instant_sql
from waystation.streaming.followups import (
    FOLLOWUP_WINDOW,
    JourneyFollowups,
    join_followups,
)
from waystation.tasks.demand_watch import AlertRules, StationDemandState

# The test session's time zone has a DST transition during the first weekend.
FIRST_DAY = datetime(2025, 3, 6)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DELAYS = (
    [TICK * 0] * 3
    + [HOUR / 60] * 10
    + [20 * HOUR, DAY, DAY, DAY + TICK, -TICK, -400 * DAY]
)


def generate_requests(rng, timestamps, **field_generators):
    """Generate synthetic requests, including some duplicates, sorted by ``received_at``."""
    requests = []
    for request_id, timestamp in enumerate(timestamps):
        delay = rng.choice(DELAYS)
        received_at = timestamp + max(delay, TICK * 0)
        times = {"asked_at": received_at - delay, "received_at": received_at}
        values = {
            name: generate(request_id) for name, generate in field_generators.items()
        }
        requests += [{"request_id": request_id} | times | values] * rng.choice(
            [1] * 9 + [2]
        )
    return sorted(requests, key=lambda request: request["received_at"])


def write_request_batch(source_dir, table_name, requests, first_day, end_day):
    source_dir.joinpath(table_name).mkdir(parents=True, exist_ok=True)
    start, end = (FIRST_DAY + day * DAY for day in (first_day, end_day))
    batch = [request for request in requests if start <= request["received_at"] < end]
    pq.write_table(
        make_arrow_table(table_name, batch),
        source_dir / table_name / f"{first_day}.parquet",
    )
    return str(source_dir / table_name)


def is_timely(request):
    return TICK * 0 <= request["received_at"] - request["asked_at"] <= DAY


def get_late_rows(table_name, requests):
    late_table = make_arrow_table(
        table_name, [request for request in requests if not is_timely(request)]
    )
    return set(zip(*late_table.to_pydict().values()))


def generate_rider_requests():
    rng = Random(0)

    def sample_requests(n_requests, **field_generators):
        steps = (rng.randrange(12 * 24 * 12) for _ in range(n_requests))
        timestamps = [
            FIRST_DAY + step * FOLLOWUP_WINDOW / 3 + rng.choice([0, 0, 1]) * TICK
            for step in steps
        ]
        return generate_requests(
            rng,
            timestamps,
            rider_id=lambda _: rng.choice([1, 1, 2, None]),
            **field_generators,
        )

    lookups = sample_requests(2000, kind=lambda _: rng.choice(["span", "modes", None]))
    return {"journey_requests": sample_requests(2000), "lookup_requests": lookups}


def test_followups_across_restarts_with_bounded_state(spark, tmp_path):
    def create_job():
        return JourneyFollowups(spark, str(tmp_path / "job"), kiosks=[1])

    requests = generate_rider_requests()
    state_row_counts = []
    expected = run_sql(
        write_tables(tmp_path, requests), plain_sql("stream_journey_followups")
    )[1]
    for day_range in [(0, 3.1), (3.1, 4), (4, 11), (11, 20)]:
        sources = [
            write_request_batch(tmp_path, name, requests[name], *day_range)
            for name in requests
        ]
        query = create_job().start(*sources, every=None)
        query.awaitTermination()
        state_row_counts.append(
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
        partial_result = rows(create_job().result())
        assert {row[3] for row in partial_result} == {"paired", "alone", "untimely"}
        assert not Counter(partial_result) - Counter(expected)
        if day_range[0] == 0:
            undo_last_commit(tmp_path / "job" / "_checkpoint" / "commits")
    assert 0 < state_row_counts[2] < 1.3 * state_row_counts[0]

    job = create_job()
    job.clock.advance(FIRST_DAY + 20 * DAY)
    query = job.start(*sources, every=None)
    query.awaitTermination()
    assert_same_rows(job.result(), expected)
    assert_same_rows(
        job.set_aside(), get_late_rows("lookup_requests", requests["lookup_requests"])
    )
    # Only the heartbeat row remains in state, once per input stream.
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2
    with pytest.raises(ValueError, match="other kiosks"):
        JourneyFollowups(spark, str(tmp_path / "job")).start(*sources)


def test_skewed_kiosk_join_is_spread_across_partitions(spark):
    def make_simultaneous_requests(table_name, n_requests):
        requests = [
            {"request_id": n, "rider_id": 1, "asked_at": FIRST_DAY}
            for n in range(n_requests)
        ]
        event_time_columns = {
            "moment": expr(to_instant_sql("asked_at")),
            "is_timely": lit(True),
        }
        return make_input_df(session, table_name, requests).withColumns(
            event_time_columns
        )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    join_inputs = make_simultaneous_requests(
        "journey_requests", 400
    ), make_simultaneous_requests("lookup_requests", 20)
    pairs_df = join_followups(*join_inputs, FOLLOWUP_WINDOW, kiosks=[1])
    actual = rows(pairs_df.select("journey_id", "lookup_id", spark_partition_id()))
    assert len(actual) == len({row[:2] for row in actual}) == 400 * 20
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def compute_hourly_alerts(counts, end):
    """Compute a station's alerts from its hourly request counts, for every hour before ``end``."""
    alerts, score = [], 0
    for hour in range(min(counts) + 168, end):
        baseline_count = sum(counts[hour - 24 * lag] for lag in range(1, 8))
        score = max(0, score + 7 * (counts[hour] - 1) - 2 * baseline_count)
        if score >= 21:
            alerts.append((hour, "surge", counts[hour], baseline_count))
            score = 0
        if counts[hour - 24] and not any(counts[hour - lag] for lag in range(24)):
            baseline_count = sum(counts[hour - 24 - lag] for lag in range(168))
            alerts += [(hour, "silence", 0, baseline_count)] * (baseline_count >= 14)
    return alerts


def expected_alerts(requests):
    counts_by_station = defaultdict(Counter)
    for station, asked_at in requests:
        counts_by_station[station][(asked_at - FIRST_DAY) // HOUR] += 1
    end = max(map(max, counts_by_station.values()))
    return [
        (station, FIRST_DAY + hour * HOUR, *alert)
        for station, counts in counts_by_station.items()
        for hour, *alert in compute_hourly_alerts(counts, end)
    ]


def generate_volatile_demand(rng, n_hours):
    counts, hour = Counter(), 0
    while (hour := hour + rng.choice([1] * 20 + [2, 3, 5, 23, 24, 25, 60])) < n_hours:
        counts[hour] = rng.choice([1, 1, 1, 2, 2, 3, 5])
    return counts


@pytest.mark.parametrize("seed", range(20))
def test_demand_alerts_match_reference_for_any_batching(seed):
    rng = Random(seed)
    counts = generate_volatile_demand(rng, 3000)
    state, alerts, start = (
        StationDemandState(AlertRules(), min(counts) + 168, 0, {}),
        [],
        0,
    )
    for end in [*sorted(rng.sample(range(3000), 7 * seed**2)), 3100]:
        state.counts |= {
            hour: counts[hour] for hour in range(start, end + 1) if counts[hour]
        }
        alerts, start = alerts + state.judge(until=end), end + 1
        assert len(state.counts) <= 168 + 24 + 1
    assert alerts == compute_hourly_alerts(counts, 3100)
    assert {alert[1] for alert in alerts} == {"surge", "silence"}


def test_demand_alerts_match_reference_on_sample_data(
    compiling_spark, larger_sample_dir
):
    on_time_requests = select(
        larger_sample_dir,
        """SELECT station, asked_at FROM journeys JOIN stations ON station = start_stop
           WHERE received_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOURS""",
    )
    alerts_df = streams.stream_demand_alerts(compiling_spark, larger_sample_dir)
    assert_same_rows(alerts_df, expected_alerts(on_time_requests))
