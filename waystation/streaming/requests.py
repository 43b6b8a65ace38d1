"""Streaming jobs over journey requests. Redelivered requests are deduplicated.

By default a job accepts requests in any order, so its deduplication state is unbounded.
``disorder`` bounds how far out of ``received_at`` order deliveries can be, which allows old state
to be evicted (see `deduplicate_requests`). A job that was started with this bound must be resumed
with one, and a job that was started without it must be resumed without one.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import DataStreamWriter

from waystation.feed import Feed
from waystation.operators.connections import PAIR_KEY, join_direct_routes, build_legs
from waystation.operators.skew import aggregate_for_skew_join
from waystation.schemas import JOURNEY_REQUESTS
from waystation.sources.parted import TableUpsert
from waystation.sources.scratch import Materializer, materialize
from waystation.streaming.event_time import deduplicate_requests
from waystation.streaming.job import StreamingJob, UpsertingJob, create_append_writer

SESSION_GAP = "30 minutes"

_ANSWERS_SCHEMA = """request_id bigint, status string, route_id string, route_number string,
              destination string"""
_NULL_DAY_PARTITION = 2**31 - 1


def _day_partition_sql(timestamp_expr: str) -> str:
    return f"nvl(unix_date(date({timestamp_expr})), {_NULL_DAY_PARTITION})"


class ConnectionAnswers(StreamingJob):
    """Appends each request's direct routes to a table, or one ``no_direct`` row if it has none."""

    layout = JOURNEY_REQUESTS

    def __init__(self, feed: Feed, root: str, disorder: timedelta | None = None):
        super().__init__(feed.spark, root)
        self._feed = feed
        self._disorder = disorder

    @cached_property
    def _offers(self) -> DataFrame:
        return materialize(build_legs(self._feed, spelt=False))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        requests = deduplicate_requests(
            stream_df, self._disorder, *PAIR_KEY, "hour_filter"
        )
        answers = join_direct_routes(self._offers, requests, how="left").selectExpr(
            "request_id",
            "IF(route_id IS NULL, 'no_direct', 'direct') AS status",
            "route_id",
            "route_number",
            "destination",
        )
        return create_append_writer(answers, f"{self.root}/answers")

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ANSWERS_SCHEMA).parquet(f"{self.root}/answers")


class StationDemand(UpsertingJob):
    """Counts requests per start station and ``asked_at`` hour, however late they arrive.

    Unknown station names are grouped under a null ``station``. Requests are aggregated by raw name
    before the station lookup, so a hub contributes one row per hour to that join. Running counts
    are kept in Spark's state store, and a batch rewrites only the affected day partitions.
    """

    layout = JOURNEY_REQUESTS

    def __init__(
        self,
        feed: Feed,
        root: str,
        late_after_minutes: int = 10,
        disorder: timedelta | None = None,
    ):
        super().__init__(
            feed.stops.sparkSession, root, demand=_day_partition_sql("window_start")
        )
        self._feed = feed
        self._late_after_minutes = late_after_minutes
        self._disorder = disorder

    @cached_property
    def _stations(self) -> DataFrame:
        return materialize(self._feed.stations.toDF("station"))

    def updates(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            f"received_at - asked_at > INTERVAL {self._late_after_minutes} MINUTES"
        )
        return (
            deduplicate_requests(
                stream_df, self._disorder, "start_stop", "asked_at", "received_at"
            )
            .groupBy(window("asked_at", "1 hour"), "start_stop")
            .agg(expr("count(*) AS n_requests"), expr(f"count_if({is_late}) AS n_late"))
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )

    def changes(
        self, batch_df: DataFrame, materializer: Materializer
    ) -> dict[str, TableUpsert]:
        enriched_df = batch_df.join(
            self._stations, expr("start_stop = station"), "left"
        )
        return {
            "demand": TableUpsert(
                enriched_df, batch_df.select("window_start", "start_stop")
            )
        }

    def result(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_requests", "n_late"))
        return (
            self.tables.read("demand").groupBy("window_start", "station").agg(*totals)
        )


class SearchSessions(UpsertingJob):
    """Groups each rider's requests into sessions that end after over 30 minutes of inactivity.

    The table includes open sessions. A late request can merge two sessions, so any session that a
    rider's new requests could affect is retracted and recomputed from the stored requests.
    Both tables are partitioned by day, and a batch reads only the partitions in its lookback range.
    """

    layout = JOURNEY_REQUESTS

    def __init__(
        self, spark: SparkSession, root: str, disorder: timedelta | None = None
    ):
        super().__init__(
            spark,
            root,
            requests=_day_partition_sql("asked_at"),
            sessions=_day_partition_sql("session_end"),
        )
        self._disorder = disorder

    def updates(self, stream_df: DataFrame) -> DataFrame:
        rider_requests = stream_df.filter("rider_id IS NOT NULL")
        return deduplicate_requests(
            rider_requests, self._disorder, "rider_id", "asked_at", *PAIR_KEY
        )

    def changes(
        self, batch_df: DataFrame, materializer: Materializer
    ) -> dict[str, TableUpsert]:
        key = ["rider_id", "session_end"]
        requests = batch_df
        retracted = batch_df.selectExpr("rider_id", "asked_at AS session_end").limit(0)
        if self.tables.n_versions():
            since = expr(f"min(asked_at) - INTERVAL {SESSION_GAP} AS since")
            session_cutoffs = aggregate_for_skew_join(batch_df, ["rider_id"], since)
            retracted = materializer(
                self._rows_since("sessions", "session_end", session_cutoffs)
            )
            start_times = session_cutoffs.union(
                retracted.select("rider_id", "session_start")
            )
            request_cutoffs = aggregate_for_skew_join(
                start_times, ["rider_id"], expr("min(since) AS since")
            )
            stored_requests = self._rows_since("requests", "asked_at", request_cutoffs)
            requests = batch_df.unionByName(materializer(stored_requests))
        sessions = materializer(sessionize_requests(requests))
        return {
            "requests": TableUpsert(
                batch_df, batch_df.select("request_id", "asked_at")
            ),
            "sessions": TableUpsert(
                sessions, sessions.select(key).union(retracted.select(key))
            ),
        }

    def result(self) -> DataFrame:
        return self.tables.read("sessions")

    def _rows_since(
        self, table: str, timestamp_col: str, cutoffs: DataFrame
    ) -> DataFrame:
        """Read each rider's stored rows with ``timestamp_col`` at or after their ``since``."""
        (first_day,) = cutoffs.selectExpr(_day_partition_sql("min(since)")).first()
        df = self.tables.read(table, range(first_day, _NULL_DAY_PARTITION))
        return (
            df.join(cutoffs, "rider_id")
            .filter(f"{timestamp_col} >= since")
            .drop("since")
        )


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests into one row per rider session.

    A kiosk can be a hot key, so a rider's requests are never sorted. They are pre-aggregated into
    time buckets as long as the session gap, so a bucket never spans two sessions. Only the buckets
    are sorted, and their number is bounded by the elapsed time.
    """
    bucket_key = ["rider_id", "slot"]
    bucketed_df = requests.withColumn("slot", window("asked_at", SESSION_GAP).start)
    window_spec = "PARTITION BY rider_id ORDER BY slot"
    is_same_session = (
        f"earliest - lag(latest) OVER ({window_spec}) <= INTERVAL {SESSION_GAP}"
    )
    session_starts = (
        bucketed_df.groupBy(*bucket_key)
        .agg(expr("min(asked_at) AS earliest"), expr("max(asked_at) AS latest"))
        .selectExpr("*", f"IF({is_same_session}, NULL, earliest) AS opens")
        .selectExpr(*bucket_key, f"max(opens) OVER ({window_spec}) AS session_start")
    )
    return (
        bucketed_df.join(session_starts, bucket_key)
        .groupBy("rider_id", "session_start")
        .agg(
            expr("max(asked_at) AS session_end"),
            expr("count(*) AS n_requests"),
            expr("count(DISTINCT struct(start_stop, end_stop)) AS n_pairs"),
            expr("max(struct(asked_at, request_id)).request_id AS last_request_id"),
        )
    )
