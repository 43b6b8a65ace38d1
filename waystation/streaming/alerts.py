"""Streaming alerts for demand surges at a station and for inactivity at a busy station."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from waystation.feed import Feed
from waystation.schemas import JOURNEY_REQUESTS
from waystation.sources.scratch import materialize
from waystation.streaming.event_time import (
    END_OF_TIME,
    EPOCH,
    MAX_DELAY,
    EventTimeClock,
)
from waystation.streaming.job import (
    create_append_writer,
    read_parquet_stream,
    await_query_termination,
    start_query,
)
from waystation.tasks.demand_watch import (
    ALERTS_SCHEMA,
    STATE_SCHEMA,
    AlertRules,
    detect_station_alerts,
)

_DEMAND_SCHEMA = f"""station string, hour bigint, n_requests bigint,
              request struct<{JOURNEY_REQUESTS.ddl}>, outcome string"""
_ALERTS_SCHEMA = """station string, window_start timestamp_ntz, kind string, n_requests bigint,
             n_before bigint"""


class DemandAlerts:
    """Counts journey requests per start station and hour, and evaluates each hour once for alerts.

    The job runs two queries. The aggregation query deduplicates and counts on-time requests, and
    appends each hourly window once the watermark of the `clock` has passed it. It also quarantines
    early and late requests (see `set_aside`). The alerting query reads the hourly counts, so even a
    hub contributes only one row per hour. It keeps a few days of counts per station in state, and
    uses an event-time timeout to evaluate stations that no longer receive requests.

    The `AlertRules` apply to a station after a warm-up of ``rules.days``, which establishes its
    baseline. An hour is evaluated only after a later hour has counted a request at any station, so
    an outage of the whole stream raises no alert while it lasts.
    """

    def __init__(
        self,
        feed: Feed,
        root: str,
        rules: AlertRules = AlertRules(),
        max_delay: timedelta = MAX_DELAY,
        disorder: timedelta = timedelta(0),
    ):
        self._spark = feed.stops.sparkSession
        self._feed = feed
        self._root = root
        self._rules = rules
        self.clock = EventTimeClock(self._spark, f"{root}/ticks", max_delay, disorder)

    @cached_property
    def _stations(self) -> DataFrame:
        return materialize(self._feed.stations.toDF("station"))

    def start(
        self, source: str, files_per_batch: int | None = None, every: str = "1 minute"
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start streaming from ``source`` and return the aggregation and alerting queries."""
        return self._start_counting(
            source, files_per_batch, every
        ), self._start_judging(every)

    def catch_up(
        self, source: str, files_per_batch: int | None = None, final: bool = False
    ) -> DataFrame:
        """Process all available files and return the `result`. ``final`` marks the end of input."""
        await_query_termination(self._start_counting(source, files_per_batch))
        if final:
            self.clock.advance(END_OF_TIME)
            self._start_counting(source).awaitTermination()
        self._start_judging().awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return one row per alert, with the hour's request count and its baseline count."""
        return self._spark.read.schema(_ALERTS_SCHEMA).parquet(f"{self._root}/alerts")

    def set_aside(self) -> DataFrame:
        """Return the raw requests that were quarantined for arriving too early or too late."""
        demand = self._spark.read.schema(_DEMAND_SCHEMA).parquet(f"{self._root}/demand")
        return demand.where("outcome = 'set_aside'").select("request.*")

    def _start_counting(
        self, source: str, files_per_batch: int | None = None, every: str | None = None
    ) -> StreamingQuery:
        requests = self.clock.requests(JOURNEY_REQUESTS, source, files_per_batch)
        hourly_counts = (
            requests.where("is_timely")
            .select("request_id", "moment", expr("start_stop AS station"))
            .dropDuplicates(["request_id", "moment"])
            .groupBy(window("moment", "1 hour"), "station")
            .agg(expr("count(*) AS n_requests"))
            .selectExpr(
                "station", "unix_seconds(window.start) DIV 3600 AS hour", "n_requests"
            )
            .join(self._stations, "station")
            .withColumn("outcome", lit("counted"))
        )
        quarantined = (
            requests.where("NOT is_timely")
            .dropDuplicates(["request_id", "moment"])
            .where("request_id IS NOT NULL")
            .select(struct(*JOURNEY_REQUESTS.columns).alias("request"))
            .withColumn("outcome", lit("set_aside"))
        )
        output_df = hourly_counts.unionByName(quarantined, allowMissingColumns=True)
        writer = create_append_writer(output_df, f"{self._root}/demand").partitionBy(
            "outcome"
        )
        return start_query(
            self._spark, writer, f"{self._root}/_checkpoint/counting", every
        )

    def _start_judging(self, every: str | None = None) -> StreamingQuery:
        rules = self._rules
        # Hours are appended in order and read in whole batches, so the watermark needs no delay.
        alerts = (
            read_parquet_stream(self._spark, _DEMAND_SCHEMA, f"{self._root}/demand")
            .where("outcome = 'counted'")
            .selectExpr(
                "station",
                "hour",
                "n_requests",
                "timestamp_seconds(3600 * hour) AS moment",
            )
            .withWatermark("moment", "0 seconds")
            .groupBy("station")
            .applyInPandasWithState(
                lambda key, batches, state: detect_station_alerts(
                    rules, key[0], batches, state
                ),
                ALERTS_SCHEMA,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn("hour", expr(f"{EPOCH} + make_dt_interval(0, int(hour))"))
            .withColumnRenamed("hour", "window_start")
        )
        writer = create_append_writer(alerts, f"{self._root}/alerts")
        return start_query(
            self._spark, writer, f"{self._root}/_checkpoint/judging", every
        )
