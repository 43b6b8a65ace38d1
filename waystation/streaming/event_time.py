"""Event-time handling for request streams: lateness, watermarks and deduplication.

Requests must be delivered in ``received_at`` order. A request is *on time* (``is_timely``) if its
``received_at`` is between ``asked_at`` and ``asked_at + max_delay``. Its event time (``moment``) is
then ``asked_at``, and otherwise ``received_at``. Event time therefore never lags delivery by more
than ``max_delay``, and client clock skew cannot push the watermark ahead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from waystation.schemas import TableSchema
from waystation.streaming.job import read_parquet_stream

MAX_DELAY = timedelta(hours=24)
END_OF_TIME = datetime(9000, 1, 1)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_instant_sql(ntz_expr: str) -> str:
    """Return SQL converting a TIMESTAMP_NTZ to a TIMESTAMP for watermarks, in any session zone."""
    return f"timestamp_seconds(CAST({ntz_expr} - {EPOCH} AS DECIMAL(18, 6)))"


def deduplicate_requests(
    requests: DataFrame, disorder: timedelta | None, *columns: str
) -> DataFrame:
    """Deduplicate a request stream and select ``request_id`` and ``columns``.

    Without ``disorder``, any delivery order is supported, but ids are never evicted from state.
    With it, an id is evicted once a request received more than ``disorder`` later has been seen.
    Rows behind the watermark are dropped, so a duplicate is still never counted twice.
    """
    if disorder is None:
        return requests.select("request_id", *columns).dropDuplicates(["request_id"])
    return (
        requests.select(
            "request_id", *columns, expr(to_instant_sql("received_at")).alias("moment")
        )
        .withWatermark("moment", _patience(disorder))
        .dropDuplicates(["request_id", "moment"])
        .drop("moment")
    )


class EventTimeClock:
    """Tracks a job's event time, which is advanced by requests and by heartbeats in ``ticks_dir``.

    ``disorder`` is the maximum out-of-orderness of deliveries with respect to ``received_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        ticks_dir: str,
        max_delay: timedelta = MAX_DELAY,
        disorder: timedelta = timedelta(0),
    ):
        self._spark = spark
        self._folder = ticks_dir
        self._max_delay = max_delay
        self._patience = _patience(max_delay + disorder)

    def requests(
        self, schema: TableSchema, source: str, files_per_batch: int | None
    ) -> DataFrame:
        """Stream requests with ``moment`` and ``is_timely``, plus heartbeat rows with a null id."""
        heartbeats = read_parquet_stream(
            self._spark, "received_at timestamp_ntz", f"{self._folder}/part-*"
        )
        stream_df = read_parquet_stream(
            self._spark, schema.ddl, source, files_per_batch
        )
        is_timely = expr("received_at - asked_at").between(
            timedelta(0), self._max_delay
        )
        asked_ts, received_ts = (
            expr(to_instant_sql(name)) for name in ("asked_at", "received_at")
        )
        return (
            stream_df.unionByName(heartbeats, allowMissingColumns=True)
            .withColumn("moment", when(is_timely, asked_ts).otherwise(received_ts))
            .withWatermark("moment", self._patience)
            # Filters on event time are not pushed below the watermark, so it still sees every row.
            .withColumn("is_timely", col("moment").eqNullSafe(asked_ts))
        )

    def advance(self, delivered_until: datetime) -> None:
        """Write a heartbeat declaring all requests received before ``delivered_until`` ingested.

        This advances the watermark, so the job can finalize results while the source is idle.
        """
        heartbeat = lit(str(delivered_until)).cast("timestamp_ntz").alias("received_at")
        self._spark.range(0, 1, 1, 1).select(heartbeat).write.mode("append").parquet(
            self._folder
        )


def _patience(delay: timedelta) -> str:
    # Add one second because Spark also drops rows that fall exactly on the watermark.
    return f"{int(delay.total_seconds()) + 1} seconds"
