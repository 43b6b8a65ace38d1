"""Stream-stream join of journey requests to the lookups that riders make shortly afterwards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from waystation.schemas import JOURNEY_REQUESTS, LOOKUP_REQUESTS
from waystation.sources import storage
from waystation.streaming.event_time import END_OF_TIME, MAX_DELAY, EventTimeClock
from waystation.streaming.job import (
    create_append_writer,
    await_query_termination,
    start_query,
)

FOLLOWUP_WINDOW = timedelta(minutes=15)
KIOSK_SALT_BUCKETS = 16

_OUTPUT_SCHEMA = f"""journey_id bigint, lookup_id bigint, rider_id bigint, status string,
              lookup_kind string, gap_secs int, lookup struct<{LOOKUP_REQUESTS.ddl}>,
              outcome string"""


class JourneyFollowups:
    """Joins the journey request stream to the lookup stream and appends each row exactly once.

    An on-time journey is ``paired`` with each on-time lookup that its rider makes at most
    ``within`` later. Its status is ``alone`` once no matching lookup can still arrive, and
    ``untimely`` if it was received too early or too late (see `waystation.streaming.event_time`).
    Early and late lookups are quarantined (see `set_aside`). Redelivered requests are deduplicated.

    A request is evicted from state once the `clock` has passed its last possible match, so state
    holds about one ``max_delay`` of traffic. The slower stream determines the watermark.
    ``kiosks`` lists hot rider ids whose join keys are salted, which does not affect the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within: timedelta = FOLLOWUP_WINDOW,
        kiosks: Collection[int] = (),
        max_delay: timedelta = MAX_DELAY,
        disorder: timedelta = timedelta(0),
    ):
        self._spark = spark
        self._root = root
        self._pairing = within, sorted(kiosks)
        self.clock = EventTimeClock(spark, f"{root}/ticks", max_delay, disorder)

    def start(
        self,
        journeys_path: str,
        lookups_path: str,
        files_per_batch: int | None = None,
        every: str | None = "1 minute",
    ) -> StreamingQuery:
        """Start streaming from both sources. With ``every=None``, stop after the existing files."""
        self._keep_pairing()
        followups = join_followups(
            self.clock.requests(JOURNEY_REQUESTS, journeys_path, files_per_batch),
            self.clock.requests(LOOKUP_REQUESTS, lookups_path, files_per_batch),
            *self._pairing,
        )
        writer = create_append_writer(followups, f"{self._root}/followups").partitionBy(
            "outcome"
        )
        return start_query(self._spark, writer, f"{self._root}/_checkpoint", every)

    def catch_up(
        self,
        journeys_path: str,
        lookups_path: str,
        files_per_batch: int | None = None,
        final: bool = False,
    ) -> DataFrame:
        """Process all available files and return the `result`. ``final`` marks the end of input."""
        await_query_termination(
            self.start(journeys_path, lookups_path, files_per_batch, every=None)
        )
        if final:
            self.clock.advance(END_OF_TIME)
            self.start(journeys_path, lookups_path, every=None).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return one row per journey-lookup match, and one per journey known to be unmatched."""
        return self._stored("followup").drop("lookup", "outcome")

    def set_aside(self) -> DataFrame:
        """Return the raw lookups that were quarantined for arriving too early or too late."""
        return self._stored("set_aside").select("lookup.*")

    def _stored(self, outcome: str) -> DataFrame:
        df = self._spark.read.schema(_OUTPUT_SCHEMA).parquet(f"{self._root}/followups")
        return df.filter(col("outcome") == outcome)

    def _keep_pairing(self) -> None:
        """Record the join settings on first start and reject changes, as state is keyed by them."""
        marker_dir = f"{self._root}/_pairing"
        fingerprint = sha256(repr(self._pairing).encode()).hexdigest()
        if not (stored_fingerprints := storage.list_names(self._spark, marker_dir)):
            storage.create_file(self._spark, f"{marker_dir}/{fingerprint}")
        elif fingerprint not in stored_fingerprints:
            raise ValueError(
                f"{self._root} was started with another window or other kiosks"
            )


def join_followups(
    journeys: DataFrame, lookups: DataFrame, within: timedelta, kiosks: Collection[int]
) -> DataFrame:
    """Interval-join two streaming or batch DataFrames in the `EventTimeClock.requests` format.

    The join key is the rider, a time bucket of length ``within`` (``slot``) and a salt (``share``).
    Each journey has one key, so the outer join can detect unmatched journeys. Each lookup is
    replicated to its own bucket and the previous one, and for kiosks to every salt value. Requests
    that cannot match are not buffered in state and pass through under their own keys.
    """

    def add_join_keys(requests: DataFrame) -> DataFrame:
        return requests.dropDuplicates(["request_id", "moment"]).select(
            "*",
            expr("is_timely AND rider_id IS NOT NULL AS may_pair"),
            expr("IF(is_timely, nvl(rider_id, request_id), request_id) AS asker"),
            expr(
                f"unix_micros(moment) DIV {within // timedelta(microseconds=1)} AS slot"
            ),
            when(col("rider_id").isin(list(kiosks)), KIOSK_SALT_BUCKETS)
            .otherwise(1)
            .alias("n"),
        )

    projected_journeys = journeys.select(
        "request_id", "rider_id", "moment", "is_timely"
    )
    salted_journeys = add_join_keys(projected_journeys).withColumn(
        "share", expr("pmod(hash(request_id), n)")
    )
    replicated_lookups = (
        add_join_keys(lookups)
        .withColumn("copy", expr("explode(sequence(0, IF(may_pair, 2 * n - 1, 0)))"))
        .withColumns(
            {"slot": expr("slot - copy % 2"), "share": expr("shiftright(copy, 1)")}
        )
    )
    join_conditions = [
        *(
            col(f"journey.{key}") == col(f"lookup.{key}")
            for key in ("asker", "slot", "share")
        ),
        expr(
            "journey.may_pair AND lookup.may_pair AND lookup.moment >= journey.moment"
        ),
        col("lookup.moment") <= col("journey.moment") + within,
    ]
    status_sql = """CASE WHEN lookup.request_id IS NOT NULL THEN 'paired'
                     WHEN journey.is_timely THEN 'alone'
                     ELSE 'untimely'
                END"""
    lookup_columns = ", ".join(f"lookup.{name}" for name in LOOKUP_REQUESTS.columns)
    return (
        salted_journeys.alias("journey")
        .join(replicated_lookups.alias("lookup"), join_conditions, "full")
        .filter(
            "nvl(journey.request_id, IF(lookup.is_timely, NULL, lookup.request_id)) IS NOT NULL"
        )
        .selectExpr(
            "journey.request_id AS journey_id",
            "lookup.request_id AS lookup_id",
            "journey.rider_id",
            f"{status_sql} AS status",
            "lookup.kind AS lookup_kind",
            "int((unix_micros(lookup.moment) - unix_micros(journey.moment)) DIV 1000000) gap_secs",
            f"nvl2(journey.request_id, NULL, struct({lookup_columns})) AS lookup",
            "nvl2(journey.request_id, 'followup', 'set_aside') AS outcome",
        )
    )
