"""Track changes between consecutive releases of a feed. Incomplete releases are ignored."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, least

from waystation.functions.clock import parse_time_secs, format_time_secs
from waystation.sources import releases
from waystation.sources.parted import TableUpsert, PartitionedTables
from waystation.sources.releases import (
    RELEASE_KEY,
    get_accepted_records,
    find_complete_releases,
    filter_usable_files,
)
from waystation.sources.scratch import materialize

_RELEASE_WINDOW = "PARTITION BY feed_id ORDER BY release_no"


def diff_releases(files: DataFrame) -> DataFrame:
    """Return one row per release and trip that differs from the feed's previous release.

    ``change`` is the first match among ``added``, ``removed``, ``rerouted`` (stops changed),
    ``retimed`` (departures changed) and ``relabelled`` (route, service, headsign or direction
    changed).
    """
    release_order = materialize(
        _with_adjacent_releases(find_complete_releases(filter_usable_files(files)))
    )
    trip_key = [*RELEASE_KEY, "trip_id"]
    stop_times_sql = (
        "sort_array(collect_list(struct(stop_sequence, stop_id, departure_secs)))"
    )
    schedules = (
        _read_stop_time_records(files, release_order)
        .groupBy(*trip_key)
        .agg(expr(f"{stop_times_sql} AS halts"))
        .selectExpr(
            *trip_key,
            "struct(halts.stop_sequence, halts.stop_id) AS path",
            "halts.departure_secs AS times",
        )
    )
    trip_window = "PARTITION BY feed_id, trip_id ORDER BY release_no"
    versions = (
        get_accepted_records(files, release_order, releases.TRIPS)
        .selectExpr(
            *trip_key,
            "struct(route_id, service_id, trip_headsign, direction_id) AS labels",
        )
        .join(schedules, trip_key, "left")
        .selectExpr(
            "*",
            f"lag(struct(release_no, path, times, labels)) OVER ({trip_window}) AS old",
            f"lead(release_no) OVER ({trip_window}) AS next_seen",
        )
    )
    change_type_sql = """CASE WHEN NOT old.release_no <=> previous_release THEN 'added'
                     WHEN NOT old.path <=> path THEN 'rerouted'
                     WHEN NOT old.times <=> times THEN 'retimed'
                     WHEN NOT old.labels <=> labels THEN 'relabelled'
                END"""
    return (
        versions.join(release_order, RELEASE_KEY)
        .selectExpr(
            "feed_id",
            "trip_id",
            f"""stack(2, release_no, previous_release, {change_type_sql},
                         next_release, release_no, IF(next_seen <=> next_release, NULL, 'removed'))
                AS (release_no, previous_release, change)""",
        )
        .filter("previous_release IS NOT NULL AND change IS NOT NULL")
        .select(*trip_key, "previous_release", "change")
    )


def merge_stop_times(files: DataFrame, root: str) -> DataFrame:
    """Merge new releases into the stop times stored under ``root`` and return the current ones.

    ``since_release`` is the release that last inserted or changed a row.
    """
    key = ["trip_id", "stop_sequence"]
    history = HistoryTable(
        files.sparkSession,
        root,
        key,
        ["stop_id", "departure_secs"],
        _read_stop_time_records,
    )
    history.apply(files)
    return (
        history.runs()
        .filter("is_current")
        .select(
            "feed_id",
            *key,
            "stop_id",
            format_time_secs("departure_secs").alias("departure_time"),
            expr("to_release AS release_no"),
            expr("from_release AS since_release"),
        )
    )


def stop_name_history(files: DataFrame, root: str) -> DataFrame:
    """Merge new releases into the history of stop names stored under ``root`` and return it."""

    def read_stop_records(files: DataFrame, wanted: DataFrame) -> DataFrame:
        return get_accepted_records(files, wanted, releases.STOPS)

    history = HistoryTable(
        files.sparkSession, root, ["stop_id"], ["stop_name"], read_stop_records
    )
    history.apply(files)
    return history.runs()


class HistoryTable:
    """An SCD Type 2 table of *runs*: consecutive releases in which a key's values are unchanged.

    Feeds are bucketed into ``n_partitions`` partitions, and only those with a new release are
    rewritten. Releases that were already applied are skipped.

    Full history is retained, so late-arriving releases are merged in release order and the result
    never depends on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        values: Sequence[str],
        read_records: Callable[[DataFrame, DataFrame], DataFrame],
        n_partitions: int = 16,
    ):
        partition_sql = f"pmod(feed_id, {n_partitions})"
        self._tables = PartitionedTables(
            spark, root, {"releases": partition_sql, "runs": partition_sql}
        )
        self._key = ["feed_id", *key]
        self._values = list(values)
        self._read_records = read_records

    def runs(self) -> DataFrame:
        """Return each run's key, ``from_release``, ``to_release``, values and ``is_current``."""
        return self._tables.read("runs")

    def apply(self, files: DataFrame) -> None:
        """Atomically upsert every complete release that is not in the table yet."""
        new_releases = find_complete_releases(filter_usable_files(files)).select(
            *RELEASE_KEY
        )
        if has_history := self._tables.n_versions() > 0:
            new_releases = new_releases.join(
                self._tables.read("releases"), RELEASE_KEY, "left_anti"
            )
        known_releases = new_releases = materialize(new_releases)
        intervals = self._read_records(files, new_releases).selectExpr(
            *self._key,
            "release_no AS from_release",
            "release_no AS to_release",
            *self._values,
        )
        if has_history:
            if not (partitions := self._tables.parts_of("runs", new_releases)):
                return
            known_releases = new_releases.union(
                self._tables.read("releases", partitions).join(
                    new_releases, "feed_id", "semi"
                )
            )
            stored_runs = self._tables.read("runs", partitions).drop("is_current")
            intervals = intervals.unionByName(
                _split_runs_at_new_releases(stored_runs, known_releases, new_releases)
            )
        runs_upsert = TableUpsert(
            self._join_up(intervals, known_releases), new_releases.select("feed_id")
        )
        self._tables.upsert(
            {"releases": TableUpsert(new_releases, new_releases), "runs": runs_upsert}
        )

    def _join_up(self, intervals: DataFrame, known_releases: DataFrame) -> DataFrame:
        """Merge adjacent release intervals that have the same key and values."""
        release_order = _with_adjacent_releases(known_releases).withColumnRenamed(
            "release_no", "from_release"
        )
        key_window = f"PARTITION BY {', '.join(self._key)} ORDER BY from_release"
        values_sql = f"struct({', '.join(self._values)})"
        continues_run_sql = f"""lag(to_release) OVER ({key_window}) = previous_release
                        AND lag({values_sql}) OVER ({key_window}) = {values_sql}"""
        return (
            intervals.join(release_order, ["feed_id", "from_release"])
            .selectExpr("*", f"({continues_run_sql}) IS TRUE AS continues")
            .selectExpr(
                "*",
                f"max(IF(continues, NULL, from_release)) OVER ({key_window}) AS run_start",
                f"lead(continues, 1, false) OVER ({key_window}) AS is_continued",
            )
            .filter("NOT is_continued")
            .selectExpr(
                *self._key,
                "run_start AS from_release",
                "to_release",
                *self._values,
                "to_release = newest_release AS is_current",
            )
        )


def _split_runs_at_new_releases(
    runs: DataFrame, known_releases: DataFrame, new_releases: DataFrame
) -> DataFrame:
    """Return stored runs for the feeds in ``known_releases``, split at any new release they span."""
    existing_ranges = materialize(
        known_releases.join(
            new_releases.selectExpr("*", "true AS is_new"), RELEASE_KEY, "left"
        )
        .selectExpr("*", f"count(is_new) OVER ({_RELEASE_WINDOW}) AS stretch")
        .filter("is_new IS NULL")
        .groupBy("feed_id", "stretch")
        .agg(expr("min(release_no) AS first_old"), expr("max(release_no) AS last_old"))
    )
    return (
        runs.join(existing_ranges, "feed_id")
        .withColumns(
            {
                "from_release": greatest("from_release", "first_old"),
                "to_release": least("to_release", "last_old"),
            }
        )
        .filter("from_release <= to_release")
        .select(*runs.columns)
    )


def _with_adjacent_releases(complete_releases: DataFrame) -> DataFrame:
    return complete_releases.selectExpr(
        *RELEASE_KEY,
        f"lag(release_no) OVER ({_RELEASE_WINDOW}) AS previous_release",
        f"lead(release_no) OVER ({_RELEASE_WINDOW}) AS next_release",
        "max(release_no) OVER (PARTITION BY feed_id) AS newest_release",
    )


def _read_stop_time_records(files: DataFrame, wanted: DataFrame) -> DataFrame:
    records = get_accepted_records(files, wanted, releases.STOP_TIMES)
    return records.withColumn("departure_secs", parse_time_secs("departure_time"))
