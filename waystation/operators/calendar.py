"""Expand service calendars into the dates on which services run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from waystation.functions.clock import parse_calendar_date
from waystation.functions.sets import set_fingerprint
from waystation.schemas import WEEKDAYS
from waystation.sources.scratch import materialize


def running_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Expand weekly calendars and exceptions to one row per ``service_id`` and ``service_date``.

    Removals take precedence over additions, and rows with unparseable dates are ignored.
    """
    weekly_dates = (
        calendar.withColumns(
            {
                "start_date": parse_calendar_date("start_date"),
                "end_date": parse_calendar_date("end_date"),
            }
        )
        .filter("start_date <= end_date")
        .selectExpr("*", "explode(sequence(start_date, end_date)) AS service_date")
        .filter(f"array({', '.join(WEEKDAYS)})[weekday(service_date)] = 1")
        .selectExpr("service_id", "service_date", "false AS removed")
    )
    exceptions = calendar_dates.filter("exception_type IN (1, 2)").select(
        "service_id",
        parse_calendar_date("date").alias("service_date"),
        expr("exception_type = 2 AS removed"),
    )
    return (
        weekly_dates.unionByName(exceptions)
        .groupBy("service_id", "service_date")
        .agg(expr("bool_or(removed) AS removed"))
        .filter("service_date IS NOT NULL AND NOT removed")
        .drop("removed")
    )


def service_dates(active_dates: DataFrame, trips: DataFrame) -> DataFrame:
    """Return every running date of every service, with the service's trip count."""
    trip_counts = trips.groupBy("service_id").agg(expr("count(*) AS n_trips"))
    return active_dates.join(trip_counts, "service_id", "left").fillna({"n_trips": 0})


def summarize_by_date(
    df: DataFrame, active_dates: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` to ``df``, with each row repeated per ``service_date`` of its service.

    Most dates share their exact set of services with another date, so only the earliest date for
    each set is computed and its results are copied to the rest. Extra columns in ``active_dates``,
    such as a route, act as grouping keys for this deduplication: a single route has far fewer
    distinct service sets than the whole network.
    ``summarize`` must group by these columns and by ``service_date``.
    """
    group_cols = [
        column
        for column in active_dates.columns
        if column not in ("service_id", "service_date")
    ]
    group_day_key = [*group_cols, "service_date"]
    representative_dates = materialize(
        active_dates.groupBy(*group_day_key)
        .agg(set_fingerprint("service_id").alias("services"))
        .groupBy(*group_cols, "services")
        .agg(expr("collect_list(service_date) AS alike"))
        .selectExpr(*group_cols, "array_min(alike) AS service_date", "alike")
    )
    summary = summarize(
        df.join(
            active_dates.join(representative_dates, group_day_key, "left_semi"),
            [*group_cols, "service_id"],
        )
    )
    expanded_summary = summary.join(representative_dates, group_day_key).withColumn(
        "service_date", explode("alike")
    )
    return expanded_summary.select(*summary.columns)


def running_dates_by(
    column: str, trips: DataFrame, active_dates: DataFrame
) -> DataFrame:
    """Return the running dates for each distinct ``column`` and ``service_id`` pair in ``trips``."""
    return (
        trips.select(column, "service_id").distinct().join(active_dates, "service_id")
    )
