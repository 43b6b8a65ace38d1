"""Daily journey request forecasts for each start stop name."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, expr, lit

from waystation.operators.requests import deduplicate_requests
from waystation.sources.scratch import materialize

_WEEKDAY_INDEXES = range(7)


def forecast_week(
    requests: DataFrame, first_day: date, training_weeks: int = 3
) -> DataFrame:
    """Return the ``forecast`` and actual ``n_requests`` for the seven days from ``first_day``.

    Forecasts cover the start stops requested in the preceding ``training_weeks`` and use no later
    data. Weekly volume is estimated per stop. The day-of-week distribution is estimated
    network-wide, because most stops have too few requests for a reliable estimate.
    """
    training_start = first_day - timedelta(weeks=training_weeks)
    counts = materialize(
        deduplicate_requests(requests, "start_stop", "date(asked_at) AS day")
        .filter("start_stop IS NOT NULL")
        .filter(col("day").between(training_start, first_day + timedelta(days=6)))
        .withColumn("offset", datediff("day", lit(first_day)))
        .groupBy("start_stop")
        .agg(
            expr("count_if(offset < 0) AS n_before"),
            _build_weekday_array(
                "count_if(offset < 0 AND pmod(offset, 7) = {day})"
            ).alias("before"),
            _build_weekday_array("count_if(offset = {day})").alias("actual"),
        )
        .filter("n_before > 0")
    )
    weekday_shares = counts.select(
        _build_weekday_array("sum(before[{day}]) / sum(n_before)")
    ).scalar()
    return (
        counts.withColumn("shares", weekday_shares)
        .selectExpr("*", "posexplode(actual) AS (offset, n_requests)")
        .select(
            "start_stop",
            date_add(lit(first_day), "offset").alias("day"),
            "n_requests",
            expr(f"n_before / {training_weeks} * shares[offset] AS forecast"),
        )
    )


def _build_weekday_array(template: str) -> Column:
    return expr(
        f"array({', '.join(template.format(day=day) for day in _WEEKDAY_INDEXES)})"
    )
