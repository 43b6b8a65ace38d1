"""Summarize a route's daily schedule as headway bands, e.g. every 10 minutes from 06:00 to 09:00."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from waystation.feed import Feed
from waystation.functions.clock import format_time_secs
from waystation.operators.activity import trip_starts
from waystation.operators.calendar import summarize_by_date, running_dates_by
from waystation.operators.schedule import LINE_KEY, filter_numbered_trips
from waystation.operators.skew import repartition_for_fanout
from waystation.tasks.segmentation import gap_segment_boundaries_column

BAND_COST_SECS = 1800


def headway_bands(feed: Feed, band_cost_secs: int = BAND_COST_SECS) -> DataFrame:
    """Segment departures into bands of even headway per route number, direction and service date.

    The gaps between a day's distinct departures are split into consecutive bands. A band's
    ``deviation_secs`` sums its gaps' absolute deviations from their median. The segmentation
    exactly minimizes total deviation plus ``band_cost_secs`` per band, breaking ties by fewer bands
    and then earlier ends. Each band starts at the last departure of the previous band.

    Dates on which a route runs the same services are segmented once. Departures are deduplicated
    to the second, so row size is bounded by the length of the service day, not the trip count.
    """
    if band_cost_secs < 0:
        raise ValueError("band_cost_secs must not be negative")
    line_day_key = ["service_date", *LINE_KEY]
    bands_sql = """transform(slice(borders, 2, size(borders)),
                         (last, n) -> slice(times, borders[n] + 1, last - borders[n] + 1))"""
    gaps_sql = (
        "sort_array(transform(slice(band, 2, size(band)), (secs, n) -> secs - band[n]))"
    )

    def segment_departures(departures: DataFrame) -> DataFrame:
        daily_departures = departures.groupBy(*line_day_key).agg(
            expr("sort_array(collect_set(departure_secs)) AS times")
        )
        return (
            repartition_for_fanout(
                daily_departures.filter("size(times) > 1"), xxhash64(*line_day_key)
            )
            .withColumn(
                "borders", gap_segment_boundaries_column("times", band_cost_secs)
            )
            .selectExpr(*line_day_key, f"posexplode({bands_sql}) AS (n_before, band)")
            .selectExpr("*", f"{gaps_sql} AS gaps")
            .select(
                *line_day_key,
                expr("n_before + 1 AS band_no"),
                format_time_secs("band[0]").alias("start_time"),
                format_time_secs("element_at(band, -1)").alias("end_time"),
                expr("size(gaps) AS n_gaps"),
                expr(
                    "(element_at(band, -1) - band[0]) / (60 * size(gaps)) AS avg_headway_min"
                ),
                expr(
                    """aggregate(gaps, 0L, (sum, gap) -> sum + abs(gap - gaps[size(gaps) DIV 2]))
                       AS deviation_secs"""
                ),
            )
        )

    active_dates = running_dates_by(
        "route_number", filter_numbered_trips(feed), feed.running_dates
    )
    return summarize_by_date(trip_starts(feed), active_dates, segment_departures)
