"""Scheduled ride times between consecutive stops, for drafting the timetable of a new route."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from waystation.feed import Feed, scattered_rows_by_trip
from waystation.models.holdout import is_held_out
from waystation.sources.scratch import materialize

# Fallback pace in seconds per metre when there is no training data: 18 km/h, typical of a city bus.
_DEFAULT_PACE = 0.2
_LENGTH_BAND_SQL = "int(floor(log2(metres) / 2)) AS band"


def measure_hops(feed: Feed) -> DataFrame:
    """Return ``secs``, ``metres`` and departure ``hour`` for each hop between consecutive stops."""
    return (
        scattered_rows_by_trip(
            feed.stop_times, "arrival_secs", "departure_secs", "shape_dist_traveled"
        )
        .join(feed.routed_trips, "trip_id")
        .selectExpr("*", "posexplode(halts) AS (place, here)")
        .selectExpr("*", "get(halts, place + 1) AS next")
        .selectExpr(
            "trip_id",
            "here.stop_sequence",
            "route_id",
            "route_type",
            "int(here.departure_secs DIV 3600) AS hour",
            "next.arrival_secs - here.departure_secs AS secs",
            "next.shape_dist_traveled - here.shape_dist_traveled AS metres",
        )
        .filter("secs >= 0 AND metres > 0 AND metres < double('inf')")
    )


@dataclass(frozen=True)
class RideTimeModel:
    """Predicts ride time as distance x pace (by mode and length band) x hourly congestion factor.

    Pace is fitted per length band because long hops run on faster roads. All terms are medians, so
    they are robust to mistyped times and each takes a single aggregation to fit. A mode or band
    not seen in training falls back to a median at a coarser rollup level.
    """

    paces: DataFrame
    congestion: DataFrame

    @classmethod
    def fit(cls, hops: DataFrame) -> RideTimeModel:
        paces = materialize(
            hops.selectExpr("*", _LENGTH_BAND_SQL)
            .rollup("band", "route_type")
            .agg(
                F.expr("grouping_id() AS breadth"),
                F.expr(f"{_median_sql('secs / metres')} AS pace"),
            )
        )
        congestion = (
            _with_pace(hops, paces)
            .groupBy("hour")
            .agg(
                F.expr(
                    f"{_median_sql('try_divide(secs, metres * pace)')} AS congestion"
                )
            )
        )
        return cls(paces, materialize(congestion))

    def predict(self, hops: DataFrame) -> DataFrame:
        """Add ``predicted_secs`` from ``route_type``, ``metres`` and ``hour``."""
        enriched_hops = _with_pace(hops, self.paces).join(
            self.congestion, "hour", "left"
        )
        prediction_sql = "metres * pace * nvl(congestion, 1)"
        return enriched_hops.selectExpr(
            *hops.columns, f"{prediction_sql} AS predicted_secs"
        )


def predict_held_out_ride_times(feed: Feed) -> DataFrame:
    """Fit on the training routes and return actual and predicted hop times for held-out routes."""
    hops = materialize(measure_hops(feed))
    model = RideTimeModel.fit(hops.filter(~is_held_out("route_id")))
    return model.predict(hops.filter(is_held_out("route_id"))).selectExpr(
        "trip_id", "stop_sequence", "secs AS actual_secs", "predicted_secs"
    )


def _median_sql(expr: str) -> str:
    return f"percentile_approx({expr}, 0.5, 1000)"


def _with_pace(hops: DataFrame, paces: DataFrame) -> DataFrame:
    mode_paces = paces.filter("breadth = 0").selectExpr(
        "band", "route_type", "pace AS mode_pace"
    )
    band_paces = paces.filter("breadth = 1").selectExpr("band", "pace AS band_pace")
    overall_pace = paces.filter("breadth = 3").select("pace").scalar()
    return (
        hops.selectExpr("*", _LENGTH_BAND_SQL)
        .join(mode_paces, ["band", "route_type"], "left")
        .join(band_paces, "band", "left")
        .withColumn(
            "pace", coalesce("mode_pace", "band_pace", overall_pace, lit(_DEFAULT_PACE))
        )
    )
