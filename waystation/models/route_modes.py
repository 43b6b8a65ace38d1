"""Classify a route's mode from its schedule features to impute missing route types."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, when

from waystation.feed import Feed, scattered_rows_by_trip
from waystation.functions.geo import distance_m
from waystation.models.holdout import is_held_out
from waystation.operators.skew import rebalance_by
from waystation.operators.stations import positioned
from waystation.sources.scratch import materialize

# Sentinel for missing features. Trees can split on it, so missingness is itself a signal.
_MISSING_VALUE = -1


def build_route_features(feed: Feed) -> DataFrame:
    """Build speed, distance and frequency ``features`` for each route that has stop times.

    Distances come from ``shape_dist_traveled``, falling back to stop positions where it is missing.
    """
    stop_time_cols = [
        "stop_id",
        "arrival_secs",
        "departure_secs",
        "shape_dist_traveled AS m",
    ]
    links = (
        rebalance_by(
            scattered_rows_by_trip(feed.stop_times, *stop_time_cols).join(
                feed.trips, "trip_id"
            ),
            "route_id",
        )
        .selectExpr("*", "posexplode(halts) AS (place, here)")
        .selectExpr("*", "get(halts, place + 1) AS next")
        .selectExpr("*", "next.arrival_secs - here.departure_secs AS secs")
        .groupBy("route_id", "here.stop_id", F.expr("next.stop_id AS next_stop_id"))
        .agg(
            F.expr("count(*) AS n_halts"),
            F.expr("count_if(place = 0) AS n_trips"),
            F.expr("avg(secs) FILTER (WHERE secs > 0) AS secs"),
            F.expr("max(next.m - here.m) AS shape_m"),
            F.expr("count_if(here.departure_secs > here.arrival_secs) AS n_dwells"),
        )
    )
    stop_positions = positioned(feed.stops).select("stop_id", "position")
    feature_exprs = [
        *(
            f"percentile(round(metres / secs, 1), {q}, n_halts)"
            for q in (0.25, 0.5, 0.9)
        ),
        *(
            f"percentile(round(log1p(metres), 1), {q}, n_halts)"
            for q in (0.25, 0.5, 1.0)
        ),
        "sum(n_trips)",
        "sum(n_halts) / sum(n_trips)",
        "sum(n_dwells) / sum(n_halts)",
    ]
    features_sql = ", ".join(
        f"nanvl(nvl({expr}, {_MISSING_VALUE}), {_MISSING_VALUE})"
        for expr in feature_exprs
    )
    return (
        links.join(stop_positions, "stop_id", "left")
        .join(
            stop_positions.toDF("next_stop_id", "next_position"), "next_stop_id", "left"
        )
        .withColumn(
            "metres", coalesce("shape_m", distance_m("position", "next_position"))
        )
        .groupBy("route_id")
        .agg(F.expr(f"array({features_sql}) AS features"))
    )


def predict_route_modes(feed: Feed, seed: int = 7) -> DataFrame:
    """Return a random forest's ``predicted_type`` for each ``unlabelled`` or ``held_out`` route."""
    split = when(isnull("route_type"), "unlabelled").when(
        is_held_out("route_id"), "held_out"
    )
    routes = materialize(
        build_route_features(feed)
        .join(feed.routes.select("route_id", "route_type"), "route_id")
        .withColumn("split", split)
    )
    routes = routes.withColumn("features", array_to_vector("features"))
    training_routes = routes.filter("split IS NULL")
    inference_routes = routes.filter("split IS NOT NULL")
    if not training_routes.isEmpty():
        label_indexer = StringIndexer(inputCol="route_type", outputCol="label").fit(
            training_routes
        )
        classifier = RandomForestClassifier(numTrees=40, maxDepth=7, seed=seed)
        predictions = classifier.fit(
            label_indexer.transform(training_routes)
        ).transform(inference_routes)
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="code", labels=label_indexer.labels
        )
        inference_routes = label_decoder.transform(predictions)
    else:
        inference_routes = inference_routes.withColumn("code", lit(None))
    return inference_routes.selectExpr(
        "route_id", "split", "route_type", "int(code) AS predicted_type"
    )
