"""Entity resolution for nearby platforms, trained on those that have a parent station."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from waystation.feed import Feed
from waystation.models.holdout import is_held_out
from waystation.operators.proximity import close_pairs
from waystation.operators.stations import platforms, positioned
from waystation.sources.scratch import materialize


def candidate_pairs(feed: Feed, max_distance_m: float = 400) -> DataFrame:
    """Return pairs of nearby named platforms, with ``features`` from names and positions only.

    ``same_place`` says whether their parent stations are equal, and is null unless both have one.
    """
    stops = positioned(platforms(feed).filter("stop_name IS NOT NULL")).selectExpr(
        "stop_id", "stop_name_normal AS name", "parent_station", "position"
    )
    feature_exprs = [
        "distance_m / 100",
        "least(edits, 8)",
        "edits / greatest(length(a.name), length(b.name), 1)",
        "double(startswith(a.name, rtrim('.', b.name)) OR startswith(b.name, rtrim('.', a.name)))",
    ]
    return (
        close_pairs(stops, max_distance_m)
        .selectExpr("*", "levenshtein(a.name, b.name) AS edits")
        .selectExpr(
            "a.stop_id AS stop_a",
            "b.stop_id AS stop_b",
            "a.parent_station = b.parent_station AS same_place",
            "edits = 0 AS same_station",
            f"array({', '.join(feature_exprs)}) AS features",
        )
    )


def score_stop_pairs(feed: Feed) -> DataFrame:
    """Return a match ``score`` from 0 to 1 for each unlabelled or held-out candidate pair.

    A score of 0.5 or more predicts a match. Unless the training data contains both classes, the
    score falls back to ``same_station``, an exact match on normalized names.
    """
    label = when(~is_held_out("stop_a"), expr("double(same_place)"))
    pairs = materialize(candidate_pairs(feed).withColumn("label", label))
    training_pairs = pairs.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector("features")
    )
    score_sql = "double(same_station)"
    if training_pairs.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=30).fit(training_pairs)
        terms = (
            f"({weight:.17e}) * features[{i}]"
            for i, weight in enumerate(model.coefficients)
        )
        score_sql = f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))"
    inference_pairs = pairs.filter("label IS NULL")
    return inference_pairs.selectExpr(
        "stop_a", "stop_b", "same_place", f"{score_sql} AS score"
    )
