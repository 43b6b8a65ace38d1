"""Store route lines as map layers: newline-delimited GeoJSON features partitioned by zoom level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waystation.feed import Feed
from waystation.operators.maps import ZOOMS, build_route_lines, simplify_lines
from waystation.sources.stored import get_published_folder, publishing

_FEATURE_SCHEMA = """type string, geometry struct<type: string, coordinates: array<array<double>>>,
              properties struct<route_number: string, direction_id: int, n_points: int,
                                point_nos: array<int>>,
              zoom int"""


def publish_route_maps(feed: Feed, root: str, zooms: Sequence[int] = ZOOMS) -> None:
    """Publish a simplified ``LineString`` for each route number, direction and zoom level.

    A rerun replaces all layers atomically, and an interrupted run leaves the previous ones intact.
    """
    features = simplify_lines(build_route_lines(feed), zooms).selectExpr(
        "'Feature' AS type",
        """struct('LineString' AS type,
                  transform(kept, point -> array(point.lon, point.lat)) AS coordinates) geometry""",
        "struct(route_number, direction_id, n_points, kept.point_no AS point_nos) AS properties",
        "zoom",
    )
    with publishing(feed.spark, root) as folder:
        features.write.partitionBy("zoom").json(folder)


def read_route_maps(spark: SparkSession, root: str) -> DataFrame:
    """Read the published features. Filtering on ``zoom`` prunes the other layers' partitions."""
    return spark.read.schema(_FEATURE_SCHEMA).json(
        get_published_folder(spark, root), mode="FAILFAST"
    )


def explode_map_points(features: DataFrame) -> DataFrame:
    """Explode features into one row per point, with its position in the unsimplified line."""
    return features.selectExpr(
        "zoom", "properties.*", "posexplode(geometry.coordinates) AS (place, point)"
    ).selectExpr(
        "zoom",
        "route_number",
        "direction_id",
        "point_nos[place] AS point_no",
        "point[0] AS lon",
        "point[1] AS lat",
        "n_points",
    )
