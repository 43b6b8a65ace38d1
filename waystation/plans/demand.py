"""Jobs that compare rider demand with the service the network provides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystation.operators import demand
from waystation.plans.inputs import read_journey_requests
from waystation.sources.table_folder import read_feed


def approx_popular_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most requested origin-destination pairs, whose results are worth caching."""
    return demand.find_popular_pairs(read_journey_requests(spark, data_dir))


def unserved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested station pairs with no direct connection, and whether one transfer suffices."""
    return demand.unserved_demand(
        read_feed(spark, data_dir), read_journey_requests(spark, data_dir)
    )


def route_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations, connections and requested journeys that depend solely on each route."""
    return demand.route_closure_impact(
        read_feed(spark, data_dir), read_journey_requests(spark, data_dir)
    )
