"""Network topology jobs: stop patterns, links, corridors, connected components and centrality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waystation.operators import (
    maps,
    master_lists,
    network,
    patterns,
    reachability,
    route_pairs,
    sketches,
)
from waystation.plans.inputs import resolve_output_root
from waystation.sources import map_layers
from waystation.sources.table_folder import read_feed


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's stop patterns with their trip counts."""
    return patterns.route_patterns(read_feed(spark, data_dir))


def representative_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a route number's stop list omits stations that it serves."""
    return patterns.representative_trip_audit(read_feed(spark, data_dir))


def route_master_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ordered list of all stations for each route number and direction."""
    return master_lists.build_master_stop_lists(read_feed(spark, data_dir))


def station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed links between consecutive stations, with traffic and ride times."""
    return network.station_links(read_feed(spark, data_dir))


def direct_reach_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every directly connected station pair with its fastest ride."""
    return network.direct_reach_matrix(read_feed(spark, data_dir))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route pairs that share a corridor."""
    return route_pairs.route_overlap(read_feed(spark, data_dir))


def route_interchange_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's connecting routes and interchange stations."""
    return route_pairs.route_interchange_counts(read_feed(spark, data_dir))


def approx_similar_routes(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find route pairs that serve nearly the same stations."""
    return route_pairs.find_similar_routes(read_feed(spark, data_dir), threshold)


def approx_one_change_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations reachable from each station with at most one transfer."""
    return sketches.estimate_one_transfer_reach(read_feed(spark, data_dir))


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components, between which no journey exists."""
    return reachability.network_islands(read_feed(spark, data_dir))


def round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of stations, and stations with no return path."""
    return reachability.round_trip_groups(read_feed(spark, data_dir))


def critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that become disconnected when each station is removed."""
    return reachability.critical_stations(read_feed(spark, data_dir))


def hub_bottlenecks(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Report the disjoint paths from the hub to each station, and the links in a minimum cut."""
    return reachability.bottlenecks(read_feed(spark, data_dir), origin)


def travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities, with dense service within them and sparse service between."""
    return reachability.travel_zones(read_feed(spark, data_dir))


def route_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential interchange sites, where routes intersect without a shared station."""
    return maps.route_crossings(read_feed(spark, data_dir))


def export_route_maps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zooms: Sequence[int] = maps.ZOOMS,
) -> DataFrame:
    """Write route lines as one GeoJSON layer per zoom level, and return the points read back."""
    output_root = resolve_output_root(spark, output_dir)
    map_layers.publish_route_maps(read_feed(spark, data_dir), output_root, zooms)
    return map_layers.explode_map_points(map_layers.read_route_maps(spark, output_root))


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's centrality in network-wide traffic flow."""
    return reachability.station_rank(read_feed(spark, data_dir))


def approx_station_betweenness(
    spark: SparkSession, data_dir: str, max_error: float = 0.05
) -> DataFrame:
    """Estimate betweenness centrality to find the stations on the most shortest paths."""
    return reachability.station_betweenness(read_feed(spark, data_dir), max_error)
