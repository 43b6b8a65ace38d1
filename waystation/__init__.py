"""Waystation: Spark jobs over public-transport timetables in the GTFS format."""

from waystation import ask
from waystation.catalog import register_feed
from waystation.functions.names import normalize_name
from waystation.schemas import FeedError
from waystation.session import cluster_session, local_session
from waystation.sources.csv_feed import load_feed
from waystation.sources.published_feed import read_published_feed
from waystation.sources.table_folder import read_feed, read_table

__all__ = [
    "FeedError",
    "ask",
    "cluster_session",
    "load_feed",
    "local_session",
    "normalize_name",
    "read_feed",
    "read_published_feed",
    "read_table",
    "register_feed",
]
