"""Input table schemas and validation of required columns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class FeedError(ValueError):
    """Raised when a required table or column is missing."""


@dataclass(frozen=True)
class TableSchema:
    """A table's columns and their SQL types. Missing optional columns are read as null."""

    name: str
    key: tuple[str, ...]
    needed: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return self.needed | self.optional

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def file_name(self) -> str:
        return f"{self.name}.txt"

    def require(self, columns: list[str]) -> None:
        """Raise `FeedError` if any required column is missing from ``columns``."""
        missing = sorted(set(self.needed) - set(columns))
        if missing:
            raise FeedError(
                f"{self.name} lacks the needed column(s) {', '.join(missing)}"
            )

    def conform(self, df: DataFrame, skip_cast: tuple[str, ...] = ()) -> DataFrame:
        """Select the schema's columns by name, casting all except those in ``skip_cast``."""
        actual_types = dict(df.dtypes)
        self.require(list(actual_types))
        return df.selectExpr(
            *(
                (
                    name
                    if actual_types.get(name) == dtype or name in skip_cast
                    else f"try_cast({name if name in actual_types else 'NULL'} AS {dtype}) AS {name}"
                )
                for name, dtype in self.columns.items()
            )
        )


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

ROUTES = TableSchema(
    "routes",
    key=("route_id",),
    needed={"route_id": "string", "route_short_name": "string", "route_type": "int"},
    optional={
        "route_desc": "string",
        "agency_id": "string",
        "route_long_name": "string",
    },
)
TRIPS = TableSchema(
    "trips",
    key=("trip_id",),
    needed={"trip_id": "string", "route_id": "string"},
    optional={
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "int",
        "trip_ord": "bigint",
    },
)
STOPS = TableSchema(
    "stops",
    key=("stop_id",),
    needed={"stop_id": "string", "stop_name": "string"},
    optional={
        "stop_lat": "double",
        "stop_lon": "double",
        "location_type": "int",
        "parent_station": "string",
    },
)
STOP_TIMES = TableSchema(
    "stop_times",
    key=("trip_id", "stop_sequence"),
    needed={
        "trip_id": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "departure_time": "string",
    },
    optional={"arrival_time": "string", "shape_dist_traveled": "double"},
)
CALENDAR = TableSchema(
    "calendar",
    key=("service_id",),
    needed={
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "int"),
        "start_date": "string",
        "end_date": "string",
    },
)
CALENDAR_DATES = TableSchema(
    "calendar_dates",
    key=("service_id", "date", "exception_type"),
    needed={"service_id": "string", "date": "string", "exception_type": "int"},
)

_REQUEST_METADATA_COLUMNS = {
    "rider_id": "bigint",
    "asked_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

JOURNEY_REQUESTS = TableSchema(
    "journey_requests",
    key=("request_id",),
    needed={"request_id": "bigint", "start_stop": "string", "end_stop": "string"},
    optional={"hour_filter": "int", "travel_date": "date", **_REQUEST_METADATA_COLUMNS},
)
LOOKUP_REQUESTS = TableSchema(
    "lookup_requests",
    key=("request_id",),
    needed={"request_id": "bigint"},
    optional={
        "kind": "string",
        "stop_name": "string",
        "route_number": "string",
        "direction_id": "int",
        "hour_filter": "int",
        "start_hour": "int",
        "end_hour": "int",
        **_REQUEST_METADATA_COLUMNS,
    },
)
FEED_FILES = TableSchema(
    "feed_files",
    key=("feed_id", "release_no", "file_name"),
    needed={
        "feed_id": "bigint",
        "release_no": "int",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)

SCHEDULE_SCHEMAS = (ROUTES, TRIPS, STOPS, STOP_TIMES)
CALENDAR_SCHEMAS = (CALENDAR, CALENDAR_DATES)
TABLE_SCHEMAS = {
    schema.name: schema
    for schema in (
        *SCHEDULE_SCHEMAS,
        *CALENDAR_SCHEMAS,
        JOURNEY_REQUESTS,
        LOOKUP_REQUESTS,
        FEED_FILES,
    )
}
