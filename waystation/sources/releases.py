"""Parse and validate operators' raw feed releases, delivered as a table with one CSV file per row.

Rows have ``feed_id``, ``release_no``, ``file_name``, ``received_at`` and ``content``; duplicates
count once. Each file is parsed with its own header.

* A release is **complete** if it has all four files with all their required columns.
* A record is **accepted** unless it is malformed, a key field is empty, an integer is invalid,
  or an earlier accepted record in the same file has the same key.

Validation errors are returned as data, never raised, so one operator's bad file cannot block the
others.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from waystation import schemas
from waystation.functions.clock import parse_time_secs, format_time_secs
from waystation.functions.csv_text import (
    count_records,
    unquote_field_sql,
    extract_header_line,
    split_lines,
    split_raw_fields,
)
from waystation.functions.names import normalize_name
from waystation.schemas import TableSchema

RELEASE_KEY = ["feed_id", "release_no"]
FILE_KEY = [*RELEASE_KEY, "file_name"]


def _with_optional(schema: TableSchema, *columns: str) -> TableSchema:
    return replace(schema, optional={name: schema.optional[name] for name in columns})


ROUTES = _with_optional(schemas.ROUTES, "route_desc")
TRIPS = _with_optional(schemas.TRIPS, "service_id", "trip_headsign", "direction_id")
STOPS = _with_optional(schemas.STOPS)
STOP_TIMES = _with_optional(schemas.STOP_TIMES)
LAYOUTS = (ROUTES, TRIPS, STOPS, STOP_TIMES)


def audit_files(files: DataFrame) -> DataFrame:
    """Report the ``status`` of the four required files in each release, before loading any data.

    The status is ``missing``, ``empty``, ``missing_columns`` or ``ok``.
    """
    file_stats = (
        _with_header(files)
        .select(
            *FILE_KEY,
            expr("content = '' AS is_empty"),
            "absent",
            count_records("content").alias("n_records"),
        )
        .distinct()
    )
    file_names_sql = ", ".join(f"'{schema.file_name}'" for schema in LAYOUTS)
    releases = files.select(*RELEASE_KEY).distinct()
    expected_files = releases.selectExpr(
        "*", f"explode(array({file_names_sql})) AS file_name"
    )
    status_expr = """CASE WHEN is_empty IS NULL THEN 'missing'
                     WHEN is_empty THEN 'empty'
                     WHEN size(absent) > 0 THEN 'missing_columns'
                     ELSE 'ok'
                END"""
    return (
        expected_files.join(file_stats, FILE_KEY, "left")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *FILE_KEY,
            "status",
            "IF(status = 'missing_columns', array_join(absent, ','), NULL) AS missing_columns",
            "nvl(n_records, 0) AS n_records",
            "bool_and(status = 'ok') OVER (PARTITION BY feed_id, release_no) AS release_complete",
        )
    )


def filter_usable_files(files: DataFrame) -> DataFrame:
    """Filter to the required files whose header contains all required columns."""
    return _with_header(files).filter("size(absent) = 0").select(*files.columns)


def find_complete_releases(usable_files: DataFrame) -> DataFrame:
    """Return the releases that have all four files in the output of `filter_usable_files`.

    ``ready_at`` is the time the last of those files was received.
    """
    return (
        usable_files.groupBy(*RELEASE_KEY)
        .agg(
            expr("collect_set(file_name) AS names"),
            expr("max(received_at) AS ready_at"),
        )
        .filter(f"size(names) = {len(LAYOUTS)}")
        .drop("names")
    )


def get_accepted_records(
    files: DataFrame, releases: DataFrame, schema: TableSchema
) -> DataFrame:
    """Return one table's typed, accepted records from the given complete releases."""
    records = parse_records(files.join(releases, RELEASE_KEY, "left_semi"), schema)
    return records.filter("reason IS NULL").select(*RELEASE_KEY, *schema.columns)


def build_typed_tables(files: DataFrame, releases: DataFrame) -> dict[str, DataFrame]:
    """Return accepted records by table name, with normalized stop names and times in seconds."""
    tables = {
        schema.name: get_accepted_records(files, releases, schema) for schema in LAYOUTS
    }
    stop_times = tables["stop_times"].withColumn(
        "departure_secs", parse_time_secs("departure_time")
    )
    return tables | {
        "stops": tables["stops"].withColumn(
            "stop_name_normal", normalize_name("stop_name")
        ),
        "stop_times": stop_times.withColumn(
            "departure_time", format_time_secs("departure_secs")
        ),
    }


def get_rejected_records(files: DataFrame) -> DataFrame:
    """Return rejected records from usable files, with their line number, ``reason`` and raw text."""
    rejected_dfs = (
        parse_records(files, schema)
        .filter("reason IS NOT NULL")
        .select(*FILE_KEY, "line_no", "reason", "line")
        for schema in LAYOUTS
    )
    return reduce(DataFrame.union, rejected_dfs)


def parse_records(files: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse one table's usable files into typed records with a rejection ``reason``.

    The reason is ``malformed``, ``empty_key``, ``bad_integer``, ``repeated_key`` or null.
    """
    files = filter_usable_files(
        files.filter(col("file_name") == schema.file_name)
    ).dropDuplicates(FILE_KEY)
    columns = schema.columns
    positions_sql = ", ".join(
        f"'{name}', int(array_position(header, '{name}'))" for name in columns
    )
    values_sql = ", ".join(
        f"'{name}', {unquote_field_sql(f'get(fields, place.{name} - 1)')}"
        for name in columns
    )
    has_empty_key = " OR ".join(f"text.{name} IS NULL" for name in schema.key)
    has_bad_integer = " OR ".join(
        rf"text.{name} NOT RLIKE r'\A[0-9]{{1,9}}\z'"
        for name, dtype in columns.items()
        if dtype == "int"
    )
    key_window = f"PARTITION BY {', '.join([*FILE_KEY, *schema.key])}"
    return (
        _with_header(files)
        .selectExpr(
            *FILE_KEY,
            "content",
            "size(header) AS width",
            f"named_struct({positions_sql}) AS place",
        )
        .select(
            *FILE_KEY,
            "width",
            "place",
            posexplode(split_lines("content")).alias("offset", "line"),
        )
        .filter("offset > 0 AND line != ''")
        .withColumn("fields", split_raw_fields("line"))
        .withColumn("text", expr(f"named_struct({values_sql})"))
        .selectExpr(
            *FILE_KEY,
            "offset + 1 AS line_no",
            "line",
            *(
                f"try_cast(text.{name} AS {dtype}) AS {name}"
                for name, dtype in columns.items()
            ),
            f"""CASE WHEN fields IS NULL OR size(fields) != width THEN 'malformed'
                     WHEN {has_empty_key} THEN 'empty_key'
                     WHEN {has_bad_integer or 'false'} THEN 'bad_integer'
                END AS fault""",
        )
        .selectExpr(
            "*",
            f"min(IF(fault IS NULL, line_no, NULL)) OVER ({key_window}) AS first_line",
        )
        .selectExpr(
            "* EXCEPT (fault, first_line)",
            "nvl(fault, IF(line_no > first_line, 'repeated_key', NULL)) AS reason",
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Filter to required files and add their ``header`` and missing required columns (``absent``)."""
    required_column_cases = " ".join(
        f"WHEN '{schema.file_name}' THEN array({', '.join(map(repr, sorted(schema.needed)))})"
        for schema in LAYOUTS
    )
    column_names = expr(
        f"transform(nvl(header, array()), raw -> {unquote_field_sql('raw')})"
    )
    return (
        files.filter(col("file_name").isin([schema.file_name for schema in LAYOUTS]))
        .withColumn("header", extract_header_line("content"))
        .withColumn("header", split_raw_fields("header"))
        .withColumn("header", column_names)
        .withColumn(
            "absent",
            expr(f"array_except(CASE file_name {required_column_cases} END, header)"),
        )
    )
