"""GTFS feed folders: ``routes.txt``, ``trips.txt``, ``stops.txt`` and ``stop_times.txt``.

Each name is either one CSV file or a folder of pieces, which are ordered by their names and each
read by its own header. Files are split among tasks at line ends. If a value holds a line break,
which GTFS forbids, the file's lines are stored and those of such records are joined again.
"""

from __future__ import annotations

from functools import partial, reduce
from os import PathLike, fspath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, struct

from waystation.feed import Feed
from waystation.schemas import (
    CALENDAR_SCHEMAS,
    TABLE_SCHEMAS,
    SCHEDULE_SCHEMAS,
    TRIPS,
    FeedError,
    TableSchema,
)
from waystation.sources import storage
from waystation.sources.csv_records import read_records
from waystation.sources.published_feed import read_published_feed
from waystation.sources.stored import count_published_versions

FeedSource = Feed | str | PathLike

# Shared by readers and writers: header row, quotes escaped by doubling, no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SCAN_POSITION_EXPRS = (
    "_metadata.file_name",
    "_metadata.file_block_start",
    "monotonically_increasing_id()",
)


def load_feed(spark: SparkSession, folder: str | PathLike) -> Feed:
    """Load a feed folder, including its calendar files if present.

    Columns are matched by header name. IDs and route numbers stay strings, and only empty fields
    become null. Raises `FeedError` if one of the four files or a required column is missing.
    """
    folder = fspath(folder)
    file_names = storage.list_names(spark, folder)
    missing = [
        schema.file_name
        for schema in SCHEDULE_SCHEMAS
        if schema.file_name not in file_names
    ]
    if missing:
        raise FeedError(f"the feed folder {folder} lacks {', '.join(missing)}")
    schemas = [
        schema
        for schema in SCHEDULE_SCHEMAS + CALENDAR_SCHEMAS
        if schema.file_name in file_names
    ]
    file_groups = _inspect_lines(spark, folder, schemas)
    tables = {
        schema.name: _read_file(
            spark, schema, [row for row in file_groups if row.name == schema.name]
        )
        for schema in schemas
    }
    return Feed(tables)


def as_feed(source: FeedSource) -> Feed:
    """Return a `Feed` as is, or load the CSV or published feed at a path in the active session."""
    if isinstance(source, Feed):
        return source
    spark = SparkSession.active()
    path = fspath(source)
    return (
        read_published_feed(spark, path)
        if count_published_versions(spark, path)
        else load_feed(spark, path)
    )


def csv_header(table_name: str) -> list[str]:
    """Return the columns written to a table's CSV feed file."""
    return [
        column for column in TABLE_SCHEMAS[table_name].columns if column != "trip_ord"
    ]


def _read_file(
    spark: SparkSession, schema: TableSchema, file_groups: list[Row]
) -> DataFrame:
    """Read and union a table's part files, given in groups that share a header."""
    if not file_groups:
        schema.require([])
    dfs = []
    for group in file_groups:
        paths = [unquote(path) for path in group.paths]
        if group.spans_lines:
            records = read_records(spark, paths, CSV_OPTIONS)
            fields = col("fields")
            position_exprs = "file_name", "0L", "record"
        else:
            records = spark.read.options(**CSV_OPTIONS).csv(paths)
            fields = struct("*")
            position_exprs = _SCAN_POSITION_EXPRS
        if schema is TRIPS:
            fields = fields.withField("trip_ord", _file_order_key(*position_exprs))
        dfs.append(records.select(fields.alias("fields")).select("fields.*"))
        schema.require(dfs[-1].columns)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _inspect_lines(
    spark: SparkSession, folder: str, schemas: list[TableSchema]
) -> list[Row]:
    """Group file ``paths`` by table ``name``, header and whether a quoted value ``spans_lines``."""
    line_dfs = [
        spark.read.text(f"{folder}/{schema.file_name}").selectExpr(
            f"'{schema.name}' AS name",
            "_metadata.file_path AS path",
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS line_no",
            "value",
        )
        for schema in schemas
    ]
    has_unbalanced_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    return (
        reduce(DataFrame.union, line_dfs)
        .filter("value != ''")
        .groupBy("name", "path")
        .agg(
            expr("min_by(xxhash64(value), line_no) AS header"),
            expr(f"bool_or({has_unbalanced_quotes}) AS spans_lines"),
        )
        .groupBy("name", "header", "spans_lines")
        .agg(expr("sort_array(collect_list(path)) AS paths"))
        .collect()
    )


def _file_order_key(file_name_expr: str, block_expr: str, record_expr: str) -> Column:
    """Build a sort key that preserves file order without numbering all records in one task."""
    return expr(f"""named_struct(
        'piece_no', try_cast(regexp_extract({file_name_expr}, '[0-9]+', 0) AS BIGINT),
        'piece', {file_name_expr},
        'block', {block_expr},
        'record', {record_expr})""")
