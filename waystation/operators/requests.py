"""Helpers for deduplicating request tables and joining them to matching rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waystation.schemas import JOURNEY_REQUESTS, LOOKUP_REQUESTS


def deduplicate_requests(requests: DataFrame, *exprs: str) -> DataFrame:
    """Select ``request_id`` and the given SQL expressions, dropping duplicate rows.

    Missing optional columns are treated as null.
    """
    optional_types = JOURNEY_REQUESTS.optional | LOOKUP_REQUESTS.optional
    missing_columns = sorted(optional_types.keys() - set(requests.columns))
    null_exprs = (
        f"CAST(NULL AS {optional_types[name]}) AS {name}" for name in missing_columns
    )
    return (
        requests.selectExpr("*", *null_exprs)
        .selectExpr("request_id", *exprs)
        .distinct()
    )


def join_station_requests(
    df: DataFrame, asked: DataFrame, filters: Mapping[str, str]
) -> DataFrame:
    """Join rows to requests on ``stop_name_normal`` and each request's non-null filters.

    ``filters`` maps a column of ``asked`` to the column of ``df`` that must equal it, unless the
    request's value is null. Filtering after a join on station alone would produce a Cartesian
    product of requests and rows at each hub. Instead, each row is replicated once per combination
    of active filters at its station, so that the filters become part of the join key.
    """
    active_flags = ", ".join(f"'{name}', {name} IS NOT NULL" for name in filters)
    filter_values = ", ".join(
        f"'{name}', IF(in_use.{name}, {column}, NULL)"
        for name, column in filters.items()
    )
    keyed_requests = asked.selectExpr(
        "*",
        f"named_struct({active_flags}) AS in_use",
        f"struct({', '.join(filters)}) AS wanted",
    )
    filter_combinations = keyed_requests.select("stop_name_normal", "in_use").distinct()
    return (
        df.join(filter_combinations, "stop_name_normal")
        .withColumn("wanted", expr(f"named_struct({filter_values})"))
        .join(keyed_requests, ["stop_name_normal", "in_use", "wanted"])
        .drop("in_use", "wanted")
    )
