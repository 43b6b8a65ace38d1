"""URL filtering with nested allow and block rules, using sort-merge range joins in native Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    last,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from waystation.llm.frames import left_join_lookup
from waystation.sources.scratch import Materializer, materialize, workspace

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Interval starts sort before lookup keys at the same position, so a prefix matches itself.
_SWEEP_ORDER = ["place", "is_key"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. ``rules`` has ``host``, ``path``
    and ``verdict``. A rule matches its host and all subdomains when its path is a prefix of the
    URL's. The longest rule takes precedence, then the longer host, then ``block`` over ``allow``.
    If no rule matches, the rule is null and the verdict is ``default``.

    A reversed host is a prefix of all its reversed subdomains, so each rule is an interval of
    sorted keys. One sweep matches hosts, and a second matches paths under those hosts. No task
    needs all rules or all pages of a host, so both can be arbitrarily large.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated, and
    duplicate rows get the same result. A rule without a path matches all paths, and one without a
    host or verdict is ignored. With no rules, every row gets the default. Empty input produces
    empty output.
    """
    url = coalesce("url", lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _to_ascii_lowercase(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    with workspace(pages.sparkSession) as materializer:
        urls = materializer(parsed_pages.select("host", "path").distinct())
        verdicts = materialize(
            _match_rules(urls, materializer(_deduplicate_rules(rules)), materializer)
        )
    joined = left_join_lookup(
        parsed_pages, verdicts, host=col("host"), path=col("path")
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _to_ascii_lowercase(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter("host != '' AND NOT contains(host, '/') AND verdict IS NOT NULL")
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_rules(
    urls: DataFrame, rules: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match."""
    reversed_host = concat(array_join(reverse(split("host", r"\.")), "."), lit("."))
    host_prefixes = rules.select(
        reversed_host.alias("prefix"), reversed_host.alias("entry")
    ).distinct()
    hosts = _add_prefix_stack(
        urls.select("host").distinct(), reversed_host, host_prefixes, materializer
    )
    candidates = urls.join(hosts.select("host", explode("stack").alias("site")), "host")

    rule_name = concat("host", "path")
    entry = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    path_prefixes = rules.select(concat_ws("/", reversed_host, "path"), entry).toDF(
        "prefix", "entry"
    )
    matches = _add_prefix_stack(
        candidates, concat_ws("/", "site", "path"), path_prefixes, materializer
    )
    return (
        matches.filter("size(stack) > 0")
        .groupBy("host", "path")
        .agg(F.max(element_at("stack", -1)).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _add_prefix_stack(
    df: DataFrame, key: Column, prefixes: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``stack``: the ``entry`` of each distinct ``prefix`` of a row's key, shortest first.

    A prefix is pushed at its own sort position and popped after all keys that start with it. These
    intervals nest, so a running count gives each its nesting level. The stack at any position
    holds the value of the most recent event at each level.
    """
    boundaries = prefixes.selectExpr(
        "stack(2, binary(prefix), 1, binary(prefix) || X'FF', -1) AS (place, step)",
        "false AS is_key",
        "entry",
    )
    boundary_levels = materializer(
        _prefix_scan(
            boundaries.withColumn("height", col("step")),
            ["height"],
            "sum",
            materializer,
        ).selectExpr(
            *_SWEEP_ORDER,
            "height + if(step < 0, 1, 0) AS level",
            "if(step > 0, entry, NULL) entry",
        )
    )
    max_depth = boundary_levels.agg(F.max("level")).first()[0] or 1
    slots = {
        f"slot_{level}": when(col("level") == level, struct("entry"))
        for level in range(1, max_depth + 1)
    }
    key_events = df.withColumns({"place": key.cast("binary"), "is_key": lit(True)})
    events = (
        boundary_levels.withColumns(slots)
        .drop("level", "entry")
        .unionByName(key_events, True)
    )
    stack = array_compact(array(*(f"{slot}.entry" for slot in slots)))
    forward_filled = _prefix_scan(events, list(slots), "last", materializer)
    return forward_filled.filter("is_key").select(*df.columns, stack.alias("stack"))


def _prefix_scan(
    events: DataFrame, col_names: list[str], how: str, materializer: Materializer
) -> DataFrame:
    """Replace columns with their running ``sum`` or ``last`` non-null value in sweep order.

    Each task scans one range partition, starting from the aggregate of the preceding partitions.
    The partitions are materialized so that a task retry cannot change their boundaries.
    """
    agg_fn = F.sum if how == "sum" else lambda name: last(name, ignorenulls=True)
    partitioned = materializer(
        events.repartitionByRange(*_SWEEP_ORDER).withColumn(
            "range", spark_partition_id()
        )
    )

    def aggregate_partition(name: str) -> Column:
        last_value = max_by(name, when(col(name).isNotNull(), col("place")))
        return (F.sum(name) if how == "sum" else last_value).alias(name)

    def scan_column(name: str) -> Column:
        window = Window.partitionBy("range").orderBy(*_SWEEP_ORDER)
        local_agg = agg_fn(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
        carry_in = col(f"before.{name}")
        return (
            local_agg + coalesce(carry_in, lit(0))
            if how == "sum"
            else coalesce(local_agg, carry_in)
        )

    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in = struct(
        *(agg_fn(name).over(preceding_window).alias(name) for name in col_names)
    ).alias("before")
    carry_by_range = (
        partitioned.groupBy("range")
        .agg(*map(aggregate_partition, col_names))
        .select("range", carry_in)
    )
    scanned = partitioned.join(carry_by_range, "range").withColumns(
        {name: scan_column(name) for name in col_names}
    )
    return scanned.drop("range", "before")


def _to_ascii_lowercase(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
