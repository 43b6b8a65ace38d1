"""Group each station's outbound or inbound legs into pages for skew-aware joins.

Legs in a page share a few routes and headsigns, so they compress well in a shuffle. A hot station
is split into one page per station at the other end of its legs, called ``via``. This keeps a hub
from landing in a single task, and lets each journey read only the pages it may need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, struct

from waystation.operators.network import LINK_KEY
from waystation.operators.skew import find_hot_keys, repartition_for_fanout
from waystation.sources.scratch import materialize

# A station is a hot key if its legs plus the journeys starting there exceed this row count.
HOT_STATION_ROWS = 1024

_LEGS_PER_ROW = 128
_LEGS_PER_TASK = 250_000
_SINGLE_PAGE_ID = "-1L"


class LegPages:
    """Paged lookup of materialized legs by numeric ``start_stop`` and ``end_stop`` station IDs.

    An ``endpoint`` is one of those column names, and selects outbound or inbound legs respectively.
    """

    def __init__(self, legs: DataFrame, journeys: DataFrame):
        self._legs = legs
        self._n_tasks = legs.count() // _LEGS_PER_TASK
        station_counts = (
            legs.selectExpr(
                f"explode(array({', '.join(LINK_KEY)})) AS station", "true AS is_leg"
            )
            .union(journeys.selectExpr("start_stop", "false"))
            .groupBy("station")
            .agg(expr("count_if(is_leg) AS n_legs"), expr("count(*) AS n_rows"))
        )
        self._busy = materialize(
            find_hot_keys(station_counts, HOT_STATION_ROWS).drop("n_rows")
        )

    def sized(self, df: DataFrame, *endpoints: str) -> DataFrame:
        """Add ``n_<endpoint>`` for each endpoint: the leg count for hot stations, otherwise null."""
        for endpoint in endpoints:
            df = df.join(
                broadcast(self._busy.toDF(endpoint, f"n_{endpoint}")), endpoint, "left"
            )
        return df

    def legs_at(self, endpoint: str) -> DataFrame:
        """Return legs partitioned by ``endpoint`` and ``page``, so grouping on them avoids a shuffle."""
        legs = self.sized(self._seen_from(endpoint), endpoint).withColumn(
            "page", expr(page_id_sql(endpoint, "via"))
        )
        return repartition_for_fanout(
            legs.drop(f"n_{endpoint}"), endpoint, "page", at_least=self._n_tasks
        )

    def with_end_pages(self, pairs: DataFrame) -> DataFrame:
        """Expand each `sized` pair to one row per destination ``page`` that may contain a transfer.

        For a hot destination, the page IDs are the neighbours of the endpoint with fewer legs.
        """
        hot_inbound_legs = self.sized(self._seen_from("end_stop"), "end_stop").filter(
            "n_end_stop > 0"
        )
        outbound = pairs.filter("nvl(n_start_stop, 0) <= n_end_stop").join(
            self._seen_from("start_stop").select("start_stop", "via"), "start_stop"
        )
        inbound = pairs.filter("n_start_stop > n_end_stop").join(
            hot_inbound_legs.select("end_stop", "via"), "end_stop"
        )
        single_page_pairs = pairs.filter("n_end_stop IS NULL").selectExpr(
            "*", f"{_SINGLE_PAGE_ID} AS page"
        )
        hot_pairs = (
            outbound.unionByName(inbound).distinct().withColumnRenamed("via", "page")
        )
        return single_page_pairs.unionByName(hot_pairs)

    def _seen_from(self, endpoint: str) -> DataFrame:
        column_names = (
            [endpoint, "via"] if endpoint == "start_stop" else ["via", endpoint]
        )
        return self._legs.withColumnsRenamed(dict(zip(LINK_KEY, column_names)))


def page_id_sql(endpoint: str, via: str) -> str:
    """Return SQL for the page ID of ``endpoint``'s legs to or from ``via``. Requires `LegPages.sized`."""
    return f"IF(n_{endpoint} IS NULL, {_SINGLE_PAGE_ID}, {via})"


def join_leg_page(
    df: DataFrame, legs: DataFrame, endpoint: str, output_column: str
) -> DataFrame:
    """Join ``df`` to legs on ``endpoint`` and ``page``, batching the legs into bounded arrays."""
    leg_struct = struct(
        *(column for column in legs.columns if column not in (endpoint, "page"))
    )
    rank_sql = f"row_number() OVER (PARTITION BY {endpoint}, page ORDER BY via)"
    leg_batches = (
        legs.selectExpr("*", f"{rank_sql} DIV {_LEGS_PER_ROW} AS part")
        .groupBy(endpoint, "page", "part")
        .agg(collect_list(leg_struct).alias(output_column))
    )
    # Avoid a broadcast join: legs decompress to many times their stored size.
    return df.join(leg_batches.drop("part").hint("merge"), [endpoint, "page"])
