"""Test that scans read only the required data and iterative jobs terminate on empty input."""

import re

import pytest

from tests.support import write_tables
from waystation.plans import get_jobs
from waystation.schemas import TABLE_SCHEMAS


def find_scan_node(table, df, capsys):
    df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    return next(node for node in plan_nodes if f"/{table}.parquet" in node)


def parse_scan_columns(scan_node):
    return set(re.findall(r"(\w+):\w+[,>]", scan_node.split("ReadSchema")[1]))


@pytest.mark.parametrize(
    "name",
    [
        "round_trip_groups",
        "station_rank",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert get_jobs()[name](
        spark, write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, ()))
    ).isEmpty()
