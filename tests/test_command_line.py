"""Test running jobs by name from the command line."""

from tests.support import rows
from waystation import __main__ as command_line


def test_job_runs_and_saves_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "cluster_session", lambda: spark)
    output_path = str(tmp_path / "result")
    command_line.main(
        ["busiest_stops_by_departures", odd_dir, "--top-n", "1", "--save", output_path]
    )
    assert [row[:2] for row in rows(spark.read.parquet(output_path))] == [(1, "hub")]
