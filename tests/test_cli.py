"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import pytest

from tessera import cli


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "result")
    assert cli.main(["customer_spend_summary", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["--list"]) == 0
    assert "top_rated_movies" in capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(cli.jobs()))
def test_every_job_runs_on_the_smallest_tables(spark, sf0001, name):
    df = cli.jobs()[name](spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns and len(df.columns) == len(set(df.columns))
