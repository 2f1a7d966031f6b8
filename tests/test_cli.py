"""The command-line runner lists every job and runs one with parameters."""

from __future__ import annotations

from deliveries import SMALL

from claimslake import __main__ as cli


def test_every_job_is_offered():
    names = cli.query_names()
    assert "yearly_reimbursement_by_treatment" in names and "batch_refresh" in names
    assert "silver" not in names and "store_for" not in names


def test_runs_a_query_with_parameters(spark, tmp_path, capsys):
    assert cli.main(["premium_for_agent", SMALL, "--param", "agent_id=AGENT_0009", "--rows", "5"]) == 0
    assert "AGENT_0009" in capsys.readouterr().out
    out = tmp_path / "result"
    assert cli.main(["top_plans_per_year", SMALL, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == jobs_count(spark)


def jobs_count(spark):
    from claimslake import jobs

    return jobs.top_plans_per_year(spark, SMALL).count()
