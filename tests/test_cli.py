"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from podium.__main__ import jobs, main
from podium.plans import medal_jobs


def test_list_and_run(spark, smallest, workdir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "best_athlete_per_sport:" in listed and "user_report:" in listed
    assert set(jobs()) >= {"medal_report", "log_to_user_report", "validate_submission_lines"}
    target = os.path.join(workdir, "best")
    assert main(["run", "best_athlete_per_sport", smallest, "--write", target]) == 0
    expected = medal_jobs.best_athlete_per_sport(spark, smallest).collect()
    assert sorted(spark.read.parquet(target).collect()) == sorted(expected)
