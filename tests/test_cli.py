"""The command line lists jobs and runs one."""

import os

from reelrank import cli


def test_runs_a_job(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert cli.main(["preview_rows", folder, "--rows", "5"]) == 0
    assert "movie_id" in capsys.readouterr().out
