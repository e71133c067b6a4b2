"""Checkpoint and output folders come from the session."""

from reelrank import session


def test_checkpoint_folder_comes_from_the_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert configured
    assert configured.rstrip("/").split("/")[-1] in session.checkpoint_dir(spark)


def test_run_folders_are_fresh_and_beside_the_checkpoints(spark):
    a = session.new_run_dir(spark, "job")
    b = session.new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(session.work_dir(spark))
