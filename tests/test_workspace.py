"""Job folders live below the session's checkpoint directory, one fresh folder per run."""

from transitlake.plans.workspace import checkpoint_root, local_path, new_workspace


def test_workspaces_sit_below_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-")


def test_local_paths():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("s3a://bucket/x") == "s3a://bucket/x"
