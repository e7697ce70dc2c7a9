"""Run folders live under the session's shared checkpoint folder."""

import pytest

from sectorwatch import workspace


def test_new_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    a, b = workspace.new_folder(spark, "job"), workspace.new_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/sectorwatch/job-")


def test_cluster_session_without_shared_folder_is_refused():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://cluster:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(Session())
