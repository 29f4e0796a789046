"""Where written tables and checkpoints go."""

import pytest

from fleetlake.session import checkpoint_root, join_path, new_work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/app"


class _Session:
    """A stand-in with only what checkpoint_root reads."""

    def __init__(self, master, conf=None, folder=None):
        self.conf, self.sparkContext = _Conf(conf), _Context(master, folder)


def test_setting_is_read_from_the_session():
    assert checkpoint_root(_Session("yarn", conf="hdfs:///shared/ck/")) == "hdfs:///shared/ck"
    assert checkpoint_root(_Session("yarn", folder="s3a://b/ck")) == "s3a://b/ck"


def test_local_session_without_setting_gets_a_scratch_folder():
    session = _Session("local[4]")
    first = checkpoint_root(session)
    assert first.endswith("/app") and checkpoint_root(session) == first


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://master:7077"))


def test_work_dirs_are_new_each_time_and_paths_join_cleanly():
    session = _Session("yarn", conf="hdfs:///ck")
    a, b = new_work_dir(session, "job"), new_work_dir(session, "job")
    assert a != b and a.startswith("hdfs:///ck/job-")
    assert join_path("s3a://b/x/", "/y/", "z") == "s3a://b/x/y/z"
