"""Where outputs go: the session's shared checkpoint folder, never a local one on a cluster.

The session objects here are small stand-ins made up for the test.
"""

from __future__ import annotations

import pytest

from papertrail.runtime import checkpoint_root, fresh_dir


class _Conf:
    def __init__(self, value):
        self.values = {} if value is None else {"spark.checkpoint.dir": value}

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_a_named_folder_is_used_as_it_is():
    session = _Session("yarn", "hdfs://shared/checkpoints/")
    assert checkpoint_root(session) == "hdfs://shared/checkpoints"
    assert fresh_dir(session, "report").startswith("hdfs://shared/checkpoints/report-")
    assert fresh_dir(session, "report") != fresh_dir(session, "report")


def test_a_cluster_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_a_local_session_without_a_folder_gets_a_new_one():
    session = _Session("local[4]")
    root = checkpoint_root(session)
    assert root and session.conf.get("spark.checkpoint.dir") == root
    assert checkpoint_root(session) == root
