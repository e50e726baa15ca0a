"""Where jobs put their working data, with stand-in sessions for the cases a live session cannot show."""

from __future__ import annotations

import pytest

from cohortflow import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, registered=None):
        self.master, self.registered, self.applicationId = master, registered, f"app-{master}-{registered}"

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, path):
        self.registered = path


class _Session:
    def __init__(self, setting, master="local[2]", registered=None):
        self.conf, self.sparkContext = _Conf(setting), _Context(master, registered)


def test_uses_the_configured_folder():
    s = _Session("/shared/ckpt")
    assert session.shared_dir(s) == "/shared/ckpt/cohortflow"
    assert s.sparkContext.registered == "/shared/ckpt"


def test_local_fallback_is_stable_within_an_application():
    s = _Session(None)
    first = session.shared_dir(s)
    assert first == session.shared_dir(s) and first.endswith("/cohortflow")
    assert s.sparkContext.registered == first[: -len("/cohortflow")]


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="shared storage"):
        session.shared_dir(_Session(None, master="yarn"))


def test_fresh_dirs_differ(spark):
    assert session.fresh_dir(spark, "x") != session.fresh_dir(spark, "x")
