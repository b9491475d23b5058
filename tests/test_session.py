import pytest

from shoplane import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, configured=None):
        self.master = master
        self._conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    def __init__(self, sc):
        self.sparkContext = sc
        self.conf = _Conf({})


def test_configured_folder_is_used():
    s = _Session(_Context("yarn", "hdfs:///shared/ckpt"))
    assert session.checkpoint_root(s) == "hdfs:///shared/ckpt"


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session(_Context("spark://master:7077")))


def test_local_without_setting_gets_a_private_folder():
    s = _Session(_Context("local[2]"))
    root = session.checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
    assert session.work_dir(s, "job") != session.work_dir(s, "job")
