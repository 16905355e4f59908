"""Where jobs write: the shared checkpoint folder, never a local temp folder on a cluster."""

from __future__ import annotations

import pytest

from lendkit.session import new_output_dir, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    """A stand-in for a SparkSession with only what work_dir reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))


def test_cluster_setting_is_used_as_is():
    assert work_dir(_Session("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})) == "hdfs://nn/shared/ckpt"
    assert work_dir(_Session("k8s://x", checkpoint="s3a://bucket/ckpt/abc")) == "s3a://bucket/ckpt/abc"


def test_each_run_gets_a_fresh_output_folder(spark):
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(work_dir(spark))
