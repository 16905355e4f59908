"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs that write (report folders, prepared tables, stream checkpoints) put
their files under one shared work folder.  On a cluster that folder is the
one the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor, so a machine-local temporary folder is never used there.
Only a local-mode session without that setting gets a fresh folder of its
own, which is also registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session runs in local mode, a new folder is made and set; when it is
    unset on a cluster, the job stops rather than write to a local disk.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="lendkit-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder for one run of a job."""
    base = work_dir(spark)
    return f"{base}/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one stored table (a parquet file or folder) inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API (any storage)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder), via Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist), via Hadoop's API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
