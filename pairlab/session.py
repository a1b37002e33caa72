"""Where jobs write intermediate and output tables.

Jobs that write (exports, ingests, upserts, streams) put their files under
the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
checkpoint folder set on the running SparkContext).  Only a session running
in local mode with neither gets a fresh folder of its own, registered as the
SparkContext's checkpoint folder (the setting itself cannot change at run
time).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (created for local sessions if unset)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pairlab-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under :func:`shared_dir`.

    With ``fresh`` each call gets a new folder, so runs never see each
    other's files; otherwise the same path is returned for the same name,
    which is what resumable jobs need.
    """
    base = f"{shared_dir(spark)}/pairlab/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that Spark itself would use."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path)]
