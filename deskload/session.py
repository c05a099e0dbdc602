"""Where jobs keep the intermediate and result data they write themselves.

Jobs never write to machine-local scratch space on a cluster.  They use the
shared folder the cluster names in ``spark.checkpoint.dir``, which is also
where ``DataFrame.checkpoint()`` cuts lineage.  Only a local-mode session
without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskload-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep their working data there"
        )
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/deskload/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession) -> str:
    """The folder that later sessions with the same settings find again.

    ``getCheckpointDir()`` names a new folder per session inside the configured
    one, so results and snapshots that are to be reused belong next to it.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
