"""Where jobs keep the tables they write.

Tables go to a shared folder that every executor can reach: the one the
cluster names in ``spark.checkpoint.dir``.  Each job run takes a fresh
sub-folder so repeated or concurrent runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (conf or context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_workspace(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``root`` or the shared folder."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/layerkit/{job}/{uuid.uuid4().hex}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers ``n`` of the ``root/v=<n>`` folders whose write committed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage: executors lost later cost a re-read, not a recomputation.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
