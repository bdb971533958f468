"""Where jobs write: the shared work folder of the session.

Jobs that persist tables, models or checkpoints write below one root folder.
The root is the session's ``spark.checkpoint.dir`` (the shared folder a
cluster names for lineage cuts), else the SparkContext checkpoint folder.
A local session without either uses the SQL warehouse folder; on a cluster, where
that may be a folder of one machine, the job stops and asks for a shared one.  When no checkpoint folder is set, one is set
below that root so that ``DataFrame.checkpoint`` and iterative learners can
cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SUBDIR = "quarry"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def local_root(master: str, warehouse: str) -> str:
    """The warehouse folder for a session on one machine; an error for any other."""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return warehouse


def work_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write in this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        root = local_root(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/") + "/" + _SUBDIR


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one below the work root if unset."""
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or (work_root(spark) + "/_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return _context_checkpoint_dir(spark) or target


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """Stable folder of a job's outputs; reruns overwrite what is there."""
    return "/".join([work_root(spark), job, *parts])


def fresh_dir(spark: SparkSession, job: str, label: str) -> str:
    """A folder no earlier run has used, for one-off artefacts such as saved models."""
    return job_dir(spark, job, f"{label}-{uuid.uuid4().hex}")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path object for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
