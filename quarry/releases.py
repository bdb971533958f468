"""Outputs of jobs as releases: a rerun never touches what an earlier run returned.

Every run writes a new folder below ``<work>/<job>/<output>``.  An empty file
named after it in ``_ready`` is created last, so readers see a release only when
it is complete, and the change from one to the next is one atomic step.  The two latest
releases stay readable; older ones go, if this process published them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import hadoop_fs, job_dir

#: Releases of an output that stay readable.
KEPT = 2
_READY = "_ready"

#: Releases that this process has published and not removed, oldest first, by output folder.
_published: dict[str, list[str]] = {}


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Releases in a folder, oldest first."""
    fs, path = hadoop_fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(name for name in names if name[:1].isdigit())


def new_release(spark: SparkSession, *output: str) -> str:
    """A folder for the next release of an output, named by job and parts; :func:`publish` it when it is written."""
    folder = job_dir(spark, *output)
    number = max((int(name.split("-")[0]) for name in _names(spark, folder)), default=0) + 1
    return f"{folder}/{number:08d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str) -> None:
    """Make a written release the latest, and remove those of this process that are too old."""
    folder, name = path.rsplit("/", 1)
    fs, ready = hadoop_fs(spark, f"{folder}/{_READY}/{name}")
    if not fs.createNewFile(ready):
        raise FileExistsError(f"{path} is already published")
    own = _published.setdefault(folder, [])
    own.append(name)
    while len(own) > KEPT:
        old = own.pop(0)
        for part in (f"{folder}/{_READY}/{old}", f"{folder}/{old}"):
            fs.delete(hadoop_fs(spark, part)[1], True)


def latest_release(spark: SparkSession, *output: str) -> str:
    """Folder of the latest complete release of an output."""
    folder = job_dir(spark, *output)
    names = _names(spark, f"{folder}/{_READY}")
    if not names:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return f"{folder}/{names[-1]}"


def write_release(df: DataFrame, *output: str) -> DataFrame:
    """Write a table as the next release of an output and return it as written."""
    spark = df.sparkSession
    path = new_release(spark, *output)
    df.write.parquet(path)
    publish(spark, path)
    return spark.read.schema(df.schema).parquet(path)
