"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every eventide job relies on: UTC wall clock for timestamps and
# adaptive execution so shuffle sizes, joins and skew are re-planned at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings eventide expects.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``, the shared folder for
    checkpoints and job output, when the cluster does not name one already.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(DEFAULT_CONF)
    if checkpoint_dir:
        merged["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions is not None:
        merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables written by jobs and lineage cuts all go
    below it, so they survive the loss of any executor.  The setting belongs
    to the cluster; eventide never invents one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; eventide needs a shared folder "
                           "for checkpoints and job output")
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, job: str | None = None) -> str:
    """The folder of one job below the checkpoint root.

    A job that the caller names finds its checkpoint and tables again in a later
    process and goes on from there; without a name every run starts anew.
    """
    return f"{checkpoint_root(spark)}/eventide/{name}/{job or uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-Python helpers can open local paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``eventide`` importable in the executors' Python workers.

    Jobs that run Python on executors (pandas UDFs, ``foreachPartition``
    delivery) call this once per session; the package is zipped and handed to
    ``addPyFile``, which distributes it with the job like any dependency.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import tempfile
    import zipfile

    import eventide

    pkg_dir = os.path.dirname(os.path.abspath(eventide.__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="eventide-pyfiles-")
    zip_path = os.path.join(out_dir, "eventide.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
    _SHIPPED.add(id(sc))
