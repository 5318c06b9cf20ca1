"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables, checkpoints or stream progress keep them below one
work folder.  On a cluster that folder is the shared ``spark.checkpoint.dir``
the cluster names; only a local session without that setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "dealrank") -> SparkSession:
    """A local session with the settings the library is tuned for (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a new scratch folder is made, registered as the
    checkpoint dir and returned; a cluster session without the setting is an
    error, because a machine-local folder is not visible to executors.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; name a shared folder for checkpoints and job outputs"
        )
    folder = tempfile.mkdtemp(prefix="dealrank-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by the vectorised UDFs).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which distributes it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="dealrank-py-"), "dealrank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of a job, so that tables of earlier runs stay readable."""
    return output_path(spark, name, uuid.uuid4().hex)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder, e.g. ``output_path(spark, "leads", "forest")``."""
    return os.path.join(work_dir(spark), *parts)
