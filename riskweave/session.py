"""Session helpers: a sane local session and the shared working folder."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "riskweave",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Times are handled in UTC, AQE is on so that shuffle partition counts and
    skewed joins are re-planned at run time, and the web UI is off.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if spark.conf.get(CHECKPOINT_CONF, None):
        ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Pandas UDFs defined here refer to module functions, which workers import
    by name. The package is zipped in memory once per application, written to
    the shared folder and added with ``addPyFile``, which is how Spark
    distributes Python code to executors.
    """
    from riskweave.sources import fs

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{job_dir(spark, 'packages', unique=True)}/riskweave.zip"
    fs.write_bytes(spark, archive, buffer.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, checkpoints and default job outputs go below it, so
    that they survive the loss of any executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` when set, else adopt ``fallback``.

    Only meant for tests and local runs, where no cluster folder is named.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        value = fallback
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder for a job's outputs below the shared folder.

    With ``unique=True`` a fresh run folder is added, so that concurrent or
    repeated runs never write over each other.
    """
    path = "/".join([shared_dir(spark), "riskweave", *parts])
    if unique:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
