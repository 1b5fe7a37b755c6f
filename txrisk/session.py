"""Session helpers: a local session for tests and the shared work folder of a session."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "txrisk") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Only a local session that leaves the setting unset gets a fresh local folder; on a cluster
    the setting is required, since executors do not see one another's disks.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if context.getCheckpointDir() is None:
        if not path:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
            path = tempfile.mkdtemp(prefix="txrisk-")
        context.setCheckpointDir(path)
    return path or context.getCheckpointDir()


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job named ``name``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/txrisk/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (once per application).

    Jobs whose tasks run library Python code (Arrow batches in ``mapInPandas``) call this; Spark
    copies the zip from the driver's disk to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="txrisk-")), "txrisk.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("txrisk", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
