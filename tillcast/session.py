"""Session helpers: sensible local defaults and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tillcast", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on, the UI off and UTC time."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, model versions and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session may leave
    that unset; it then works in its warehouse folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        path = os.path.join(_strip_file(spark.conf.get("spark.sql.warehouse.dir")), "_tillcast_work")
        sc.setCheckpointDir(path)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return _strip_file(path) if sc.master.startswith("local[") or sc.master == "local" else path.rstrip("/")


def folder_name(data_dir: str) -> str:
    """A name for what belongs to one data folder, different for folders that share their last part."""
    path = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    path = path.rstrip("/")
    return f"{os.path.basename(path) or 'data'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """``path`` with the name of its file system, and that file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(place), files


def _strip_file(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application, as ``spark-submit --py-files`` would."""
    context = spark.sparkContext
    if not any(f.endswith("/tillcast.zip") for f in context.listFiles):
        home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="tillcast-"), "tillcast")
        context.addPyFile(shutil.make_archive(archive, "zip", home, "tillcast"))
