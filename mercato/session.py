"""Session helpers: building a session, shipping the package to Python workers and
finding the shared folders that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_OUTPUT_CONF = "mercato.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "mercato") -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution, Arrow,
    UTC and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package() -> None:
    """Pickle this package's functions by value, so Python workers need not have it
    installed; grouped pandas functions then run on any executor."""
    from pyspark import cloudpickle
    import mercato

    cloudpickle.register_pickle_by_value(mercato)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. A cluster names a shared one; only when it is
    unset (a local run or a test) is a fresh folder made and set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    local = tempfile.mkdtemp(prefix="mercato-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job's outputs, under ``output_root``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def input_key(data_dir: str) -> str:
    """A short name for an input folder, the same in every session."""
    path = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def output_root(spark: SparkSession) -> str:
    """The root under which jobs keep outputs that later jobs read: ``mercato.output.dir``,
    else a folder in the shared checkpoint folder, which later sessions find again."""
    root = spark.conf.get(_OUTPUT_CONF, None)
    if not root:
        root = f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/outputs"
        spark.conf.set(_OUTPUT_CONF, root)
    return root.rstrip("/")
