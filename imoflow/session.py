"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; a machine-local folder would be lost
    with its executor. Only a local-mode session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="imoflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def importable_in_workers(spark: SparkSession) -> None:
    """Let local-mode Python workers import this package.

    On a cluster the package is shipped with the job (``--py-files``); in local mode the workers
    share this machine, so the package root is added to their PYTHONPATH.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the shared work folder."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    What follows starts from files that every executor sees, so a lost executor costs no earlier step.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def builder(master: str = "local[*]", app: str = "imoflow") -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Page parsing hands whole HTML documents to Python in Arrow batches; keep a batch small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    )
