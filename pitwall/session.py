"""Session settings and the shared work folder.

Jobs that store tables between steps (incremental layers, merges, streams)
write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
which every executor can reach. Each run takes its own new subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "pitwall", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the session clock in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_folder(spark)}/pitwall/{job}/{uuid.uuid4().hex}"
