"""Session helpers: building a session, object-store options and scratch folders.

Every job that writes a layer or cuts lineage does so under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
on a real cluster (HDFS, S3, ...); the library reads it from the session and
only falls back to a fresh local folder when Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "lares",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def object_store_options(
    endpoint: str,
    access_key: str,
    secret_key: str,
    path_style: bool = True,
    ssl: bool | None = None,
) -> dict[str, str]:
    """Hadoop options that point ``s3a://`` paths at an S3-compatible store.

    Pass the result as ``conf`` to :func:`build_session`. Keys come from the
    caller (for example from the environment of the job), never from code.
    """
    opts = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if ssl is not None:
        opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(ssl).lower()
    return opts


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and Spark runs in local mode, a fresh local folder is
    created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage the executors can reach"
        )
    root = tempfile.mkdtemp(prefix="lares-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/lares-work/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path segments with '/', keeping URI schemes intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
