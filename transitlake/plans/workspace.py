"""Folders where jobs keep their tables, staged files and stream checkpoints.

Jobs write below the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster names a folder on shared storage that every executor can
reach.  Only a local session without that setting gets a fresh folder of its
own, as tests do.  Each run takes a new sub-folder, so runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, created for local sessions that have none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="transitlake-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path for Python file access; other URIs unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
