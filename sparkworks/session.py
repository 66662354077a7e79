"""Session helpers: table loading and shared scratch folders.

Iterative jobs cut their lineage with ``DataFrame.checkpoint`` and round trips
write real folders.  Both need storage every executor can reach, which a
cluster names in ``spark.checkpoint.dir``.  Only a local session (tests, a
laptop) without that setting gets a private temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch output.

    Uses the folder the session already names (``spark.checkpoint.dir`` or the
    context's checkpoint folder).  A local-mode session without one gets a new
    temporary folder, which is also registered as its checkpoint folder.  A
    cluster session without one is an error: a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="sparkworks-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
