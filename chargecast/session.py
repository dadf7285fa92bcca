"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir``, which on a cluster must name shared
    storage that every executor and the driver can reach. A local session
    without the setting gets a fresh local folder; any other one is refused.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext._jsc.sc().isLocal():
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="chargecast-")
        spark.conf.set(CHECKPOINT_CONF, current)
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(current)
    return current


def store_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the work folder for a named stored table."""
    return os.path.join(work_dir(spark), "chargecast", *parts)


def input_key(data_dir: str) -> str:
    """Short stable name for an input folder, so stored tables of different inputs never collide."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique location under the work folder for one run's output."""
    return os.path.join(work_dir(spark), "chargecast", *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared work folder.

    Reliable (not local) checkpoints survive the loss of an executor.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest dimension that may be shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension only after counting that it is small.

    Above the bound the frame is returned unchanged and the planner keeps a
    shuffle join (adaptive execution may still broadcast it by measured size).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
