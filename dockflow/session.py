"""Where jobs keep their intermediate and output tables.

Jobs that must write (parsed tables, quarantines, stream checkpoints, report text) place
their output under the shared folder the session names in ``spark.checkpoint.dir``. Only
when the session names none and runs in local mode is a fresh local folder created and
registered; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage: jobs keep their "
                "tables and checkpoints there, and a machine-local folder is not shared"
            )
        root = tempfile.mkdtemp(prefix="dockflow-")
    if current is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return a table reading it.

    Used for small shared intermediates that several outputs derive from: the lineage is cut,
    the source is scanned once however many branches read the result, and a lost executor
    does not force a recomputation from the input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
