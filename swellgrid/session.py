"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def prepare_session(spark: SparkSession) -> None:
    """Session settings every job relies on.

    * The session zone is UTC.  Raw timestamps are UTC instants; local wall
      times are always derived explicitly from each spot's IANA zone.
    * Joins may reuse a partitioning on a subset of their keys.  The hourly
      model hash-partitions every feed on ``spot_id`` once; joins on
      ``(spot_id, observation_time)`` and the per-spot windows then run on
      that partitioning without another shuffle.
    * Constraint propagation is off.  Payload plans carry one parsed struct
      with dozens of array fields, and inferring constraints over every
      derived column grows the optimizer's work far beyond the plan's; it
      only adds inferred filters, so results do not change.
    * Tasks read 16 MB of a file, unless the session names another size.
      Readings on a grid of stations and hours take up to thirty times as much
      memory as in a file, and groupings sort all that a task has read.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    if spark.conf.get(SPLIT_SIZE, None) is None:
        spark.conf.set(SPLIT_SIZE, "16m")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Jobs that write tables or cut lineage put their output below this folder,
    which must be reachable from every executor.  It is read from the session
    (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared path) on the session"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{label}/{uuid.uuid4().hex}"
