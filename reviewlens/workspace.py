"""Shared scratch space for jobs that must write intermediate tables or models.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system or object store), never under a machine-local temporary folder.  Every run takes a
fresh, uniquely named sub-folder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when the cluster names none."""
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
    )


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/reviewlens-{name}-{uuid.uuid4().hex[:12]}"
