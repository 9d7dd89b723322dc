"""Where jobs keep their working state.

Jobs that write (streams, snapshots, models) keep their files under the
session's checkpoint folder, the shared location a cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local folder unless
the session itself points there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root, unique to one run of one job."""
    return f"{work_root(spark)}/tiermart/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder that all executors share, and read
    from there: later steps don't compute it again, even after a lost executor."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
