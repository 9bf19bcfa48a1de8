"""Where jobs keep their state.

Streaming checkpoints, landing folders and staged tables live under the
shared folder the cluster names in ``spark.checkpoint.dir`` (the same
setting ``DataFrame.checkpoint`` uses), so they survive the loss of any
executor or of the driver host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
STATE_FOLDER = "streamfold"


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, for state and staged tables.

    It is the one named by ``spark.checkpoint.dir`` or ``setCheckpointDir``; with
    neither set, a folder inside the session's warehouse, which is shared too.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_{STATE_FOLDER}"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so later steps survive lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
