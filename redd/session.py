"""Session helpers: where reliable intermediate data goes, and lineage cuts.

A cluster names its shared folder for reliable intermediate data in
``spark.checkpoint.dir``; this library reads it from the session. Only a
local session without the setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; for a local session without one, a
    fresh scratch folder is set first. A cluster must have the setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="redd-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a shared folder there")


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Materialise ``df`` once and start later plans from the stored result.

    The rows are written as a Parquet table in a new folder under the
    session's checkpoint folder and read back: one job computes them, the
    copy survives executor loss, every consumer's plan starts from a scan
    with the true size (so AQE can choose broadcasts from it), and no lineage
    is repeated.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
