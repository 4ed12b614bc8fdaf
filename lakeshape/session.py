"""Session helpers: where jobs may write intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without the setting gets a fresh private folder; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            conf = jdir.get()
    if not conf:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "jobs keep checkpoints and intermediate tables there"
            )
        # a single-machine session: a private folder is as shared as it gets
        conf = tempfile.mkdtemp(prefix="lakeshape-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf)
    # make sure RDD checkpointing (DataFrame.checkpoint) writes there too
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared checkpoint folder.

    Used where later passes must see exactly the same rows (numbering passes,
    random draws), and where recomputation after an executor loss must not
    change the result.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
