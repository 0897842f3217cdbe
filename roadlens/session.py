"""Where jobs keep intermediate and state data.

Jobs that cut lineage or keep state write under the shared folder that the cluster names
in ``spark.checkpoint.dir``. When the session does not name one, the jobs use a folder
under the session's warehouse directory (``spark.sql.warehouse.dir``, shared storage on a
cluster), which is the same one in every session. Set
``spark.checkpoint.dir`` (for example ``spark-submit --conf spark.checkpoint.dir=...``)
to choose the folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_NAME = "_roadlens_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{_FALLBACK_NAME}"
    return path.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), "roadlens", *parts])


def source_tag(source_dir: str) -> str:
    """A short, stable folder name for one source location."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (the shared one)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared folder and read back as a plain table.

    A checkpointed table keeps Spark's estimate of its size, for a join the product of both sides. Where each step
    joins the results of the one before, its digits double with every step, until planning takes longer than the
    work. A stored table has its real size.
    """
    path = shared_path(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
