"""Where jobs put their outputs and checkpoints.

Jobs that write files (reports, graph outputs, exports, streams) place them in a
fresh sub-folder of the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Only a local-mode session that names none
gets a new folder under the system temp folder, set as its checkpoint folder;
on a cluster an unset folder is an error, since a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; a local-mode session without one gets a
    fresh local folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="papertrail-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A path that no earlier run used: ``<checkpoint root>/<label>-<uuid>``.

    The folder itself is not created; Spark writers create it.
    """
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint folder.

    Lost executors cannot lose this copy, unlike cached blocks, and every
    later read of it prunes columns and pushes filters into the scan, which a
    row-based checkpoint cannot do: jobs that read one stored graph for
    several measures read only the columns each measure needs.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Rounds:
    """Stores the state of an iteration round by round, and deletes each round's table once the next one is stored."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._last = spark, None

    def store(self, df: DataFrame) -> DataFrame:
        path = fresh_dir(self._spark, "round")
        df.write.parquet(path)
        if self._last is not None:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._last)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._last = path
        return self._spark.read.parquet(path)
