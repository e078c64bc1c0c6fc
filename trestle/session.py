"""Session-level helpers: where shared intermediate data may be written.

Jobs that cut lineage or keep incremental state write to the shared folder
the cluster names in ``spark.checkpoint.dir`` (never a machine-local folder),
so the data survives the loss of any executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate data")


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/trestle/{purpose}-{uuid.uuid4().hex}"


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that nothing is computed twice."""
    path = new_shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored_table``; the folders that it made are deleted at the end of the block."""
    made = []

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        made.append(new_shared_folder(spark, purpose))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield stored
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must all see the very same partitioning (for
    example after a sampled range partitioning) and where recomputation after
    an executor loss would be expensive.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def layout_partitions(spark: SparkSession, *frames: DataFrame) -> int:
    """Partitions for a range layout: the shuffle setting, or more when the input is larger.

    Input splits follow the file split size (128 MB by default), so a layout
    at least as fine as the scan keeps each partition within a task's memory
    however large the table.
    """
    splits = [f.rdd.getNumPartitions() for f in frames]
    return max([int(spark.conf.get("spark.sql.shuffle.partitions")), *splits])
