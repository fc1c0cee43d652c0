"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortwatch import limits

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session on a single machine gets a temporary folder. On a cluster that is
    an error, since the executors could not see such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortwatch-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, truncating its lineage and preserving its partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_compacted(frame: DataFrame) -> DataFrame:
    """:func:`checkpoint` a result that may be far smaller than its source, coalescing it to avoid tiny read tasks."""
    checkpointed = checkpoint(frame)
    if (
        checkpointed.rdd.getNumPartitions()
        <= frame.sparkSession.sparkContext.defaultParallelism
    ):
        return checkpointed
    return checkpointed.coalesce(
        checkpointed.count() // limits.ROWS_PER_TASK.of(frame.sparkSession) + 1
    )


def stage(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``frame`` as Parquet, so that readers benefit from column pruning and predicate pushdown."""
    spark = frame.sparkSession
    staging_dir = new_folder_path(spark, "stage")
    frame.write.options(**_COMPRESSION_OPTIONS).partitionBy(list(partition_by)).parquet(
        staging_dir
    )
    return spark.read.schema(frame.schema).parquet(staging_dir)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. Supports every URI scheme that Spark can write."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)
