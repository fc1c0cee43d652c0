"""Write text partitioned by a high-cardinality key to a mounted file system.

On such file systems, Hadoop without its native library forks a process to set permissions on every directory, file
and checksum, and the driver then renames the partition directories serially. For small documents this costs more than
generating them. Here the tasks write their files directly, using the same layout as Spark's text writer.
"""

import os
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortwatch.sources.workspace import get_fs_and_path

_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_text(lines: DataFrame, output_dir: str, key: str) -> None:
    """Write ``lines`` to a new ``output_dir``, partitioned by ``key``.

    ``lines`` must be sorted by ``key`` and have exactly one other column. The output must not be read until this
    returns. Falls back to Spark's writer for other file systems and for keys that may need escaping.
    """
    fs, hadoop_path = get_fs_and_path(lines.sparkSession, output_dir)
    if fs.getUri().getScheme() != "file" or not isinstance(
        lines.schema[key].dataType, IntegralType
    ):
        lines.write.partitionBy(key).text(output_dir)
        return
    fs.mkdirs(hadoop_path)
    root = fs.makeQualified(hadoop_path).toUri().getPath()

    def concat_key_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, pa.Buffer]]:
        for batch in batches:
            keys = pc.run_end_encode(batch[0])
            for value, (start, end) in zip(
                keys.values.to_pylist(), pairwise([0, *keys.run_ends.to_pylist()])
            ):
                run = pa.ListArray.from_arrays([start, end], batch[1])
                yield value, pc.binary_join(run, pa.scalar(b"", batch[1].type))[
                    0
                ].as_buffer()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for value, key_runs in groupby(concat_key_runs(batches), lambda run: run[0]):
            partition_dir = f"{root}/{key}={_NULL_KEY if value is None else value}"
            os.makedirs(partition_dir, exist_ok=True)
            # Write a hidden file and rename it atomically, so task retries leave no duplicate or partial output.
            with open(f"{partition_dir}/.attempt-{task.taskAttemptId()}", "wb") as file:
                file.writelines(text for _, text in key_runs)
            os.replace(file.name, f"{partition_dir}/part-{task.partitionId():08d}.txt")
        yield from ()

    (text_column,) = lines.drop(key).columns
    terminated_lines = lines.select(
        key, F.concat_ws("", text_column, F.lit("\n")).cast("binary").alias(text_column)
    )
    terminated_lines.mapInArrow(write_partition, "unused int").collect()
