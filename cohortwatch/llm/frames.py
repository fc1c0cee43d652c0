"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.batches import Texts, slice_by_size
from cohortwatch.sources.workspace import stage

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
REMOVAL_SCHEMA = f"n_bytes bigint, removed {SPANS_TYPE}, kept binary"

# Bytes of text that a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on bounded slices: the first column as ``Texts``, the rest as arrays."""

    def apply(*columns: pa.Array) -> pa.Array:
        texts = Texts.of(columns[0])
        slices = slice_by_size(texts.lengths, slice_bytes)
        return pa.concat_arrays(
            [
                func(texts[row_slice], *(column[row_slice] for column in columns[1:]))
                for row_slice in slices
            ]
        )

    return F.arrow_udf(apply, return_type)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield size-bounded slices of a task's batches, each paired with its ``text`` column."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        yield from (
            (batch[row_slice], texts[row_slice])
            for row_slice in slice_by_size(texts.lengths, slice_bytes)
        )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it only once even if downstream filters reference them."""
    temp_column = unique_column_name(df)
    with_struct = df.withColumn(temp_column, F.explode(F.array(struct)))
    fields = with_struct.schema[temp_column].dataType.names
    return (
        with_struct.drop(*fields)
        .withColumns({name: F.col(temp_column)[name] for name in fields})
        .drop(temp_column)
    )


def unique_column_name(df: DataFrame, name: str = "_scratch") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def id_or_surrogate(id_column: str, *content_columns: Column | str) -> Column:
    """Cast the id to bigint, replacing null with a surrogate key of at least 2**62 hashed from the row's content."""
    surrogate_key = F.shiftrightunsigned(F.xxhash64(*content_columns), 2).bitwiseOR(
        2**62
    )
    return F.coalesce(F.col(id_column).cast("long"), surrogate_key)


def estimate_num_partitions(
    spark: SparkSession, total_bytes: int, partition_bytes: int
) -> int:
    """Return the session's shuffle partition count, or a higher count if the data size requires it."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // partition_bytes + 1,
    )


def stage_and_release(df: DataFrame) -> DataFrame:
    """Stage ``df`` and have Spark clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
