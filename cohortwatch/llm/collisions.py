"""Find the few hashes shared by multiple owners in a large dataset, without shuffling one row per hash.

Each task sorts its hashes in batches and emits one packed binary value per hash bucket. Hashes are deduplicated
within a batch, so a hot hash cannot skew its bucket. Collisions within a batch are resolved locally, and the
bucket receives the hash with a sentinel owner that only records its presence.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.batches import is_run_start
from cohortwatch.llm.frames import estimate_num_partitions

_HASHES_PER_BATCH = 2**19

# Placeholder owner for a hash whose real owners are emitted separately. Input rows must not use this value.
_SENTINEL_OWNER = -(2**63)

_PACKED_SCHEMA = pa.schema(
    {
        "is_settled": pa.bool_(),
        "place": pa.int64(),
        "hashes": pa.binary(),
        "owners": pa.binary(),
    }
)


def find_hash_collisions(df: DataFrame, n_hashes: int) -> DataFrame:
    """Return the distinct ``(owner, hash)`` pairs in ``df(owner, hashes)`` whose hash has multiple owners.

    ``n_hashes`` is the approximate total number of hashes, used to choose the number of buckets.
    """
    n_buckets = estimate_num_partitions(df.sparkSession, n_hashes, _HASHES_PER_BATCH)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            hash_lists = batch["hashes"]
            buffer.append(
                [
                    hash_lists.flatten().to_numpy(),
                    batch["owner"].take(hash_lists.value_parent_indices()).to_numpy(),
                ]
            )
            if (n_buffered := n_buffered + len(buffer[-1][0])) >= _HASHES_PER_BATCH:
                yield _pack_hashes(*np.concatenate(buffer, axis=1), n_buckets)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_hashes(*np.concatenate(buffer, axis=1), n_buckets)

    def find_bucket_collisions(packed: pa.Table) -> pa.Table:
        columns = (
            np.frombuffer(b"".join(packed[name].to_pylist()), np.int64)
            for name in ("hashes", "owners")
        )
        hashes, owners, is_shared = _sort_by_hash(*columns)
        is_collision = is_shared & (owners != _SENTINEL_OWNER)
        return pa.table({"owner": owners[is_collision], "hash": hashes[is_collision]})

    buckets = (
        df.select("owner", "hashes")
        .mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA))
        .groupBy("is_settled", "place")
    )
    return buckets.applyInArrow(
        find_bucket_collisions, "owner bigint, hash bigint"
    ).distinct()


def _sort_by_hash(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes and owners sorted by hash, and a mask of the entries whose hash has multiple owners."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    run_starts = np.flatnonzero(is_run_start(hashes))
    has_multiple_owners = np.minimum.reduceat(
        owners, run_starts
    ) != np.maximum.reduceat(owners, run_starts)
    return (
        hashes,
        owners,
        np.repeat(has_multiple_owners, np.diff(run_starts, append=len(hashes))),
    )


def _pack_hashes(
    hashes: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    batch_key = hashes.sum()
    hashes, owners, is_shared = _sort_by_hash(hashes, owners)
    groups = (
        [(True, batch_key, hashes[is_shared], owners[is_shared])]
        if is_shared.any()
        else []
    )
    hashes, owners = (
        column[is_run_start(hashes)]
        for column in (hashes, np.where(is_shared, _SENTINEL_OWNER, owners))
    )
    bucket_ids = hashes % n_buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(bucket_ids[order])), len(order)]
    ):
        groups.append(
            (
                False,
                bucket_ids[order[start]],
                hashes[order[start:end]],
                owners[order[start:end]],
            )
        )
    rows = (
        dict(
            zip(
                _PACKED_SCHEMA.names,
                (*group[:2], group[2].tobytes(), group[3].tobytes()),
            )
        )
        for group in groups
    )
    return pa.RecordBatch.from_pylist(list(rows), _PACKED_SCHEMA)
