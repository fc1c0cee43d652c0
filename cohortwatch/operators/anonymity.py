"""De-identification operators: keyed pseudonymisation, small-group suppression and re-identification risk."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import (
    split_and_repartition_groups,
    skew_aware_join,
    with_group_totals,
)
from cohortwatch.sources.workspace import checkpoint, stage

# The block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(text: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 of ``text``, which cannot be computed or verified without ``secret``."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    digest = text.cast("string").cast("binary")
    for pad in (_INNER_PAD, _OUTER_PAD):
        digest = F.unhex(
            F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), digest), 256)
        )
    return digest


def assign_pseudonymous_ids(
    df: DataFrame, id_col: str, secret: str, output_col: str
) -> DataFrame:
    """Assign sequential ids from 1, in an order determined only by the unique ``id_col`` values and ``secret``.

    The ids are ranks rather than hashes, so they cannot collide.
    """
    hashed_df = df.withColumn("_digest", hmac_sha256(F.col(id_col), secret))
    return number_rows(hashed_df, ["_digest", id_col], name=output_col).drop("_digest")


def suppress_small_groups(
    df: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Null out each of ``columns`` in turn wherever fewer than ``min_rows`` rows share the current value combination.

    Grouping is null-safe. Only the all-null combination can remain below the threshold. Suppression iterates over
    the aggregated counts, so the input rows are joined only once.
    """
    keyed_df = df.withColumn("_given", F.struct(*columns))
    group_counts = checkpoint(
        keyed_df.groupBy("_given")
        .agg(F.count("*").alias("_rows"))
        .select("*", "_given.*")
    )
    for column in columns:
        sized_df = with_group_totals(group_counts, columns, _size=F.sum("_rows"))
        group_counts = checkpoint(
            sized_df.withColumn(
                column, F.when(F.col("_size") >= min_rows, F.col(column))
            ).drop("_size")
        )
    return skew_aware_join(keyed_df.drop(*columns), group_counts, "_given").select(
        *df.columns
    )


def min_anonymity_set_sizes(
    df: DataFrame, person_keys: Sequence[str], attackers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the smallest anonymity set size across each person's rows, per attacker.

    ``attackers`` maps each attacker's name (output as ``knows``) to the quasi-identifier columns they know for one row.
    ``crowd`` counts the distinct persons who have a row with those values, using null-safe equality, so 1 means the
    person is uniquely identifiable. All attackers are evaluated in one pass.

    Each anonymity set falls within one group of the columns known to all attackers. Each group is shuffled only once,
    before its rows are exploded per attacker, unless it is too large for a task. ``df`` is evaluated several times.
    """
    columns = list(
        dict.fromkeys(name for known_cols in attackers.values() for name in known_cols)
    )
    shared_cols = [
        name
        for name in columns
        if all(name in known_cols for known_cols in attackers.values())
    ]
    other_cols = [name for name in columns if name not in shared_cols]
    group_keys = [*shared_cols, "knows", *other_cols]
    attacker_structs = [
        F.struct(
            F.lit(attacker).alias("knows"),
            *(
                F.when(F.lit(name in known_cols), F.col(name)).alias(name)
                for name in other_cols
            )
        )
        for attacker, known_cols in attackers.items()
    ]

    def explode_quasi_identifiers(subset_df: DataFrame) -> DataFrame:
        return subset_df.select(
            F.struct(*person_keys).alias("_person"),
            *shared_cols,
            F.inline(F.array(*attacker_structs))
        ).distinct()

    regular_df, skewed_df = (
        split_and_repartition_groups(
            df, shared_cols, df.count() * len(attacker_structs)
        )
        if shared_cols
        else (df.limit(0), df)
    )
    sized_df = explode_quasi_identifiers(regular_df).withColumn(
        "_size", F.count("*").over(Window.partitionBy(*group_keys))
    )
    if skewed_df is not None:
        sized_df = sized_df.unionByName(
            with_group_totals(
                stage(explode_quasi_identifiers(skewed_df)),
                group_keys,
                _size=F.count("*"),
            )
        )
    return (
        sized_df.groupBy("_person", "knows")
        .agg(F.min("_size").alias("crowd"))
        .select("_person.*", "knows", "crowd")
    )
