"""As-of join: match each row to the latest preceding row of another table.

The tables are unioned and sorted, and the latest match is forward-filled, which avoids join fan-out.
Skewed keys are range-sorted into blocks, like any large group in :func:`with_running_values`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.ordering import running_max, with_running_values


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    output_col: str = "match",
    strict: bool = False,
) -> DataFrame:
    """Add a struct ``output_col`` to each ``left`` row: the latest ``right`` row as of ``on`` with the same ``by`` keys.

    With ``strict``, the match's ``on`` must be strictly earlier; otherwise it may be equal. Ties go to the greatest row,
    comparing the remaining ``right`` columns in order. Rows with a null join key or time never match,
    and the struct is null for unmatched rows. Inputs may be evaluated more than once.
    """
    keys = [*by, on]
    right_struct = F.struct(
        on, *(column for column in right.columns if column not in keys)
    )
    candidates = right.dropna(subset=keys).select(*keys, right_struct.alias("_offer"))
    combined_df = left.select(*keys, F.struct("*").alias("_row")).unionByName(
        candidates, allowMissingColumns=True
    )
    tie_breaker = F.isnotnull("_offer" if strict else "_row")
    # The hash lets range partitioning split rows that share the same key and time.
    sort_order = [F.asc_nulls_first(on), tie_breaker, F.xxhash64("_row", "_offer")]
    matched_df = with_running_values(
        combined_df, sort_order, by, _match=running_max(F.col("_offer"))
    )
    return matched_df.where("_row IS NOT NULL").select(
        "_row.*", F.col("_match").alias(output_col)
    )
