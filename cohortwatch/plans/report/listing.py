"""Table 4: the listing of all events, including rare and repeated ones."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortwatch.operators.ordering import number_rows
from cohortwatch.plans.populations import filter_coded_events, filter_cohort_members

TABLE_NO = 4

# The listing's columns in output order, mapped to their display headings.
HEADINGS = {
    "group_label": "Group",
    "randomisation_id": "Rnd. ID",
    "pt": "PT",
    "start_date": "Start Date",
    "start_time": "Start Time",
    "end_date": "End Date",
    "end_time": "End Time",
    "outcome": "Outcome",
    "severity_label": "Severity",
    "causality_coded": "Causality",
}


def event_listing(records: DataFrame) -> DataFrame:
    """Return the events with ``row_no`` assigned by cohort, randomisation number and start date, nulls last.

    Numeric cohort keys sort numerically unless any record is pooled into placebo, in which case all keys
    sort as strings. Ties are broken by ``row_id`` if present, otherwise by the displayed columns.
    """
    cohort_records = filter_cohort_members(records)
    sort_numerically = (
        isinstance(records.schema["group_number"].dataType, NumericType)
        and cohort_records.where("pooled").isEmpty()
    )
    tiebreakers = ["row_id"] if "row_id" in records.columns else list(HEADINGS)
    cohort_key = "group_number" if sort_numerically else "cohort"
    return number_events(
        cohort_records, [cohort_key, "randomisation_id", "start_date", *tiebreakers]
    )


def number_events(
    cohort_records: DataFrame,
    sort_keys: Sequence[str],
    by: Sequence[str] = (),
    largest_group: float = math.inf,
) -> DataFrame:
    """Select the listing's columns and number rows within each ``by`` group by ascending ``sort_keys``, nulls last."""
    sort_keys = list(dict.fromkeys(sort_keys))
    required_columns = dict.fromkeys([*by, *sort_keys, *HEADINGS])
    rows = (
        filter_coded_events(cohort_records)
        .withColumn("group_label", F.col("label"))
        .select(*required_columns)
    )
    numbered = number_rows(
        rows,
        [F.asc_nulls_last(name) for name in sort_keys],
        by,
        largest_group=largest_group,
    )
    return numbered.select(*by, "row_no", *HEADINGS)


def with_headings(listing: DataFrame) -> DataFrame:
    return listing.toDF(*(HEADINGS.get(name, name) for name in listing.columns))


def heading_fields() -> dict[int, Column]:
    return {TABLE_NO: F.lit(list(HEADINGS.values()))}


def format_listing_rows(listing: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each listing row as an array of string ``fields``, matching the summary tables' row format."""
    fields = ", ".join(f"string({name})" for name in HEADINGS)
    return listing.selectExpr(
        *by, f"{TABLE_NO} AS table_no", "row_no", f"array({fields}) AS fields"
    )
