"""Event-level analysis dataset for a regulatory submission."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import alias_columns
from cohortwatch.functions.subjects import is_treatment_emergent, study_day
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import (
    split_and_repartition_groups,
    skew_aware_join,
    with_group_totals,
)
from cohortwatch.plans.incidence.by_cohort import UNCLASSIFIED
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import stage

# Sorted so that a filter on one study can skip the others using Parquet statistics.
ANALYSIS_EVENTS = Table(
    "analysis_events", sorted_by=("study_id", "subject_id", "seq_no")
)

_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Maps each flag column to the grouping keys within which it marks the first treatment-emergent event.
_FIRST_OCCURRENCE_KEYS = {
    "first_of_subject": ["subject_id"],
    "first_of_class": ["subject_id", "organ_class"],
    "first_of_term": ["subject_id", "pt"],
}


def analysis_events(
    records: DataFrame, subjects: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return enrolled subjects' events with organ class, ISO datetimes, study days and analysis flags.

    A time is appended to its date only if it is a complete, valid HH:mm:ss. ``seq_no`` numbers a subject's events by
    ``started`` (nulls last), then by ``row_id``.
    """
    derived_columns = {
        "organ_class": F.coalesce("organ_class", F.lit(UNCLASSIFIED)),
        "started": _format_iso_datetime("start_date", "start_time"),
        "ended": _format_iso_datetime("end_date", "end_time"),
        "start_day": study_day("start_date"),
        "end_day": study_day("end_date"),
        "is_emergent": is_treatment_emergent(),
    }
    id_columns = ["row_id", "study_id", "subject_id"]
    events = filter_coded_events(records).select(
        *id_columns, "pt", "start_date", "start_time", "end_date", "end_time"
    )
    events = skew_aware_join(
        events, dictionary.select("pt", "organ_class"), "pt", "left"
    )
    events = skew_aware_join(
        events,
        subjects.select("subject_id", "first_dose_date", "last_dose_date"),
        "subject_id",
    )
    numbered = _with_first_occurrence_numbers(
        stage(events.select(*id_columns, "pt", *alias_columns(derived_columns)))
    )
    return numbered.selectExpr(
        *id_columns,
        "seq_no",
        "pt",
        *derived_columns,
        *(f"seq_no <=> {name} AS {name}" for name in _FIRST_OCCURRENCE_KEYS),
    )


def _format_iso_datetime(date_column: str, time_column: str) -> Column:
    suffix = F.when(
        F.col(time_column).rlike(_TIME_PATTERN), F.concat(F.lit("T"), time_column)
    ).otherwise("")
    return F.concat(F.col(date_column).cast("string"), suffix)


def _with_first_occurrence_numbers(events: DataFrame) -> DataFrame:
    """Add ``seq_no``, plus one column per flag holding the minimum treatment-emergent ``seq_no`` of its group.

    Non-skewed subjects need a single shuffle. A subject with too many events for one task stays split across partitions.
    """
    order_by = [F.asc_nulls_last("started"), "row_id"]
    first_emergent_seq = F.min(F.when(F.col("is_emergent"), F.col("seq_no")))
    non_skewed, skewed = split_and_repartition_groups(
        events, ["subject_id"], events.count()
    )
    subject_window = Window.partitionBy("subject_id").orderBy(*order_by)
    non_skewed = non_skewed.withColumn(
        "seq_no", F.row_number().over(subject_window).cast("long")
    )
    non_skewed = non_skewed.withColumns(
        {
            name: first_emergent_seq.over(Window.partitionBy(*keys))
            for name, keys in _FIRST_OCCURRENCE_KEYS.items()
        }
    )
    if skewed is None:
        return non_skewed
    skewed = number_rows(skewed, order_by, ["subject_id"], "seq_no")
    for name, keys in _FIRST_OCCURRENCE_KEYS.items():
        skewed = with_group_totals(stage(skewed), keys, **{name: first_emergent_seq})
    return non_skewed.unionByName(skewed)
