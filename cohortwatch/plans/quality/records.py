"""Record-level validation and value profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import count_subjects
from cohortwatch.functions.expressions import normalize_text, true_condition_names
from cohortwatch.operators.skew import skew_aware_join, with_group_totals
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.plans.report.counts import MIN_SUBJECTS
from cohortwatch.sources.store import Table
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import checkpoint

FINDINGS = Table("findings")

_TIME_PATTERN = r"r'\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z'"

# Maps each rule name to a SQL predicate that is true when a record violates the rule.
EDIT_RULES = {
    "no_subject": "subject_id IS NULL",
    "no_start": "pt IS NOT NULL AND start_date IS NULL",
    "ends_before_start": "end_date < start_date",
    "bad_time": f"start_time NOT RLIKE {_TIME_PATTERN} OR end_time NOT RLIKE {_TIME_PATTERN}",
    "uncoded": "pt IS NULL AND reported_term IS NOT NULL",
    "unknown_term": "pt IS NOT NULL AND in_dictionary IS NULL",
    "fatal_not_serious": "outcome = 'Fatal' AND sae IS DISTINCT FROM 'Yes'",
    "ongoing_but_ended": "outcome = 'Ongoing' AND end_date IS NOT NULL",
}

# The value that the report matches in each column. Only treatment_assignment is case-insensitive.
EXPECTED_CODED_VALUES = {
    "causality_coded": "Related",
    "aesi": "Yes",
    "sae": "Yes",
    "outcome": "Fatal",
    "discontinuation": "yes",
    "treatment_assignment": "placebo",
}


def find_rule_violations(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per record and violated rule in ``EDIT_RULES``."""
    joined = skew_aware_join(
        records, dictionary.selectExpr("pt", "true AS in_dictionary"), "pt", "left"
    )
    violated_rules = true_condition_names(
        {name: F.expr(condition) for name, condition in EDIT_RULES.items()}
    )
    return joined.select(
        "row_id", "study_id", F.explode(violated_rules).alias("rule_name")
    )


def profile_coded_values(records: DataFrame) -> DataFrame:
    """Return each distinct value of the ``EXPECTED_CODED_VALUES`` columns, with usage counts and a ``verdict``.

    The verdict is ``counted`` if the report matches the value, ``near_miss`` if it fails to match
    only because of case or leading or trailing spaces, and ``other`` otherwise.
    """
    values = records.unpivot(
        ["study_id", "subject_id"],
        list(EXPECTED_CODED_VALUES),
        "column_name",
        "raw_value",
    )
    values = values.withColumn("answer", F.struct("column_name", "raw_value")).groupBy(
        "answer"
    )
    # Two distinct counts in one aggregation would triple its input rows.
    value_counts = values.agg(
        F.count("*").alias("n_rows"), F.count_distinct("study_id").alias("n_studies")
    )
    profile = value_counts.join(
        values.agg(count_subjects().alias("n_subjects")), "answer"
    )
    profile = profile.select("answer.*", "n_rows", "n_subjects", "n_studies")
    expected = F.map_from_arrays(
        F.lit(list(EXPECTED_CODED_VALUES)), F.lit(list(EXPECTED_CODED_VALUES.values()))
    )[F.col("column_name")]
    actual = F.expr(
        "IF(column_name = 'treatment_assignment', lower(raw_value), raw_value)"
    )
    verdict = F.when(actual == expected, "counted").when(
        normalize_text("raw_value") == F.lower(expected), "near_miss"
    )
    return profile.withColumn("verdict", verdict.otherwise("other"))


def find_duplicate_events(records: DataFrame) -> DataFrame:
    """Return events that duplicate one with a lower ``row_id`` on ``study_id`` and all report columns.

    Duplicates are rare, so candidates are found by counting 8-byte hashes first. Only events that share
    a hash are compared in full, which also rules out hash collisions.
    """
    key_columns = ["study_id", *REPORT_COLUMNS]
    hashed = filter_coded_events(records).select(
        "row_id", *key_columns, F.xxhash64(*key_columns).alias("hash")
    )
    duplicate_hashes = checkpoint(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidates = checkpoint(
        skew_aware_join(hashed, duplicate_hashes, "hash", "left_semi")
    )
    with_counts = with_group_totals(
        candidates, key_columns, original_row_id=F.min("row_id"), n_copies=F.count("*")
    )
    duplicates = with_counts.where("row_id > original_row_id")
    return duplicates.select(
        "row_id", "original_row_id", "n_copies", "study_id", "subject_id", "pt"
    )


def compare_with_data_cut(records: DataFrame, studies: DataFrame) -> DataFrame:
    """Compare each term's event and subject counts as of its study's ``cutoff_date`` with the current counts.

    ``late_events`` started on or before the cutoff but were entered after it. A term is ``newly_common``
    if it meets the report's ``MIN_SUBJECTS`` threshold now but did not at the cutoff.
    """
    cutoffs = studies.select("study_id", "cutoff_date").dropna()
    events = filter_coded_events(records).select(
        "row_id", "study_id", "subject_id", "pt", "start_date", "entered_at"
    )
    events = skew_aware_join(events, cutoffs, "study_id").withColumn(
        "in_cut", F.expr("to_date(entered_at) <= cutoff_date")
    )
    by_subject = events.groupBy("study_id", "pt", "subject_id").agg(
        F.expr("count_if(in_cut) AS cut"),
        F.expr("count(*) AS now"),
        F.expr("count_if(NOT in_cut AND start_date <= cutoff_date) AS late"),
    )
    term_counts = by_subject.groupBy("study_id", "pt").agg(
        F.expr("sum(cut) AS events_cut"),
        F.expr("count_if(cut > 0) AS subjects_cut"),
        F.expr("sum(now) AS events_now"),
        F.expr("count(*) AS subjects_now"),
        F.expr("sum(late) AS late_events"),
    )
    newly_common = (F.col("subjects_cut") < MIN_SUBJECTS) & (
        F.col("subjects_now") >= MIN_SUBJECTS
    )
    return term_counts.withColumn("newly_common", newly_common)
