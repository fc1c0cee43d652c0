"""Portfolio-wide term table combining corrected in-house records with external sponsors' transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import ALL, cohort_label
from cohortwatch.functions.expressions import sum_columns
from cohortwatch.operators.crosstab import CohortColumns, Crosstab
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.plans.terms.recoding import recode, resolve_dictionary
from cohortwatch.sources.store import Table
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import checkpoint, stage

POOLED_RECORDS = Table("pooled_records")
TERM_TABLE = Table("term_table")

IN_HOUSE, TRANSFER = "in_house", "transfer"

# An in-house study id may collide with an external trial code, so the trial key includes the source.
_TRIAL_KEYS = ("source", "trial")
_SUBJECT_KEYS = (*_TRIAL_KEYS, "subject_id")
_MEASURES = ("n_events", "n_subjects", "n_trials", "n_outside")


def pool_records(
    in_house: DataFrame, transferred: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Union all records, with ``source``, ``trial``, ``record_id``, cohort ``label``, and current and original terms.

    Report columns are cast to strings because transferred ids and dates may not parse as numbers and dates.
    """
    string_columns = [f"string({name}) AS {name}" for name in REPORT_COLUMNS]
    pooled = in_house.selectExpr(
        f"'{IN_HOUSE}' AS source",
        "string(study_id) AS trial",
        "row_id AS record_id",
        *string_columns,
    )
    pooled = pooled.union(
        transferred.selectExpr(
            f"'{TRANSFER}'", "trial_code", "line_id", *string_columns
        )
    )
    pooled = stage(
        pooled.withColumns({"label": cohort_label(), "original_pt": F.col("pt")})
    )
    return recode(pooled, resolve_dictionary(dictionary))


def term_table(pooled: DataFrame) -> DataFrame:
    """Cross-tabulate terms with at least two subjects against every cohort label, including zero counts.

    Subjects are keyed by trial and id, and count under each of their labels; ``n_outside`` counts those from transfers.
    ``denom`` includes event-free subjects. Records without a label are ignored.
    """
    # The "=" prefix prevents a label named "All" from colliding with the total over all labels.
    labelled = pooled.where("label IS NOT NULL").selectExpr(
        *_SUBJECT_KEYS, "pt", "concat('=', label) AS cohort"
    )
    by_subject = (
        filter_coded_events(labelled)
        .groupBy("pt", "cohort", *_SUBJECT_KEYS)
        .agg(F.count("*").alias("n_events"))
    )
    by_trial = by_subject.groupBy("pt", "cohort", *_TRIAL_KEYS).agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("count(*) AS n_subjects"),
        F.expr("1L AS n_trials"),
        F.expr(f"count_if(source = '{TRANSFER}') AS n_outside"),
        F.expr("min(subject_id) AS subject_id"),
    )
    min_subject_key = F.min(F.struct(*_SUBJECT_KEYS)).alias("someone")
    counts = checkpoint(
        by_trial.groupBy("pt", "cohort").agg(*sum_columns(_MEASURES), min_subject_key)
    )
    is_common = F.expr(
        "max(n_subjects) > 1 OR min(someone) <> max(someone) AS is_common"
    )
    common_counts = counts.join(
        counts.groupBy("pt").agg(is_common).where("is_common"), "pt", "left_semi"
    )
    cohort_sizes = (
        labelled.select("cohort", *_SUBJECT_KEYS)
        .distinct()
        .groupBy("cohort")
        .agg(F.count("*").alias("denom"))
    )
    cells = (
        Crosstab.of(common_counts, CohortColumns(cohort_sizes), ["pt"], _MEASURES)
        .cells()
        .where(F.col("cohort") != ALL)
    )
    return cells.selectExpr("pt", "substring(cohort, 2) AS label", *_MEASURES, "denom")
