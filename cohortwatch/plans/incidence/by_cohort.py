"""Incidence tables by cohort, pooled across all studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions import flags
from cohortwatch.functions.cohorts import count_subjects
from cohortwatch.functions.expressions import normalize_text, true_condition_names
from cohortwatch.functions.subjects import DAYS_AFTER_LAST_DOSE, is_treatment_emergent
from cohortwatch.operators.crosstab import CohortColumns, Crosstab, with_all_margin
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import (
    repartition_by_row_count,
    skew_aware_join,
    with_group_totals,
)
from cohortwatch.plans.populations import (
    filter_dosed,
    filter_coded_events,
    filter_cohort_members,
)
from cohortwatch.plans.report.counts import MIN_SUBJECTS
from cohortwatch.plans.terms.baskets import expand_basket_terms
from cohortwatch.sources.workspace import checkpoint

# Severity grades from lowest to highest.
SEVERITY_GRADES = ("mild", "moderate", "severe")

# Default organ class for terms that are not in the dictionary.
UNCLASSIFIED = "Unclassified"

_MEASURES = ("n_subjects", "n_events")
_CELL_COLUMNS = ("cohort", *_MEASURES, "denom")
_PERCENT_EXPR = "100 * n_subjects / denom AS percent"


def incidence_by_category(records: DataFrame) -> DataFrame:
    """Tabulate related, special-interest, serious, fatal and discontinuation events by term. Categories may overlap."""
    categories = {
        "related": flags.is_related(),
        "special_interest": flags.is_special_interest(),
        "serious": flags.is_serious(),
        "fatal": flags.is_fatal(),
        "discontinued": flags.led_to_discontinuation(),
    }
    population = filter_cohort_members(records)
    categorized_events = filter_coded_events(population).withColumn(
        "category", F.explode(true_condition_names(categories))
    )
    return (
        _tabulate(categorized_events, population, ["category", "pt"])
        .cells()
        .selectExpr("category", "pt", *_CELL_COLUMNS, _PERCENT_EXPR)
    )


def incidence_by_worst_severity(records: DataFrame) -> DataFrame:
    """Count subjects by term, cohort and grade. Each subject counts once per term, at their worst grade.

    Grade matching ignores case and surrounding spaces. Any other severity is ungraded and ranks lowest.
    """
    grade = F.zeroifnull(
        F.array_position(F.lit(list(SEVERITY_GRADES)), normalize_text("severity_label"))
    )
    worst_grades = (
        filter_coded_events(filter_cohort_members(records))
        .groupBy("pt", "cohort", "subject_id")
        .agg(F.max(grade).alias("grade"))
    )
    ranks = {name: rank for rank, name in enumerate(SEVERITY_GRADES, start=1)} | {
        "ungraded": 0
    }
    grade_counts = [
        F.count_if(F.col("grade") == rank).alias(f"n_{name}")
        for name, rank in ranks.items()
    ]
    return with_all_margin(
        worst_grades.groupBy("pt", "cohort").agg(
            *grade_counts, F.count("*").alias("n_subjects")
        ),
        ["pt"],
    )


def incidence_by_organ_class(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tabulate each organ class (null ``pt``) followed by its terms, both ordered by descending subject count.

    A subject counts once per class, regardless of how many of its terms they had.
    """
    population = filter_cohort_members(records)
    events = filter_coded_events(population).select(
        "row_id", "subject_id", "cohort", "pt"
    )
    classified_events = skew_aware_join(
        events, dictionary.select("pt", "organ_class"), "pt", "left"
    )
    classified_events = classified_events.fillna(
        UNCLASSIFIED, ["organ_class"]
    ).withColumn("pt", F.expr("explode(array(pt, NULL))"))

    def add_row_numbers(df: DataFrame) -> DataFrame:
        df = with_group_totals(
            checkpoint(df), ["organ_class"], class_subjects=F.max("n_subjects")
        )
        sort_keys = [
            F.desc("class_subjects"),
            "organ_class",
            F.desc("n_subjects"),
            F.asc_nulls_first("pt"),
        ]
        return number_rows(df, sort_keys)

    table = _tabulate(classified_events, population, ["organ_class", "pt"]).transform(
        add_row_numbers
    )
    return table.cells().select("organ_class", "pt", *_CELL_COLUMNS, "row_no")


def incidence_by_basket(records: DataFrame, baskets: DataFrame) -> DataFrame:
    """Count subjects and events for each basket, including the terms of all its nested baskets."""
    basket_terms = expand_basket_terms(baskets)
    population = filter_cohort_members(records)
    events = population.select("row_id", "subject_id", "cohort", "pt")
    basket_events = skew_aware_join(
        events, basket_terms.select("pt"), "pt", "left_semi"
    )
    # A term may be in many baskets, so the join fans out. Partition by subject first to count distinct subjects
    # without shuffling the joined rows. Size partitions by the joined row count, since tasks must hold those rows.
    n_joined_rows = (
        records.groupBy("pt")
        .count()
        .join(basket_terms, "pt")
        .agg(F.zeroifnull(F.sum("count")))
        .first()[0]
    )
    subject_term_counts = repartition_by_row_count(
        basket_events.groupBy("subject_id", "cohort", "pt").count(),
        ["subject_id", "cohort"],
        n_joined_rows,
    )
    table = _tabulate(
        skew_aware_join(subject_term_counts, basket_terms, "pt", costly=True),
        population,
        ["basket_id"],
        n_events="sum(count)",
    )
    return (
        table.including(baskets.select("basket_id"))
        .cells()
        .select("basket_id", *_CELL_COLUMNS)
    )


def tabulate_treatment_emergent(
    subjects: DataFrame,
    records: DataFrame,
    days_after_last_dose: int = DAYS_AFTER_LAST_DOSE,
) -> DataFrame:
    """Tabulate common treatment-emergent terms, using the roster's dosed subjects as the denominator.

    An event is treatment-emergent if it starts from the first dose through ``days_after_last_dose`` after
    the last. A missing last dose leaves the window open-ended, and events without a start date are included.
    """
    dosed_subjects = filter_dosed(filter_cohort_members(subjects)).select(
        "subject_id", "cohort", "first_dose_date", "last_dose_date"
    )
    events = skew_aware_join(
        filter_coded_events(records).select("row_id", "subject_id", "pt", "start_date"),
        dosed_subjects,
        "subject_id",
    )
    emergent_events = events.where(is_treatment_emergent(days_after_last_dose))
    table = _tabulate(emergent_events, dosed_subjects, ["pt"]).transform(
        lambda df: df.where(F.col("n_subjects") >= MIN_SUBJECTS)
    )
    return table.cells().selectExpr("pt", *_CELL_COLUMNS, _PERCENT_EXPR)


def _tabulate(
    events: DataFrame,
    population: DataFrame,
    group_keys: Sequence[str],
    n_events: str = "count(*)",
) -> Crosstab:
    """Build a crosstab of event and subject counts, using the subjects in ``population`` as denominators."""
    counts = events.groupBy(*group_keys, "cohort").agg(
        count_subjects().alias("n_subjects"), F.expr(n_events).alias("n_events")
    )
    columns = CohortColumns(
        population.groupBy("cohort").agg(count_subjects().alias("denom"))
    )
    return Crosstab.of(counts, columns, group_keys, _MEASURES)
