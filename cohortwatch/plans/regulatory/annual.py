"""Annual safety update for each compound.

A compound's reporting years start on the date its first study opened. A 29 February anniversary falls on the
28th in non-leap years, and dates before the opening are assigned to year 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import is_placebo
from cohortwatch.functions.flags import is_serious
from cohortwatch.operators.skew import skew_aware_join, with_group_totals
from cohortwatch.plans.populations import filter_dosed
from cohortwatch.sources.store import Table
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import checkpoint

CASES = Table("cases", sorted_by=("compound", "year_no", "entered_at", "row_id"))


def study_calendars(studies: DataFrame) -> DataFrame:
    """Return each study's compound and the ``first_day`` of that compound's year 1, excluding undated compounds."""
    calendars = with_group_totals(
        studies, ["compound"], first_day=F.min("opened_on")
    ).where("first_day IS NOT NULL")
    return checkpoint(calendars.select("study_id", "compound", "first_day"))


def serious_cases(records: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return the serious records of the studies in ``calendars``, with the ``year_no`` in which each was entered."""
    case_columns = ["row_id", "study_id", "entered_at", *REPORT_COLUMNS]
    cases = skew_aware_join(
        records.where(is_serious()).select(*case_columns), calendars, "study_id"
    )
    cases = cases.withColumn("year_no", _reporting_year(F.to_date("entered_at")))
    return cases.select(
        "compound",
        "year_no",
        _anniversary(F.col("year_no") - 1).alias("year_start"),
        *case_columns,
    )


def yearly_totals(
    cases: DataFrame, subjects: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Count new and cumulative ``cases`` by compound, term and year, with the compound's cumulative dosed subjects.

    Each term, including null, has a row for every year from its first case through the compound's last case.
    """
    yearly_counts = checkpoint(
        cases.groupBy("compound", "pt", "year_no").agg(*_count_by_arm("cases"))
    )
    last_years = checkpoint(
        yearly_counts.groupBy("compound").agg(F.max("year_no").alias("last_year"))
    )
    term_window = Window.partitionBy("compound", "pt").orderBy("year_no")
    year_ranges = skew_aware_join(yearly_counts, last_years, "compound").select(
        "compound",
        "pt",
        F.col("year_no").alias("case_year"),
        F.coalesce(F.lead("year_no").over(term_window) - 1, "last_year").alias(
            "quiet_through"
        ),
        F.expr("active_cases + placebo_cases AS n_new"),
        *(
            F.sum(name).over(term_window).alias(name)
            for name in ("active_cases", "placebo_cases")
        ),
    )
    years = year_ranges.withColumn(
        "year_no", F.explode(F.sequence("case_year", "quiet_through"))
    )
    return skew_aware_join(
        years,
        _cumulative_exposure(subjects, calendars, last_years),
        ["compound", "year_no"],
        costly=True,
    ).selectExpr(
        *(
            "compound",
            "pt",
            "year_no",
            "year_start",
            "IF(year_no = case_year, n_new, 0) AS n_new",
        ),
        *("active_cases", "placebo_cases", "active_dosed", "placebo_dosed"),
    )


def _cumulative_exposure(
    subjects: DataFrame, calendars: DataFrame, last_years: DataFrame
) -> DataFrame:
    """Return one row per compound and reporting year, with its start date and cumulative dosed subject counts."""
    newly_dosed = skew_aware_join(
        filter_dosed(subjects), calendars, "study_id"
    ).withColumn("year_no", _reporting_year(F.col("first_dose_date")))
    newly_dosed = newly_dosed.groupBy("compound", "year_no").agg(
        *_count_by_arm("dosed")
    )
    years = calendars.drop("study_id").distinct().join(last_years, "compound")
    years = years.withColumn("year_no", F.expr("explode(sequence(1, last_year))"))
    compound_window = Window.partitionBy("compound").orderBy("year_no")
    running_totals = (
        F.zeroifnull(F.sum(name).over(compound_window)).alias(name)
        for name in ("active_dosed", "placebo_dosed")
    )
    year_start = _anniversary(F.col("year_no") - 1).alias("year_start")
    years = years.join(newly_dosed, ["compound", "year_no"], "left")
    return checkpoint(years.select("compound", "year_no", year_start, *running_totals))


def _anniversary(n_years: Column) -> Column:
    return F.add_months("first_day", 12 * n_years)


def _reporting_year(date: Column) -> Column:
    n_years = F.year(date) - F.year("first_day")
    return F.greatest(n_years + (date >= _anniversary(n_years)).cast("int"), F.lit(1))


def _count_by_arm(suffix: str) -> list[Column]:
    return [
        F.count_if(~is_placebo()).alias(f"active_{suffix}"),
        F.count_if(is_placebo()).alias(f"placebo_{suffix}"),
    ]
