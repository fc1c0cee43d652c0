"""Event durations, for individual records and merged episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import days_between_inclusive
from cohortwatch.functions.flags import is_serious
from cohortwatch.plans.populations import filter_coded_events, filter_cohort_members

# Sentinel end day for ongoing events, later than any valid date.
_OPEN_END_DAY = 2**40


def merge_into_episodes(records: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent date ranges into episodes for each subject and term.

    A record with no end date is open-ended, and its episode has a null ``last_day``. One that ends before
    it starts covers only its start date. Records with a null subject, term or start date are dropped.
    """
    end_day = F.when(F.isnull("end_date"), _OPEN_END_DAY).otherwise(
        F.unix_date(F.greatest("start_date", "end_date"))
    )
    intervals = records.dropna(subset=["subject_id", "pt", "start_date"]).groupBy(
        "subject_id", "pt", "start_date"
    )
    intervals = intervals.agg(
        F.max(end_day).alias("reach"),
        F.count("*").alias("n"),
        F.bool_or(is_serious()).alias("serious"),
    )
    date_window = Window.partitionBy("subject_id", "pt").orderBy("start_date")
    prev_max_end = F.max("reach").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "opens", ~(F.unix_date("start_date") <= prev_max_end + 1).eqNullSafe(True)
    )
    numbered = intervals.withColumn(
        "episode_no", F.count_if("opens").over(date_window).cast("int")
    )
    return numbered.groupBy("subject_id", "pt", "episode_no").agg(
        F.min("start_date").alias("first_day"),
        F.date_from_unix_date(F.max("reach").try_cast("int")).alias("last_day"),
        F.sum("n").alias("n_records"),
        F.bool_or("serious").alias("is_serious"),
    )


def duration_summary(records: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum event duration in days, by term and cohort.

    An event counts as measured if it has both dates in the right order, and as open if it has no end date.
    """
    days = days_between_inclusive("start_date", "end_date")
    histogram = filter_coded_events(filter_cohort_members(records)).groupBy(
        "pt", "cohort", F.when(days > 0, days).alias("days")
    )
    histogram = histogram.agg(
        F.count("*").alias("n"), F.count_if(F.isnull("end_date")).alias("n_open")
    )
    return histogram.groupBy("pt", "cohort").agg(
        F.expr("sum(n) AS n_events"),
        F.expr("sum(n_open) AS n_open"),
        F.expr("sum(IF(days IS NULL, 0, n)) AS n_measured"),
        F.expr("sum(days * n) / sum(IF(days IS NULL, NULL, n)) AS mean_days"),
        F.expr("percentile(days, 0.5, n) AS median_days"),
        F.expr("max(days) AS max_days"),
    )
