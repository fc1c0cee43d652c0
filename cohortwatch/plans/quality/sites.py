"""Clinical site monitoring: event reporting rates and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.flags import is_serious
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import with_group_totals
from cohortwatch.plans.populations import filter_coded_events, filter_followed_up
from cohortwatch.sources.workspace import checkpoint

SITE_KEYS = ("study_id", "site_id")


def reporting_rates(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each site's event count with the count expected at the daily rate of the study's other sites."""
    event_counts = filter_coded_events(records).groupBy("subject_id").count()
    sites = (
        filter_followed_up(subjects)
        .join(event_counts, "subject_id", "left")
        .groupBy(*SITE_KEYS)
    )
    sites = sites.agg(
        F.expr("count(*) AS n_subjects"),
        F.expr("sum(days_observed) AS n_days"),
        F.expr("coalesce(sum(count), 0) AS n_events"),
    )
    study_totals = {"study_days": F.sum("n_days"), "study_events": F.sum("n_events")}
    sites_with_totals = with_group_totals(
        checkpoint(sites), ["study_id"], **study_totals
    )
    expected = F.expr(
        "n_days * try_divide(study_events - n_events, study_days - n_days)"
    )
    rate_columns = {
        "expected_events": expected,
        "ratio": F.try_divide("n_events", expected),
    }
    return sites_with_totals.withColumns(rate_columns).drop(*study_totals)


def sample_for_source_verification(
    subjects: DataFrame, records: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Select all subjects with a serious event, plus one in ``one_in_n`` of the rest at each site, rounded up.

    The rest are ranked by a seeded hash of their id, so their sample is deterministic for a given seed
    and roster. ``weight`` is the sampling weight: the number of subjects that each sampled one represents.
    """
    serious = (
        records.where(is_serious())
        .selectExpr("subject_id", "true AS is_serious")
        .distinct()
    )
    roster = checkpoint(
        subjects.select("subject_id", *SITE_KEYS).join(serious, "subject_id", "left")
    )
    non_serious = with_group_totals(
        roster.where("is_serious IS NULL"), SITE_KEYS, n_others=F.count("*")
    )
    sampled = number_rows(
        non_serious, [F.xxhash64(F.lit(seed), "subject_id"), "subject_id"], SITE_KEYS
    )
    sampled = sampled.withColumn("quota", F.ceil(F.col("n_others") / one_in_n)).where(
        "row_no <= quota"
    )
    mandatory = roster.where("is_serious").selectExpr(
        "subject_id", *SITE_KEYS, "'serious' AS reason", "1D AS weight"
    )
    return mandatory.union(
        sampled.selectExpr(
            "subject_id", *SITE_KEYS, "'random' AS reason", "n_others / quota AS weight"
        )
    )
