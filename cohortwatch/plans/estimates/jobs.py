"""Job entry points for estimates computed from the records and studies tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.estimates import bootstrap, overlaps, sketches
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table, read_tables


def approx_subject_incidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a subject sketch per study and term, then merge the stored sketches by compound and overall."""
    records, studies = read_tables(spark, data_dir, "ae_records", "studies")
    store = get_output_store(spark, output_dir, "subject-sketches")
    store.replace({sketches.SUBJECT_SKETCHES: sketches.build_subject_sketches(records)})
    return sketches.estimate_pooled_subjects(
        store.read(sketches.SUBJECT_SKETCHES), studies
    )


def approx_entry_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each compound, how long sites take to enter serious and other events."""
    return sketches.entry_delay_quantiles(
        *read_tables(spark, data_dir, "ae_records", "studies")
    )


def approx_frequent_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wordings that sites use most often, as candidates for a coding synonym list."""
    return sketches.find_frequent_wordings(read_table(spark, data_dir, "ae_records"))


def bootstrap_event_burden(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for each cohort's mean number of events per subject."""
    return bootstrap.event_burden(read_table(spark, data_dir, "ae_records"), seed=seed)


def approx_basket_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a subject sketch per basket, then estimate pairwise basket overlaps from the stored sketches."""
    basket_sketches = overlaps.build_basket_sketches(
        *read_tables(spark, data_dir, "ae_records", "term_baskets")
    )
    store = get_output_store(spark, output_dir, "basket-sketches")
    store.replace({overlaps.BASKET_SKETCHES: basket_sketches})
    return overlaps.estimate_basket_overlaps(store.read(overlaps.BASKET_SKETCHES))
