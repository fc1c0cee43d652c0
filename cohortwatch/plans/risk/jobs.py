"""Risk analysis jobs over adverse event records and the subject roster."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.risk import (
    contrasts,
    controls,
    dose_response,
    hazards,
    signals,
    tolerability,
)
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table, read_tables


def risk_versus_placebo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each common term's incidence in every dose cohort against pooled placebo."""
    return contrasts.compare_with_placebo(read_table(spark, data_dir, "ae_records"))


def study_adjusted_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each compound's studies into one active-versus-placebo risk ratio for each term."""
    return contrasts.adjusted_risk_ratios(
        *read_tables(spark, data_dir, "subjects", "ae_records", "studies")
    )


def exact_test_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all common terms for excess incidence under active treatment, controlling the false discovery rate."""
    return contrasts.fisher_exact_tests(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def dose_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic dose-response model for each frequent term."""
    return dose_response.fit_dose_response(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def hierarchical_signal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that treatment raises each term's risk, pooling across studies and organ classes."""
    return signals.estimate_treatment_signals(
        *read_tables(spark, data_dir, "subjects", "ae_records", "term_dictionary")
    )


def serious_event_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of dose, age and sex on the hazard of a first serious event, by compound."""
    return hazards.hazard_ratios(
        *read_tables(spark, data_dir, "subjects", "studies", "ae_records")
    )


def serious_hazard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the effects of dose, age and sex on serious events vary over time."""
    return hazards.hazard_drifts(
        *read_tables(spark, data_dir, "subjects", "studies", "ae_records")
    )


def serious_hazard_concordance(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Compute the concordance index of each compound's hazard model, in sample and on held-out studies."""
    tables = read_tables(spark, data_dir, "subjects", "studies", "ae_records")
    return hazards.hazard_concordances(*tables, n_folds=n_folds)


def serious_events_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sites with fewer or more serious events than expected, adjusting for dose, age, sex and follow-up."""
    return hazards.site_excesses(
        *read_tables(spark, data_dir, "subjects", "studies", "ae_records")
    )


def borrowed_placebo_controls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match subjects in studies without placebo to similar placebo subjects in other studies, and compare terms."""
    store = get_output_store(spark, output_dir, "borrowed-controls")
    store.replace(
        controls.match_controls(*read_tables(spark, data_dir, "subjects", "studies"))
    )
    return controls.compare_terms(
        store.read(controls.PAIRS), read_table(spark, data_dir, "ae_records")
    )


def borrowed_control_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize covariate balance and reuse of borrowed controls for each study without placebo."""
    subjects, studies = read_tables(spark, data_dir, "subjects", "studies")
    match_tables = controls.match_controls(subjects, studies)
    return controls.summarize_balance(
        match_tables[controls.PAIRS], match_tables[controls.UNMATCHED], subjects
    )


def borrowed_control_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate risk differences versus borrowed controls by compound and term, adjusting standard errors for reuse."""
    subjects, studies, records = read_tables(
        spark, data_dir, "subjects", "studies", "ae_records"
    )
    return controls.risk_differences(
        controls.match_controls(subjects, studies)[controls.PAIRS], studies, records
    )


def tolerated_dose_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's maximum tolerated dose, assuming that toxicity is non-decreasing in dose."""
    doses = tolerability.toxicity_by_dose(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )
    return tolerability.select_doses(doses)
