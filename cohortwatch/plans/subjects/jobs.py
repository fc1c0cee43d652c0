"""Jobs that build subject-level outputs from the roster and adverse event records."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.subjects import assembly, cases, persons
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_tables


def flat_input_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report's flat input, including every enrolled subject so that denominators are complete."""
    store = get_output_store(spark, output_dir, "flat-input")
    store.replace(
        assembly.build_flat_input(
            *read_tables(spark, data_dir, "subjects", "ae_records")
        )
    )
    return store.read(assembly.FLAT_INPUT)


def serious_event_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's deaths, serious events and discontinuations, with subject attributes and narrative."""
    return cases.significant_events(
        *read_tables(spark, data_dir, "ae_records", "subjects")
    )


def subject_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON profile for each subject, with their events in chronological order."""
    store = get_output_store(spark, output_dir, "profiles")
    return cases.write_profiles(
        *read_tables(spark, data_dir, "subjects", "ae_records"), store
    )


def repeat_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the enrolments of repeat participants, so that pooled reports can count distinct persons."""
    return persons.link_enrolments(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )
