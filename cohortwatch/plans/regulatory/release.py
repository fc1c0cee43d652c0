"""De-identified subject-level data for external researchers, k-anonymized on age, sex and study."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import alias_columns
from cohortwatch.functions.subjects import normalized_sex
from cohortwatch.operators.anonymity import (
    assign_pseudonymous_ids,
    min_anonymity_set_sizes,
    suppress_small_groups,
)
from cohortwatch.plans.subjects.assembly import join_events
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import stage

RELEASE = Table("release")
REIDENTIFICATION_KEY = Table("key")

MIN_GROUP_SUBJECTS = 5
TOP_AGE_BAND_START = 80

CONFIDENTIAL_COLUMNS = ("subject_id", "row_id")

# In combination, these columns could identify a subject. They are suppressed in this order.
_QUASI_IDENTIFIERS = ("age_band", "sex", "study_id")
_CODED_VALUE_COLUMNS = (
    "outcome",
    "severity_label",
    "causality_coded",
    "aesi",
    "sae",
    "discontinuation",
)

# Background knowledge that an attacker, such as a neighbour, site staff or a family doctor, may have.
ATTACKER_PROFILES = {
    "demographics": _QUASI_IDENTIFIERS,
    "cohort": (*_QUASI_IDENTIFIERS, "group_label", "treatment_assignment"),
    "term": (*_QUASI_IDENTIFIERS, "pt"),
    "cohort and term": (
        *_QUASI_IDENTIFIERS,
        "group_label",
        "treatment_assignment",
        "pt",
    ),
}


@dataclass(frozen=True)
class Release:
    """Release ``rows``, still including ``CONFIDENTIAL_COLUMNS``, and the ``key`` from subject to ``release_no``."""

    rows: DataFrame
    key: DataFrame

    def publish(self, public_store: Store, private_store: Store) -> None:
        """Write ``REIDENTIFICATION_KEY`` and then ``RELEASE``, sorted so that row order leaks no information."""
        if f"{private_store.path}/".startswith(f"{public_store.path}/"):
            raise ValueError("The key must not be stored within the release.")
        private_store.replace({REIDENTIFICATION_KEY: self.key})
        # row_id is only a tiebreaker, so the sort can split rows that are identical in all released columns.
        sorted_rows = self.rows.orderBy(
            *self.rows.drop(*CONFIDENTIAL_COLUMNS).columns, "row_id"
        )
        public_store.replace({RELEASE: sorted_rows.drop(*CONFIDENTIAL_COLUMNS)})


def deidentify(
    subjects: DataFrame,
    records: DataFrame,
    seed: str,
    min_subjects: int = MIN_GROUP_SUBJECTS,
) -> Release:
    """Build a de-identified release with one row per event of an enrolled subject, and one per event-free subject.

    Subjects get pseudonymous ids in an order determined by the secret ``seed``. Dates become days since the first
    dose, and ages become ten-year bands, top-coded at 80. Where fewer than ``min_subjects`` share an age band, sex and
    study, the age band is suppressed first, then the sex, then the study.
    """
    if not seed:
        raise ValueError("The seed must not be empty.")
    age_band = (
        F.when(F.col("age") >= TOP_AGE_BAND_START, TOP_AGE_BAND_START)
        .otherwise(F.floor(F.col("age") / 10) * 10)
        .try_cast("int")
    )
    roster = subjects.withColumns({"sex": normalized_sex(), "age_band": age_band})
    roster = roster.select(
        "subject_id",
        *_QUASI_IDENTIFIERS,
        "group_label",
        "treatment_assignment",
        "first_dose_date",
    )
    pseudonymized = assign_pseudonymous_ids(roster, "subject_id", seed, "release_no")
    release_rows = join_events(
        stage(suppress_small_groups(pseudonymized, _QUASI_IDENTIFIERS, min_subjects)),
        records,
    ).selectExpr(
        *(
            *CONFIDENTIAL_COLUMNS,
            "release_no",
            "study_id",
            "sex",
            "age_band",
            "group_label",
            "treatment_assignment",
            "pt",
        ),
        "datediff(start_date, first_dose_date) AS days_to_start",
        "datediff(end_date, first_dose_date) AS days_to_end",
        *_CODED_VALUE_COLUMNS,
    )
    return Release(
        stage(release_rows), pseudonymized.select("subject_id", "release_no")
    )


def disclosure_risks(
    release_rows: DataFrame,
    attacker_profiles: Mapping[str, Sequence[str]] = ATTACKER_PROFILES,
    min_subjects: int = MIN_GROUP_SUBJECTS,
) -> DataFrame:
    """Compute the re-identification risk of a ``RELEASE`` per study and attacker profile (``knows``).

    The attacker is assumed to know a subject's most identifying row; a null term means knowing there was no event.
    ``n_exposed`` counts subjects in anonymity sets smaller than ``min_subjects``, and ``n_unique`` those in sets of one.
    ``mean_risk`` is the mean probability of a correct guess within the set. Suppressed studies share a null id.
    """
    anonymity_set_size = F.col("crowd")
    risk_metrics = {
        "n_subjects": F.count("*"),
        "n_exposed": F.count_if(anonymity_set_size < min_subjects),
        "n_unique": F.count_if(anonymity_set_size == 1),
        "least_crowd": F.min(anonymity_set_size),
        "mean_risk": F.avg(1 / anonymity_set_size),
    }
    min_set_sizes = min_anonymity_set_sizes(
        release_rows, ["study_id", "release_no"], attacker_profiles
    )
    return min_set_sizes.groupBy("study_id", "knows").agg(*alias_columns(risk_metrics))


def seed_from_roster(subjects: DataFrame) -> str:
    """Derive a deterministic seed that can only be reproduced from the full confidential roster."""
    digest = F.sha2(F.to_json(F.struct(*sorted(subjects.columns))), 256)
    digest_chunks = (
        F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
        for start in range(1, 61, 15)
    )
    return repr(tuple(subjects.agg(*map(F.bit_xor, digest_chunks)).first()))
