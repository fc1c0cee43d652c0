"""Bootstrap confidence intervals for each cohort's mean number of events per subject.

Sampling subjects with replacement is equivalent to a multinomial draw from the histogram of their event
counts. A cohort with E events has at most sqrt(2E) + 1 distinct counts, so once Spark has built the
histogram, resampling is cheap regardless of the number of subjects.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.plans.populations import filter_cohort_members

_RESULT_SCHEMA = "cohort string, n_subjects bigint, mean_events double, ci_low double, ci_high double"


def event_burden(
    records: DataFrame, n_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Return each cohort's ``mean_events`` per subject with a non-null ID, and its 95% percentile interval."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def bootstrap_cohort(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("n_events")
        cohort = histogram["cohort"].iloc[0]
        event_counts = histogram["n_events"].to_numpy(float)
        frequencies = histogram["count"].to_numpy()
        n_subjects = frequencies.sum()
        rng = np.random.default_rng([seed, zlib.crc32(cohort.encode())])
        means = [
            rng.multinomial(n_subjects, frequencies / n_subjects)
            @ event_counts
            / n_subjects
            for _ in range(n_resamples)
        ]
        ci_low, ci_high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        return pd.DataFrame(
            [
                (
                    cohort,
                    n_subjects,
                    frequencies @ event_counts / n_subjects,
                    ci_low,
                    ci_high,
                )
            ]
        )

    by_subject = (
        filter_cohort_members(records)
        .where("subject_id IS NOT NULL")
        .groupBy("cohort", "subject_id")
    )
    histograms = (
        by_subject.agg(F.count("pt").alias("n_events"))
        .groupBy("cohort", "n_events")
        .count()
    )
    return histograms.groupBy("cohort").applyInPandas(bootstrap_cohort, _RESULT_SCHEMA)
