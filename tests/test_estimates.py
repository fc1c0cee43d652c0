"""Check that sketches, bootstrap resampling and sampling stay within their stated error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortwatch.catalog import load_sql
from cohortwatch.plans.estimates import bootstrap, jobs, sketches
from cohortwatch.plans.quality.jobs import audit_sample
from cohortwatch.plans.quality.sites import sample_for_source_verification
from cohortwatch.sources.tables import read_table, read_tables
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.inventing import make_records_df


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_pooled_subject_counts(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """SELECT compound, pt, count(*), count(DISTINCT [subject_id]) FROM ae_records JOIN studies USING (study_id)
        WHERE pt IS NOT NULL GROUP BY pt, ROLLUP (compound)""",
    )
    actual = {
        row[:3]: row.approx_subjects
        for row in jobs.approx_subject_incidence(spark, data_dir).collect()
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in expected}, rel=0.03)


def test_delay_quantiles(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """SELECT compound, sae IS NOT DISTINCT FROM 'Yes',
            list_sort(list(floor((epoch_us(entered_at) - epoch_us(start_date::TIMESTAMP)) / 1e6)::BIGINT))
        FROM ae_records JOIN studies USING (study_id) WHERE pt IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in jobs.approx_entry_delay_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for compound, is_serious, delays in expected:
        row, n = actual[compound, is_serious], len(delays)
        assert row.n_events == n
        for name, quantile in sketches.DELAY_QUANTILES.items():
            min_rank = bisect.bisect_left(delays, row[name]) + 1
            max_rank = bisect.bisect_right(delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1) <= quantile * n <= max_rank + (0.002 * n + 1)
            )


def assert_frequent(estimates: dict[str, int], exact_counts: dict[str, int]) -> None:
    threshold = sum(exact_counts.values()) / 1000
    assert (
        estimates.keys()
        >= {wording for wording, count in exact_counts.items() if count >= threshold}
        != set()
    )
    for wording, estimate in estimates.items():
        assert (
            exact_counts[wording] >= threshold / 2
            and abs(estimate - exact_counts[wording]) <= threshold / 4
        )


def test_frequent_wordings(spark, data_dir):
    sql = "SELECT lower(trim(reported_term, ' ')) AS wording, count(*) FROM ae_records WHERE wording <> '' GROUP BY ALL"
    assert_frequent(
        dict(jobs.approx_frequent_wordings(spark, data_dir).collect()),
        dict(query_exact_rows(data_dir, sql)),
    )


def test_frequent_wordings_at_threshold_with_long_tail(spark):
    wording_expr = "CASE WHEN id % 1000 < 300 THEN id % 1000 WHEN id % 1000 < 400 THEN -(id % 3000) ELSE id + 1000 END"
    records_df = spark.range(0, 1_000_000, 1, 40).selectExpr(
        f"string({wording_expr}) AS reported_term"
    )
    exact_counts = Counter(records_df.toArrow()["reported_term"].to_pylist())
    assert_frequent(
        dict(sketches.find_frequent_wordings(records_df).collect()), exact_counts
    )


def test_bootstrap_intervals_match_exact_resampling_distribution(spark, data_dir):
    per_subject_sql = f"""SELECT cohort, count(pt) AS n FROM ({load_sql("cohort_records")})
        WHERE subject_id IS NOT NULL GROUP BY cohort, subject_id"""
    counts_by_cohort = dict(
        query_exact_rows(
            data_dir, f"SELECT cohort, list(n) FROM ({per_subject_sql}) GROUP BY cohort"
        )
    )
    actual = jobs.bootstrap_event_burden(spark, data_dir).collect()
    assert {row.cohort for row in actual} == counts_by_cohort.keys()
    for row in actual:
        counts = np.array(counts_by_cohort[row.cohort])
        n_subjects = len(counts)
        fft_size = 2 ** int(len(counts) * counts.max() + 1).bit_length()
        assert (row.n_subjects, row.mean_events) == (
            n_subjects,
            pytest.approx(counts.mean()),
        )
        sum_pmf = np.fft.irfft(
            np.fft.rfft(np.bincount(counts) / n_subjects, fft_size) ** n_subjects,
            fft_size,
        )
        quantiles = (
            np.searchsorted(np.cumsum(sum_pmf), [0.01, 0.04, 0.96, 0.99]) / n_subjects
        )
        assert (
            quantiles[0] <= row.ci_low <= quantiles[1]
            and quantiles[2] <= row.ci_high <= quantiles[3]
        )


def test_bootstrap_depends_on_seed_not_partitioning(spark, sample_dir):
    records_df = read_table(spark, sample_dir, "ae_records")
    baseline = collect_sorted_rows(bootstrap.event_burden(records_df, seed=1))
    assert baseline == collect_sorted_rows(
        bootstrap.event_burden(records_df.repartition(7), seed=1)
    )
    assert baseline != collect_sorted_rows(bootstrap.event_burden(records_df, seed=2))


@pytest.mark.usefixtures("either_route")
def test_audit_sample_includes_all_serious_subjects_and_ten_percent_of_others(
    spark, awkward_dir, awkward_tables
):
    serious = {
        record["subject_id"]
        for record in awkward_tables["ae_records"]
        if record["sae"] == "Yes"
    }
    enrolled = defaultdict(set)
    sampled = defaultdict(list)
    for subject in awkward_tables["subjects"]:
        enrolled[subject["study_id"], subject["site_id"]].add(subject["subject_id"])
    for row in audit_sample(spark, awkward_dir).collect():
        sampled[row.study_id, row.site_id].append(row)
    assert sampled.keys() == enrolled.keys()
    for site, subjects in enrolled.items():
        random_sample = {
            row.subject_id for row in sampled[site] if row.reason == "random"
        }
        assert {
            row.subject_id for row in sampled[site] if row.reason == "serious"
        } == subjects & serious
        assert random_sample <= subjects - serious and len(random_sample) == math.ceil(
            len(subjects - serious) / 10
        )
        assert sum(row.weight for row in sampled[site]) == pytest.approx(len(subjects))


def test_audit_sample_depends_on_seed_not_partitioning(spark, sample_dir, request):
    subjects_df, records_df = read_tables(spark, sample_dir, "subjects", "ae_records")
    baseline = collect_sorted_rows(
        sample_for_source_verification(subjects_df, records_df, seed=1)
    )
    assert baseline != collect_sorted_rows(
        sample_for_source_verification(subjects_df, records_df, seed=2)
    )
    request.getfixturevalue("tight_limits")
    assert baseline == collect_sorted_rows(
        sample_for_source_verification(
            subjects_df.repartition(7), records_df.repartition(3), seed=1
        )
    )


def test_audit_sample_is_uniform_across_roster_positions(spark):
    subjects_df = spark.range(40_000).selectExpr(
        "string(id) AS subject_id", "1L AS study_id", "id DIV 20 AS site_id"
    )
    sampled = sample_for_source_verification(
        subjects_df, make_records_df(spark, [])
    ).collect()
    position_counts = Counter(int(row.subject_id) % 20 for row in sampled)
    assert len(position_counts) == 20 and all(
        150 < count < 250 for count in position_counts.values()
    )
