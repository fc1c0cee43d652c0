"""Tests for the four report tables of a small trial and how individual input changes affect them."""

import csv
import io
import logging

import pytest
from pyspark.sql import functions as F

from cohortwatch import (
    LENIENT_FLAGS,
    CohortFaultError,
    Flag,
    MissingColumnsError,
    create_report,
    limits,
    read_report,
)
from cohortwatch.functions.flags import DEFAULT_FLAGS
from cohortwatch.plans.populations import pool_placebo
from cohortwatch.plans.report import by_study, flag_views, jobs
from cohortwatch.plans.report.counts import compute_report_counts
from cohortwatch.plans.report.summaries import SUBJECT_INCIDENCE, SummaryTables
from cohortwatch.plans.subjects.jobs import flat_input_assembly
from cohortwatch.plans.transfers.parsing import QUARANTINE
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.tables import REPORT_FIELDS, read_table
from tests.comparing import collect_sorted_rows
from tests.inventing import write_tables
from tests.plans import max_fixed_partitions
from tests.small_trial import EXPECTED, TRIAL, printed

COLUMN_TYPES = {"row_id": "bigint", **REPORT_FIELDS}
SECOND_COHORT = {"group_number": "2", "group_label": "5 mg"}


@pytest.fixture
def rows() -> dict[int, dict]:
    """Return the trial's rows as dicts of strings, keyed by ``row_id``, for tests to modify."""
    _, *lines = csv.reader(io.StringIO(TRIAL))
    return {
        int(line[0]): dict(
            zip(COLUMN_TYPES, (None if text in ("", "NA") else text for text in line))
        )
        for line in lines
    }


def create_typed_df(spark, rows):
    raw_df = spark.createDataFrame(
        list(rows), ", ".join(f"{name} string" for name in COLUMN_TYPES)
    )
    return raw_df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in COLUMN_TYPES.items())
    )


def totals(table) -> list[tuple[str, int]]:
    return [(row[0], int(row["All"].split("(")[0])) for row in table.collect()]


def test_creates_report_from_unordered_dataframe_with_raw_headers(spark, rows):
    headers = TRIAL.splitlines()[0].split(",")
    report = create_report(
        create_typed_df(spark, rows.values())
        .toDF(*headers)
        .withColumn("Extra %", F.lit(1))
        .repartition(5)
    )
    assert {name: printed(table) for name, table in report.items()} == EXPECTED
    assert [
        row.line for row in report.lines().orderBy("table_no", "row_no").collect()
    ] == sum(EXPECTED.values(), [])


def test_report_from_csv_round_trips_through_publish(spark, tmp_path):
    (tmp_path / "trial.csv").write_text(TRIAL + "too,short\n")
    report = create_report(tmp_path / "trial.csv")
    assert (
        dict(report["table_4"].dtypes).items()
        >= {"Rnd. ID": "bigint", "Start Date": "date"}.items()
    )
    report.publish(tmp_path / "report")
    assert {
        name: printed(table)
        for name, table in read_report(spark, tmp_path / "report").items()
    } == EXPECTED
    assert collect_sorted_rows(Store(spark, tmp_path / "report").read(QUARANTINE)) == [
        (1, 14, "too_few_fields", "too,short")
    ]


def test_preserves_zero_padded_ids_and_partial_dates(spark, tmp_path):
    (tmp_path / "trial.csv").write_text(
        TRIAL.replace(",104,", ",007,").replace("Rash,2020-03-04", "Rash,2020-03")
    )
    listing = create_report(str(tmp_path / "trial.csv"))["table_4"].collect()
    assert [row["Rnd. ID"] for row in listing] == [
        "007",
        "101",
        "101",
        "101",
        "99",
        "99",
        "201",
        "202",
    ]
    assert listing[4]["Start Date"] == "2020-03"


def test_subject_in_two_cohorts_counts_twice_in_total_but_once_for_term_threshold(
    spark, rows
):
    report = create_report(
        create_typed_df(
            spark, [*rows.values(), rows[1] | SECOND_COHORT, rows[5] | SECOND_COHORT]
        )
    )
    assert totals(report["table_2"]) == [
        ("Number of subjects", 10),
        ("Headache", 3),
        ("Nausea", 2),
    ]


def test_null_subject_id_counts_as_one_subject(spark, rows):
    rows[5]["subject_id"] = None
    expected = [("Number of subjects", 9), ("Headache", 2), ("Nausea", 2), ("Rash", 2)]
    assert (
        totals(create_report(create_typed_df(spark, rows.values()))["table_2"])
        == expected
    )


def test_duplicate_row_increases_event_count_but_not_subject_count(spark, rows):
    report = create_report(create_typed_df(spark, [*rows.values(), rows[3]]))
    assert printed(report["table_2"]) == EXPECTED["table_2"]
    assert totals(report["table_3"]) == [
        ("Number of adverse events", 9),
        ("Headache", 3),
        ("Nausea", 3),
    ]


def test_total_row_is_ranked_like_other_rows(spark, rows):
    overview_df = create_report(create_typed_df(spark, [rows[1], rows[2], rows[3]]))[
        "table_1"
    ]
    assert [item for item, _ in totals(overview_df)][:3] == [
        "Any AE",
        "Any AR",
        "Number of subjects",
    ]


def test_without_placebo_listing_sorts_numerically_and_columns_lexicographically(
    spark, rows
):
    del rows[7], rows[11]
    rows[12]["pt"] = "Cough"
    report = create_report(create_typed_df(spark, rows.values()))
    assert list(dict.fromkeys(row["Group"] for row in report["table_4"].collect())) == [
        "1.5 mg",
        "5 mg",
        "50 mg",
    ]
    assert report["table_1"].columns == ["item", "1.5 mg", "50 mg", "5 mg", "All"]


def test_displayed_columns_break_ties_without_row_ids(spark, rows):
    listing = create_report(create_typed_df(spark, rows.values()).drop("row_id"))[
        "table_4"
    ].collect()
    assert [row["Start Time"] for row in listing[4:6]] == ["08:00:00", "14:00:00"]


def test_term_name_does_not_collide_with_total_row_label(spark, rows):
    rows[3]["pt"] = rows[8]["pt"] = "Number of subjects"
    expected = [("Number of subjects", 8), ("Headache", 2), ("Number of subjects", 2)]
    assert (
        totals(create_report(create_typed_df(spark, rows.values()))["table_2"])
        == expected
    )


def test_only_total_rows_remain_without_common_terms(spark, rows):
    report = create_report(create_typed_df(spark, [rows[4], rows[5], rows[6]]))
    assert totals(report["table_2"]) == [("Number of subjects", 2)]
    assert totals(report["table_3"]) == [("Number of adverse events", 2)]


def test_empty_input_returns_four_empty_tables(spark):
    assert [
        table.count() for table in create_report(create_typed_df(spark, [])).values()
    ] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("min_subjects", "terms"), [(1, ["Headache", "Nausea", "Rash", "Sepsis"]), (3, [])]
)
def test_term_threshold_counts_distinct_subjects(spark, rows, min_subjects, terms):
    report = create_report(
        create_typed_df(spark, [*rows.values(), rows[1] | SECOND_COHORT]),
        min_subjects=min_subjects,
    )
    assert [term for term, _ in totals(report["table_2"])] == [
        "Number of subjects",
        *terms,
    ]


def test_supports_custom_flags(spark, rows):
    flags = [
        LENIENT_FLAGS[0],
        Flag("any_severe", "Any severe AE", "severity_label = 'Severe'"),
    ]
    records_df = create_typed_df(spark, rows.values())
    expected = [("Number of subjects", 8), ("Any AE", 5), ("Any severe AE", 2)]
    assert totals(create_report(records_df, flags=flags)["table_1"]) == expected
    comparison_df = flag_views.compare_rules(records_df, flags).where("cohort = 'All'")
    assert collect_sorted_rows(comparison_df) == [
        ("any_ae", "All", 4, 5, 8),
        ("any_severe", "All", None, 2, 8),
    ]


def test_flag_can_reference_custom_column(spark, rows):
    records_df = create_typed_df(spark, rows.values()).withColumn(
        "In Hospital", F.col("row_id") == 9
    )
    report = create_report(
        records_df, flags=[Flag("any_stay", "Any stay", "in_hospital")]
    )
    assert totals(report["table_1"]) == [("Number of subjects", 8), ("Any stay", 1)]


@pytest.mark.parametrize(
    ("row", "change", "named"),
    [
        (1, {"group_label": "1.5mg"}, "key '1' has several labels"),
        (12, {"group_label": "5 mg"}, "label '5 mg' has several keys"),
        (12, {"group_number": "0"}, "key '0' has several labels"),
        (12, {"group_number": None}, "key null with label '50 mg'"),
        (1, {"group_label": None}, "key '1' with label null"),
        (12, {"group_label": "All"}, "key '10' with label 'All'"),
    ],
)
def test_cohort_faults_raise_descriptive_error_and_block_publishing(
    spark, rows, store, row, change, named
):
    rows[row] |= change
    report = create_report(create_typed_df(spark, rows.values()))
    with pytest.raises(CohortFaultError, match=named):
        report.publish(store.path)
    with pytest.raises(CohortFaultError, match=named):
        report["table_1"]
    assert store.is_empty()


def test_cohort_labels_are_case_sensitive_and_allow_special_characters(
    spark, rows, store
):
    labels = ["ALL", "PT", "pt", "Row_No", "5 mU", "5 MU", "5 mu (7)", "a.b `c`"]
    cohorts = [
        rows[1] | {"group_number": str(i), "group_label": label, "subject_id": label}
        for i, label in enumerate(labels)
    ]
    report = create_report(create_typed_df(spark, cohorts))
    report.publish(store.path)
    tables = read_report(spark, store.path)
    assert (
        tables["table_2"].columns == report["table_2"].columns == ["pt", *labels, "All"]
    )
    assert sum(map(printed, tables.values()), []) == [
        row.line for row in sorted(report.lines().collect())
    ]


def test_publishes_more_than_1000_cohorts(spark, rows, store):
    keys = sorted(map(str, range(1, 1002)))
    cohorts = [
        rows[1] | {"group_number": key, "group_label": f"{key} mg", "subject_id": key}
        for key in keys
    ]
    create_report(create_typed_df(spark, [*cohorts, cohorts[-1]])).publish(store.path)
    tables = read_report(spark, store.path)
    assert tables["table_1"].columns == ["item", *(f"{key} mg" for key in keys), "All"]
    assert tables["table_3"].first()[-3:] == (
        " 1  (100%)",
        " 2  (100%)",
        "1002  (100%)",
    )
    assert tables["table_4"].count() == 1002


def test_large_data_code_paths_publish_same_tables(spark, rows, store, tight_limits):
    create_report(create_typed_df(spark, rows.values())).publish(store.path)
    assert {
        name: printed(table) for name, table in read_report(spark, store.path).items()
    } == EXPECTED


def test_cohort_fault_error_truncates_message_but_retains_all_faults(spark, rows):
    unlabelled_rows = [
        rows[1] | {"group_number": str(key), "group_label": None} for key in range(130)
    ]
    with pytest.raises(
        CohortFaultError, match=r"Faults \(130\): .*; and 30 more$"
    ) as exc_info:
        create_report(create_typed_df(spark, unlabelled_rows))["table_1"]
    assert exc_info.value.table.count() == 130


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [(jobs.ae_overview, 1), (jobs.ae_report, 3), (jobs.ae_report_by_study, 2)],
)
def test_jobs_avoid_redundant_scans(spark, rows, tmp_path, rows_read, job, n_scans):
    replicated_df = create_typed_df(spark, rows.values()).selectExpr(
        "*", "1L AS study_id", "explode(sequence(1, 500)) AS copy"
    )
    replicated_df.coalesce(1).write.parquet(f"{tmp_path}/ae_records.parquet")
    rows_read()
    job(spark, str(tmp_path)).collect()
    assert rows_read().count(500 * len(rows)) == n_scans


def test_error_lists_all_missing_columns(spark, rows, tmp_path):
    with pytest.raises(MissingColumnsError, match="end_time, sae$"):
        create_report(create_typed_df(spark, rows.values()).drop("sae", "end_time"))
    (tmp_path / "trial.csv").write_text(
        TRIAL.replace("SAE", "Serious").replace("End Time", "Until")
    )
    with pytest.raises(MissingColumnsError, match="end_time, sae$"):
        create_report(tmp_path / "trial.csv")


@pytest.mark.parametrize("source", [42, None, ["trial.csv"]])
def test_rejects_unsupported_source_types(source):
    with pytest.raises(TypeError):
        create_report(source)


def test_rerun_overwrites_report_only_on_success(spark, rows, store):
    create_report(create_typed_df(spark, [rows[1]])).publish(store.path)
    create_report(create_typed_df(spark, rows.values())).publish(store.path)
    failing_report = create_report(create_typed_df(spark, [rows[2]]))
    failing_report.quarantine = spark.range(1).select(
        F.raise_error("made-up failure").cast("string").alias("reason")
    )
    with pytest.raises(Exception, match="made-up failure"):
        failing_report.publish(store.path)
    assert {
        name: printed(table) for name, table in read_report(spark, store.path).items()
    } == EXPECTED


def test_single_table_job_writes_wide_table(spark, rows, tmp_path, store):
    data_dir = write_tables(
        tmp_path,
        {
            "ae_records": [
                row.asDict() for row in create_typed_df(spark, rows.values()).collect()
            ]
        },
    )
    jobs.ae_event_frequency(spark, data_dir, store.path)
    assert printed(store.read(Table("table_3")).drop("row_no")) == EXPECTED["table_3"]
    jobs.ae_listing(spark, data_dir, store.path)
    assert (
        printed(store.read(Table("table_4")).orderBy("row_no").drop("row_no"))
        == EXPECTED["table_4"]
    )


def test_cohort_fault_skips_only_wide_table(spark, awkward_dir, store, caplog):
    with caplog.at_level(logging.WARNING):
        assert jobs.ae_overview(spark, awkward_dir, store.path).count() > 0
    assert "cohort key null with label '1.5 mg'" in caplog.text
    assert store.is_empty()
    faults = Store(spark, f"{store.path}/faults").read(jobs.FAULTS).collect()
    assert f"Faults ({len(faults)})" in caplog.text and all(
        fault.message in caplog.text for fault in faults
    )


def test_assembled_input_counts_each_enrolled_subject_once(spark, sample_dir):
    summaries = create_report(flat_input_assembly(spark, sample_dir)).summaries
    n_subjects = (
        summaries.cells()
        .where("table_no = 1 AND is_total AND cohort = 'All'")
        .first()
        .n
    )
    subjects_df = read_table(spark, sample_dir, "subjects")
    assert (
        n_subjects
        == subjects_df.where(
            "group_number IS NOT NULL OR lower(treatment_assignment) = 'placebo'"
        ).count()
    )


def test_counts_are_consistent_across_tables(spark, awkward_dir):
    report = create_report(read_table(spark, awkward_dir, "ae_records"))
    cells = report.summaries.cells().toPandas()
    counts = cells.pivot(
        index=["table_no", "is_total", "item"], columns="cohort", values="n"
    ).sort_index()
    subjects = counts.xs((2, False))
    events = counts.xs((3, False))
    assert counts["All"].equals(counts.drop(columns="All").sum(axis=1))
    assert subjects.index.equals(events.index)
    assert (subjects <= events).all(axis=None) and (
        subjects <= counts.xs((2, True)).iloc[0]
    ).all(axis=None)
    assert report["table_4"].count() == counts.xs((3, True))["All"].item()


def test_wide_table_raises_when_grouped_by_study(spark, awkward_dir):
    with pytest.raises(ValueError, match="no single wide table"):
        SummaryTables(
            read_table(spark, awkward_dir, "ae_records"), by=["study_id"]
        ).wide(SUBJECT_INCIDENCE)


def test_interrupted_report_by_study_resumes_without_duplicates(
    spark, awkward_dir, store, monkeypatch
):
    expected = collect_sorted_rows(jobs.ae_report_by_study(spark, awkward_dir))

    def fail_after_commit(self, tables, label, original_add=Store.add):
        original_add(self, tables, label)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "add", fail_after_commit)
        jobs.ae_report_by_study(spark, awkward_dir, store.path, records_per_commit=250)
    assert 0 < store.read(by_study.RESULTS).count() < len(expected)

    jobs.ae_report_by_study(spark, awkward_dir, store.path)
    jobs.ae_report_by_study(spark, awkward_dir, store.path)
    assert len(store.commits()) == 2
    assert collect_sorted_rows(store.read(by_study.RESULTS)) == expected
    assert collect_sorted_rows(by_study.read_study(store, 3)) == [
        row for row in expected if row[0] == 3
    ]


def test_large_input_is_aggregated_in_bounded_tasks_with_same_counts(
    spark, awkward_dir, configure
):
    records_df = pool_placebo(spark.read.parquet(f"{awkward_dir}/ae_records.parquet"))
    expected = collect_sorted_rows(
        compute_report_counts(records_df, [], DEFAULT_FLAGS, with_terms=True)
    )
    configure(
        {
            limits.MAX_BROADCAST_BYTES.setting: "0",
            limits.ROWS_PER_TASK.setting: "20",
            limits.MAX_GROUP_ROWS.setting: "10",
        }
    )

    counts_df = compute_report_counts(records_df, [], DEFAULT_FLAGS, with_terms=True)

    assert max_fixed_partitions(counts_df, "subject_id") >= records_df.count() / 20
    assert collect_sorted_rows(counts_df) == expected
