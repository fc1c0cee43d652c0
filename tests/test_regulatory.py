"""Test regulatory reports and research data releases on handwritten cases. Subjects, events and seeds are synthetic."""

import hmac
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.operators.anonymity import (
    assign_pseudonymous_ids,
    suppress_small_groups,
)
from cohortwatch.plans.regulatory import (
    annual,
    expedited,
    integrated,
    release,
    submission,
)
from cohortwatch.plans.subjects.assembly import UNENROLLED
from cohortwatch.plans.transfers.validation import REJECTIONS
from cohortwatch.sources.store import Store
from cohortwatch.sources.tables import REPORT_COLUMNS, read_table, read_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.inventing import MIDNIGHT, csv_line, day, write_tables

SEED = "a made-up seed"


def build_numbered_rows(rows: list[dict], id_column: str, **defaults) -> list[dict]:
    return [{id_column: i, **defaults, **row} for i, row in enumerate(rows, start=1)]


def test_release_suppresses_small_groups_and_excludes_ids_and_seed(
    spark, sample_dir, store
):
    result = JOBS["deidentified_data_release"](spark, sample_dir, store.path, seed=SEED)

    assert_matches_sql(
        result.drop("release_no"), load_sql("released_values"), sample_dir
    )
    released = store.read(release.RELEASE)
    id_mapping = Store(spark, f"{store.path}-key").read(release.REIDENTIFICATION_KEY)
    assert collect_sorted_rows(released) == collect_sorted_rows(
        result.drop("subject_id", "row_id")
    )
    assert collect_sorted_rows(id_mapping) == collect_sorted_rows(
        result.select("subject_id", "release_no").distinct()
    )
    groups = (
        released.groupBy("study_id", "sex", "age_band")
        .agg(F.count_distinct("release_no"))
        .collect()
    )
    assert all(
        size >= 5
        for *quasi_identifiers, size in groups
        if quasi_identifiers != [None] * 3
    )

    pseudonyms = [pseudonym for _, pseudonym in sorted(id_mapping.collect())]
    assert sorted(pseudonyms) == list(range(1, len(pseudonyms) + 1))
    assert abs(np.corrcoef(pseudonyms, sorted(pseudonyms))[0, 1]) < 0.06
    assert not any(
        SEED.encode() in file.read_bytes()
        for file in Path(store.path).parent.rglob("*")
        if file.is_file()
    )
    for file in Path(store.path).rglob("part-*.parquet"):
        file_pseudonyms = pq.read_table(file)["release_no"].to_pylist()
        assert file_pseudonyms == sorted(file_pseudonyms)


def test_release_matches_sql_on_edge_cases(spark, awkward_dir, tight_limits):
    result = JOBS["deidentified_data_release"](spark, awkward_dir)
    assert_matches_sql(
        result.drop("release_no"), load_sql("released_values"), awkward_dir
    )


@pytest.mark.parametrize(("seed", "partitions"), [(SEED, 1), (SEED, 7), ("é" * 50, 3)])
def test_pseudonymous_ids_match_hmac_rank_regardless_of_partitioning(
    spark, seed, partitions
):
    ids = sorted(
        map(str, range(300)),
        key=lambda id_: hmac.digest(seed.encode(), id_.encode(), "sha256"),
    )
    df = spark.range(300).selectExpr("string(id) AS id").repartition(partitions)
    assert dict(assign_pseudonymous_ids(df, "id", seed, "number").collect()) == {
        id_: rank for rank, id_ in enumerate(ids, start=1)
    }


def test_default_seed_depends_on_roster_content_not_row_order(spark, awkward_dir):
    subjects = read_table(spark, awkward_dir, "subjects")
    rosters = (
        subjects,
        subjects.repartition(5),
        subjects.withColumn("site_id", F.col("site_id") + 1),
    )
    original_seed, repartitioned_seed, modified_seed = map(
        release.seed_from_roster, rosters
    )
    assert original_seed == repartitioned_seed != modified_seed


def test_suppression_keeps_next_column_when_merged_group_meets_threshold(spark):
    group_sizes = {(1, "F"): 5, (2, "F"): 3, (3, "F"): 1, (None, "F"): 1, (1, "M"): 4}
    df = spark.createDataFrame(
        list(Counter(group_sizes).elements()), "band int, sex string"
    )
    actual = Counter(collect_sorted_rows(suppress_small_groups(df, ["band", "sex"], 5)))
    assert actual == {(1, "F"): 5, (None, "F"): 5, (None, None): 4}


def test_publish_rejects_key_path_inside_release(spark, store):
    with pytest.raises(ValueError, match="within the release"):
        release.Release(spark.range(1), spark.range(1)).publish(
            store, Store(spark, f"{store.path}/key")
        )


def test_annual_update_handles_leap_day_early_cases_empty_years_and_null_terms(
    spark, tmp_path, store
):
    entries = [
        ("Rash", datetime(2019, 1, 1), None),
        ("Rash", datetime(2021, 2, 27, 23, 59, 59), "Placebo"),
        (None, datetime(2021, 2, 28), "Active"),
        ("Rash", datetime(2024, 2, 28), "Active"),
        ("Fall", datetime(2024, 2, 29), "placebo"),
    ]
    records = [
        dict(zip(("pt", "entered_at", "treatment_assignment"), entry))
        for entry in entries
    ]
    records += [
        records[0] | overrides
        for overrides in ({"sae": "yes"}, {"study_id": 3}, {"study_id": 404})
    ]
    studies = [
        ("A", date(2020, 6, 1)),
        ("A", date(2020, 2, 29)),
        ("never opened", None),
    ]
    doses = [
        (date(2018, 1, 1), "Placebo"),
        (date(2022, 2, 28), None),
        (date(2025, 2, 28), None),
        (None, None),
    ]
    tables = {
        "ae_records": build_numbered_rows(records, "row_id", study_id=1, sae="Yes"),
        "studies": build_numbered_rows(
            [{"compound": name, "opened_on": opened} for name, opened in studies],
            "study_id",
        ),
        "subjects": [
            {"study_id": 2, "first_dose_date": first_dose, "treatment_assignment": arm}
            for first_dose, arm in doses
        ],
    }

    update = JOBS["annual_safety_update"](
        spark, write_tables(tmp_path, tables), store.path
    )

    assert collect_sorted_rows(
        update.select(
            "year_no", "year_start", "active_dosed", "placebo_dosed"
        ).distinct()
    ) == [
        *[
            (1, date(2020, 2, 29), 0, 1),
            (2, date(2021, 2, 28), 0, 1),
            (3, date(2022, 2, 28), 1, 1),
        ],
        *[(4, date(2023, 2, 28), 1, 1), (5, date(2024, 2, 29), 1, 1)],
    ]
    assert collect_sorted_rows(
        update.select("pt", "year_no", "n_new", "active_cases", "placebo_cases")
    ) == [
        *[
            ("Fall", 5, 1, 0, 1),
            ("Rash", 1, 2, 1, 1),
            ("Rash", 2, 0, 1, 1),
            ("Rash", 3, 0, 1, 1),
            ("Rash", 4, 1, 2, 1),
        ],
        *[
            ("Rash", 5, 0, 2, 1),
            (None, 2, 1, 1, 0),
            (None, 3, 0, 1, 0),
            (None, 4, 0, 1, 0),
            (None, 5, 0, 1, 0),
        ],
    ]
    case_listing = store.read(annual.CASES).select("compound", "year_no", "row_id")
    assert collect_sorted_rows(case_listing) == [
        ("A", 1, 1),
        ("A", 1, 2),
        ("A", 2, 3),
        ("A", 4, 4),
        ("A", 5, 5),
    ]


def test_expedited_reports_track_initial_follow_up_withdrawal_and_resubmission(
    spark, tmp_path, store
):
    case = {
        "row_id": 1,
        "study_id": 1,
        "pt": "Fall",
        "sae": "Yes",
        "causality_coded": "Related",
    }
    fatal_case = case | {"outcome": "Fatal"}
    versions = [
        case,
        fatal_case,
        {"row_id": 1, "study_id": 2, "change_kind": "delete"},
        fatal_case,
    ]
    versions.append(fatal_case | {"treatment_assignment": "PLACEBO", "pt": "Other"})
    changes = build_numbered_rows(
        versions,
        "change_id",
        change_kind="update",
        changed_at=datetime(2020, 3, 11, 23),
    )
    data_dir = write_tables(
        tmp_path,
        {"ae_records": [case | {"entered_at": MIDNIGHT}], "ae_changes": changes * 2},
    )
    for _ in range(2):
        JOBS["expedited_case_reports"](spark, data_dir, store.path)

    stored = store.read(expedited.CASE_REPORTS)
    assert (
        set(REPORT_COLUMNS) < set(stored.columns)
        and collect_sorted_rows(stored.select("study_id", "pt")) == [(1, "Fall")] * 5
    )
    assert collect_sorted_rows(
        stored.select(
            "report_no", "version_no", "report_kind", "changed_columns", "due_date"
        )
    ) == [
        *[(1, 1, "initial", None, day(15)), (2, 3, "follow_up", "outcome", day(25))],
        *[
            (3, 4, "withdrawal", None, day(25)),
            (4, 5, "initial", None, day(17)),
            (5, 6, "withdrawal", None, day(25)),
        ],
    ]


def test_integrated_summary_pools_recodes_and_publishes_atomically(
    spark, tmp_path, store, monkeypatch
):
    defaults = {"subject_id": "a", "group_number": 1, "group_label": "low"}
    in_house = [{"pt": "Old"}, {"pt": "New"}, {"pt": "New", "subject_id": "gone"}]
    in_house += [{"subject_id": None, "group_label": "All"}]
    in_house += [
        {"pt": "Rare"},
        {"pt": "Rare", "treatment_assignment": "placebo"},
        {"pt": "Rare", "group_label": None},
    ]
    transferred = [
        {"pt": "Superseded"},
        {"pt": "Old"},
        {"pt": "Refused", "group_number": None},
    ]
    transfer = {
        "trial_code": "1",
        "received_at": MIDNIGHT,
        "header_text": csv_line(REPORT_COLUMNS),
    }
    lines = [
        {"line_text": csv_line(map((defaults | row).get, REPORT_COLUMNS))}
        for row in transferred
    ]
    tables = {
        "ae_records": build_numbered_rows(in_house, "row_id", study_id=1, **defaults),
        "ae_changes": [
            {"change_id": 1, "change_kind": "delete", "row_id": 3, "study_id": 1}
        ],
        "csv_files": build_numbered_rows([transfer] * 3, "file_id"),
        "csv_lines": build_numbered_rows(
            build_numbered_rows(lines, "file_id"), "line_id"
        ),
        "term_dictionary": [{"pt": "Old", "replaced_by": "New"}, {"pt": "New"}],
    }
    data_dir = write_tables(tmp_path, tables)
    JOBS["integrated_safety_summary"](spark, data_dir, store.path)
    monkeypatch.setattr(
        integrated,
        "term_table",
        lambda df: df.select(F.raise_error("made-up stop").cast("int")),
    )
    with pytest.raises(Exception, match="made-up stop"):
        JOBS["integrated_safety_summary"](spark, data_dir, store.path)

    assert collect_sorted_rows(store.read(integrated.TERM_TABLE)) == [
        *[
            ("New", "All", 0, 0, 0, 0, 1),
            ("New", "Placebo", 0, 0, 0, 0, 1),
            ("New", "low", 3, 2, 2, 1, 2),
        ]
    ]
    pooled = store.read(integrated.POOLED_RECORDS)
    assert pooled.count() == 7 and collect_sorted_rows(
        store.read(REJECTIONS).select("file_id")
    ) == [(3,)]
    assert collect_sorted_rows(
        pooled.where("pt = 'New'").select("source", "trial", "original_pt")
    ) == [
        *[("in_house", "1", "New"), ("in_house", "1", "Old"), ("transfer", "1", "Old")]
    ]


def test_submission_derives_sequence_numbers_dates_and_flags(spark, tmp_path, store):
    onsets = [
        ("Rash", -1, "08:00:00"),
        ("Itch", 0, "09:00:00"),
        ("Rash", 0, "24:00:00"),
        ("Rash", 36, None),
    ]
    records = [
        {"pt": term, "start_date": day(offset), "start_time": time}
        for term, offset, time in onsets
    ]
    records += [
        {"pt": "Odd", "start_time": "09:00:00"},
        {},
        *({"pt": "Rash", "subject_id": id_} for id_ in (None, "A")),
    ]
    tables = {
        "ae_records": build_numbered_rows(
            records, "row_id", study_id=1, subject_id="a"
        ),
        "subjects": [
            {"subject_id": "a", "first_dose_date": day(0), "last_dose_date": day(5)}
        ],
        "term_dictionary": [
            {"pt": term, "organ_class": "Skin"} for term in ("Rash", "Itch")
        ],
    }
    JOBS["submission_event_dataset"](spark, write_tables(tmp_path, tables), store.path)

    stored = store.read(submission.ANALYSIS_EVENTS).drop(
        "study_id", "subject_id", "pt", "ended", "end_day"
    )
    assert collect_sorted_rows(stored) == [
        (1, 1, "Skin", "2020-02-29T08:00:00", -1, False, False, False, False),
        (2, 3, "Skin", "2020-03-01T09:00:00", 1, True, False, False, True),
        (3, 2, "Skin", "2020-03-01", 1, True, True, True, True),
        (4, 4, "Skin", "2020-04-06", 37, False, False, False, False),
        (5, 5, "Unclassified", None, None, True, False, True, True),
    ]
    assert collect_sorted_rows(store.read(UNENROLLED).select("row_id")) == [(7,), (8,)]


def test_submission_study_filter_avoids_full_scan(
    spark, sample_dir, store, configure, rows_read
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stored = JOBS["submission_event_dataset"](spark, sample_dir, store.path)
    n_events, max_study_id = stored.selectExpr("count(*)", "max(study_id)").first()
    rows_read()
    assert (
        stored.where(F.col("study_id") == max_study_id).collect()
        and sum(rows_read()) < n_events / 4
    )


def test_submission_partition_size_is_bounded(spark, sample_dir, configure):
    configure({limits.ROWS_PER_TASK.setting: "500"})
    events = submission.analysis_events(
        *read_tables(spark, sample_dir, "ae_records", "subjects", "term_dictionary")
    )
    partition_sizes = events.rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]
    ).collect()
    assert sum(partition_sizes) > 10_000 and max(partition_sizes) < 1000
