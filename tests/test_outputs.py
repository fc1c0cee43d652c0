"""Tests for the side outputs that jobs write to the store, and for the CLI."""

import json
from collections import Counter
from pathlib import Path

import pytest

from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.cli import main
from cohortwatch.plans.subjects.assembly import UNENROLLED
from cohortwatch.plans.subjects.cases import PROFILES
from cohortwatch.plans.terms import recoding
from cohortwatch.sources.tables import read_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.inventing import day, write_tables
from tests.small_trial import TRIAL


def test_recoding_preserves_records_and_is_idempotent(spark, awkward_dir, store):
    records, dictionary = read_tables(
        spark, awkward_dir, "ae_records", "term_dictionary"
    )
    term_mapping = {
        row.pt: row.current_pt
        for row in JOBS["term_recode"](spark, awkward_dir, store.path).collect()
    }
    recoded = store.read(recoding.RECODED)
    assert collect_sorted_rows(recoded.drop("pt")) == collect_sorted_rows(
        records.drop("pt")
    )
    expected = {row.row_id: term_mapping.get(row.pt) for row in records.collect()}
    assert dict(recoded.select("row_id", "pt").collect()) == expected
    assert collect_sorted_rows(
        recoding.recode(recoded, recoding.resolve_dictionary(dictionary))
    ) == collect_sorted_rows(recoded)


def test_every_event_is_assembled_or_quarantined(
    spark, awkward_dir, awkward_tables, store
):
    assembled = JOBS["flat_input_assembly"](spark, awkward_dir, store.path).dropna(
        subset="row_id"
    )
    quarantined = store.read(UNENROLLED).collect()
    assert {row.subject_id for row in quarantined} == {None, "s01"}
    event_ids = [
        record["row_id"]
        for record in awkward_tables["ae_records"]
        if record["pt"] is not None
    ]
    assert Counter(row.row_id for row in assembled.collect() + quarantined) == Counter(
        event_ids
    )


def read_stored_profiles(store) -> list[dict]:
    files = Path(store.newest_folder(PROFILES)).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_profiles_are_written_as_one_json_record_per_subject(
    spark, awkward_dir, awkward_tables, store
):
    JOBS["subject_profiles"](spark, awkward_dir, store.path)
    profiles = read_stored_profiles(store)
    enrolled_ids = [subject["subject_id"] for subject in awkward_tables["subjects"]]
    assert sorted(profile["subject_id"] for profile in profiles) == enrolled_ids
    assert all(
        len(profile["timeline"]) == profile["n_events"] and "age" in profile
        for profile in profiles
    )


def test_skewed_subject_is_written_as_one_json_record(
    spark, tmp_path, store, tight_limits
):
    subject_ids = ["odd/id }", "", *map(str, range(20))]
    skewed_ids = (
        subject_ids[i % 3] if i % 3 < 2 else subject_ids[2 + i % 19] for i in range(300)
    )
    event_fields = (
        {"row_id": i, "pt": f"{i % 7}", "start_date": day(i % 11)} for i in range(300)
    )
    events = [
        {"subject_id": subject_id, **fields}
        for subject_id, fields in zip(skewed_ids, event_fields)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "ae_records": events,
            "subjects": [{"subject_id": subject_id} for subject_id in subject_ids],
        },
    )

    profiles = JOBS["subject_profiles"](spark, data_dir, store.path)

    assert_matches_sql(profiles, load_sql("subject_profiles"), data_dir)
    json_rows = profiles.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).collect()
    assert sorted(read_stored_profiles(store), key=repr) == sorted(
        (json.loads(row[0]) for row in json_rows), key=repr
    )
    assert collect_sorted_rows(
        spark.read.json(store.newest_folder(PROFILES), profiles.schema)
    ) == collect_sorted_rows(profiles)


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert (
        main(["run", "flag_counts", awkward_dir, "--result", str(tmp_path / "counts")])
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "counts"))
    ) == collect_sorted_rows(JOBS["flag_counts"](spark, awkward_dir))
    with pytest.raises(SystemExit):
        main(["run", "flag_counts", awkward_dir, "--store", str(tmp_path)])


def test_cli_reads_job_options_from_file(spark, awkward_dir, tmp_path):
    (tmp_path / "options").write_text("--set\nmin_subjects\n9\n")
    assert (
        main(
            [
                "run",
                "common_term_events",
                awkward_dir,
                f"@{tmp_path}/options",
                "--result",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").selectExpr("min(n_subjects)").first()[0]
        >= 9
    )
    with pytest.raises(SystemExit):
        main(["run", "common_term_events", awkward_dir, "--set", "seed", "1"])


def test_cli_publishes_report_or_prints_validation_error(spark, tmp_path, capsys):
    (tmp_path / "good.csv").write_text(TRIAL)
    (tmp_path / "bad.csv").write_text(TRIAL.replace("SAE", "Serious"))
    assert main(["report", str(tmp_path / "good.csv"), str(tmp_path / "report")]) == 0
    assert "2 (66.7%)" in capsys.readouterr().out
    assert main(["report", str(tmp_path / "bad.csv"), str(tmp_path / "report")]) == 1
    assert "Missing required columns: sae" in capsys.readouterr().err
    assert (
        main(["report-each", str(tmp_path / "*.csv"), str(tmp_path / "reports")]) == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "bad.csv |missing required columns: sae" in stdout
        and "good.csv|accepted" in stdout
    )
