"""Tests for reading CSV files by path and for loading and reporting on transfers. All file contents are synthetic."""

import csv
import os
import random
from datetime import timedelta

import pytest

from cohortwatch.plans.transfers import comparison, jobs, loading, parsing, reporting
from cohortwatch.plans.transfers.validation import REJECTIONS
from cohortwatch.sources.csv_files import read_csv_files, read_transfers
from cohortwatch.sources.tables import REPORT_COLUMNS
from tests.comparing import collect_sorted_rows
from tests.inventing import MIDNIGHT, csv_line, frame
from tests.small_trial import EXPECTED, TRIAL, printed


def collect_text_by_line_id(lines_df) -> dict[int, str]:
    return {row.line_id: row.line_text for row in lines_df.collect()}


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_stay_intact_across_input_splits(spark, tmp_path, configure, ending):
    rng = random.Random(4)
    values = [
        "plain",
        "",
        "a,b",
        "two\nlines",
        '"\n"',
        '\n\n,"',
        'ends "quoted"',
        "cr\r\nlf",
        "long\n" * 150,
    ]
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    records = [
        csv_line(rng.choices(values, [9] * 8 + [1], k=3), rng.choice(quoting_modes))
        for _ in range(150)
    ]
    records[10:10] = ['5" needle,b,c', "", 'a,5" needle,"x\ny"']
    (tmp_path / "big.csv").write_bytes(
        ending.join(['\N{BYTE ORDER MARK}"a\nA",b,c', *records]).encode()
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    files_df, lines_df = read_csv_files(spark, tmp_path / "big.csv")

    assert files_df.first().header_text == '"a\nA",b,c'
    expected, line_id = {}, 3
    for record in records:
        expected[line_id] = record
        line_id += 1 + record.count("\n")
    assert collect_text_by_line_id(lines_df) == expected


def test_unclosed_quote_affects_only_one_line(spark, tmp_path):
    (tmp_path / "torn.csv").write_text('a,b\n1,"open\n2,x\n3,y\n')
    assert collect_text_by_line_id(read_csv_files(spark, tmp_path)[1]) == {
        2: '1,"open',
        3: "2,x",
        4: "3,y",
    }


def test_unclosed_quote_affects_only_one_line_when_quoted_fields_follow(
    spark, tmp_path
):
    valid_lines = [f"{i},plain" for i in range(50)]
    records = [
        '1,"stray',
        *valid_lines,
        '2,"quoted"',
        '3,"stray',
        *valid_lines,
        '4,"two\nlines"',
        '5,"stray',
        *valid_lines,
        '",",6',
    ]
    (tmp_path / "torn.csv").write_text("\n".join(["a,b", *records]))
    assert [
        text
        for _, text in sorted(
            collect_text_by_line_id(read_csv_files(spark, tmp_path)[1]).items()
        )
    ] == records


def test_files_read_by_path_can_be_loaded_incrementally_and_compared(
    spark, tmp_path, store
):
    csv_without_sepsis = "\n".join(
        line for line in TRIAL.splitlines() if "Sepsis" not in line
    )
    paths = [
        tmp_path / "inbox" / name
        for name in ("trial A+/old.csv", "trial A+/new.csv", "B/only.csv")
    ]
    for i, (path, text) in enumerate(zip(paths, (TRIAL, csv_without_sepsis, TRIAL))):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (i + 1, i + 1))
    for batch_paths in (paths[1:], paths[0]):
        loading.load_transfers(*read_transfers(spark, batch_paths), store)

    files_df, lines_df = read_transfers(spark, paths)
    old_file_id, new_file_id, trial_b_file_id = (
        row.file_id for row in files_df.orderBy("received_at").collect()
    )
    counts_df = (
        store.read(loading.TRIAL_RECORDS).groupBy("trial_code", "file_id").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("B", trial_b_file_id, 12),
        ("trial A+", new_file_id, 11),
    ]
    changed_df = comparison.find_changed_subjects(files_df, lines_df).drop(
        "subject_id", "n_kept"
    )
    assert collect_sorted_rows(changed_df) == [
        ("trial A+", new_file_id, old_file_id, 0, 1)
    ]


def test_csv_scan_reads_raw_lines_once(spark, awkward_dir, awkward_tables, rows_read):
    jobs.csv_scan(spark, awkward_dir)
    assert rows_read().count(len(awkward_tables["csv_lines"])) == 1


def test_each_file_is_reported_or_rejected_independently(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    reversed_column_lines = [
        csv_line(reversed(fields), csv.QUOTE_ALL)
        for fields in csv.reader(TRIAL.splitlines())
    ]
    (input_dir / "1 plain.csv").write_text(TRIAL)
    (input_dir / "2 backwards.csv").write_text(
        "\r\n".join([*reversed_column_lines, "short"])
    )
    (input_dir / "3 incomplete.csv").write_text(TRIAL.replace("AESI", "Special"))
    (input_dir / "4 ambiguous.csv").write_text(TRIAL.replace("50 mg", "5 mg"))
    (input_dir / "5 failed upload.csv").touch()

    reporting.report_csv_files(spark, input_dir, store)

    for file_id in (1, 2):
        assert {
            name: printed(table)
            for name, table in reporting.read_file_report(store, file_id).items()
        } == EXPECTED
    assert reporting.read_file_report(store, 3) == {}
    assert collect_sorted_rows(store.read(REJECTIONS).select("file_id", "message")) == [
        (3, "missing required columns: aesi"),
        (4, "cohort label '5 mg' has several keys, such as '10' and '2'"),
        (5, f"missing required columns: {', '.join(sorted(REPORT_COLUMNS))}"),
    ]
    assert collect_sorted_rows(store.read(parsing.QUARANTINE)) == [
        (2, 14, "too_few_fields", "short")
    ]


def test_every_line_is_stored_quarantined_or_empty(
    spark, awkward_dir, awkward_tables, store
):
    stored_ids = {
        row.line_id for row in jobs.csv_scan(spark, awkward_dir, store.path).collect()
    }
    quarantine_df = parsing.quarantine(store.read(parsing.LINES))
    lines = awkward_tables["csv_lines"]
    excluded_lines = {
        line["line_id"]: line["line_text"]
        for line in lines
        if line["line_id"] not in stored_ids
    }
    assert collect_text_by_line_id(quarantine_df) == {
        line_id: text for line_id, text in excluded_lines.items() if text
    }
    assert {row.reason for row in quarantine_df.collect()} == {
        parsing.UNKNOWN_FILE,
        *parsing.MALFORMED_STATUSES,
    }


def test_only_newer_valid_transfer_replaces_trial_records(spark, store):
    def load(*transfers: tuple[int, str, int, list[str]]) -> list[tuple]:
        files, lines = [], []
        for file_id, trial_code, day_offset, labels in transfers:
            received_at = MIDNIGHT + timedelta(day_offset)
            header = ",".join(REPORT_COLUMNS)
            files.append(
                {
                    "file_id": file_id,
                    "trial_code": trial_code,
                    "received_at": received_at,
                    "header_text": header,
                }
            )
            for label in labels:
                lines.append(
                    {
                        "line_id": len(lines),
                        "file_id": file_id,
                        "line_text": f"S1,1,1,{label}" + "," * 12,
                    }
                )
        loading.load_transfers(
            frame(spark, "csv_files", files), frame(spark, "csv_lines", lines), store
        )
        return collect_sorted_rows(
            store.read(loading.TRIAL_RECORDS).select("trial_code", "file_id")
        )

    expected = [("A", 1), ("A", 1), ("B", 2)]
    assert load((1, "A", 5, ["low", "low"]), (2, "B", 5, ["low"])) == expected
    duplicate = (1, "A", 5, ["low", "low"])
    older = (3, "B", 4, ["low"])
    invalid = (4, "B", 6, ["low", "high"])
    assert load(duplicate, older, invalid) == expected
    assert load((5, "A", 5, [])) == [("B", 2)]
    assert load(duplicate) == [("B", 2)]
