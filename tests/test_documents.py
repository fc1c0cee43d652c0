"""Compare paginated documents with a sequential reference implementation. All events are synthetic."""

import itertools
import random
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.operators.pagination import paginate
from cohortwatch.plans.report.documents import DOCUMENTS, wrap_text
from cohortwatch.sources.text_folders import write_partitioned_text
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.inventing import write_tables


def reference_wrap(text: str) -> list[str]:
    lines = []
    while len(text) > 24:
        split_pos = text.rfind(" ", 0, 24) + 1 or 24
        lines = [*lines, text[:split_pos]]
        text = text[split_pos:]
    return [*lines, text]


def reference_pagination(
    rows: list[tuple[int, int]], page_lines: int
) -> tuple[list[tuple[int, int]], int]:
    """Return the ``(page, line)`` position of each ``(n_lines, lines_needed)`` row, and the page count."""
    page, lines_used, positions = 1, 0, []
    for n_lines, lines_needed in rows:
        if lines_used and lines_needed > page_lines - lines_used:
            page, lines_used = page + 1, 0
        positions.append((page, lines_used + 1))
        lines_used += n_lines
        while lines_used > page_lines:
            page = page + 1
            lines_used = lines_used - page_lines
    return positions, page


def reference_index(data_dir: str, records: list[dict]) -> list[tuple]:
    blocks, index = defaultdict(list), []
    items_sql = f"SELECT DISTINCT study_id, table_no, row_no, item FROM ({load_sql('ae_report_by_study')}) ORDER BY ALL"
    with connect_duckdb(data_dir) as connection:
        for study, table_no, row_no, item in connection.sql(items_sql).fetchall():
            blocks[study].append([(table_no, row_no, reference_wrap(item))])
    for study, study_blocks in blocks.items():
        rows = [
            row | {"placebo": (row["treatment_assignment"] or "").lower() == "placebo"}
            for row in records
        ]
        rows = [
            row
            for row in rows
            if row["study_id"] == study
            and (row["placebo"] or row["group_number"] is not None)
        ]
        key_type = str if any(row["placebo"] for row in rows) else int
        sort_cols = ("randomisation_id", "start_date", "row_id")
        sorted_events = sorted(
            (
                key_type(0 if row["placebo"] else row["group_number"]),
                *((row[col] is None, row[col]) for col in sort_cols),
                row["pt"],
            )
            for row in rows
            if row["pt"] is not None
        )
        for _, block in itertools.groupby(
            enumerate(sorted_events, start=1), lambda entry: entry[1][:2]
        ):
            study_blocks.append(
                [(4, row_no, reference_wrap(event[-1])) for row_no, event in block]
            )
        sizes = [
            (
                len(lines),
                (
                    41
                    if row_no == 1
                    else len(lines) if i else sum(len(row[2]) for row in block)
                ),
            )
            for block in study_blocks
            for i, (_, row_no, lines) in enumerate(block)
        ]
        positions, n_pages = reference_pagination(sizes, 40)
        index += [
            (study, *row, *position, n_pages)
            for row, position in zip(itertools.chain(*study_blocks), positions)
        ]
    return sorted(index, key=repr)


def test_wrap_text_preserves_all_code_points(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab🤒\n" * weight + " ", k=size))
        for size in range(80)
        for weight in (1, 5, 20)
    ]
    actual_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", wrap_text(F.col("text")))
    assert dict(actual_df.collect()) == {text: reference_wrap(text) for text in texts}


def test_paginate_matches_sequential_reference(spark, either_route):
    rng, rows, expected = random.Random(2), [], []
    for group, size in enumerate([1, 4, 5, 17, 700]):
        sizes = [
            (n := rng.choice([1, 1, 1, 2, 3, 10, 25]), n + rng.choice([0, 0, 4, 30]))
            for _ in range(size)
        ]
        rows += [
            (group, row_no, *row_size) for row_no, row_size in enumerate(sizes, start=1)
        ]
        expected += [
            10 * (page - 1) + line - 1
            for page, line in reference_pagination(sizes, 10)[0]
        ]
    df = spark.createDataFrame(
        rows, "key int, row_no bigint, n_lines int, lines_needed int"
    )
    assert sorted(paginate(df, ["key"], 10).collect()) == [
        (*row, line) for row, line in zip(rows, expected)
    ]


def test_document_rows_match_index_positions(
    spark, tmp_path, awkward_tables, store, either_route
):
    records = awkward_tables["ae_records"]
    common_fields = {
        "study_id": 20,
        "treatment_assignment": None,
        "group_label": "a long label " * 4,
        "outcome": "Recovered",
    }
    terms = ["runs on " * 130, "a term that takes two lines", "x" * 48]
    overrides = (
        {"row_id": -99 - i, "group_number": (10, 2)[i % 2], "pt": terms[i % 3]}
        for i in range(9)
    )
    records = records + [
        records[0] | common_fields | override for override in overrides
    ]
    data_dir = write_tables(tmp_path, {"ae_records": records})

    index = collect_sorted_rows(
        JOBS["paged_study_documents"](spark, data_dir, store.path)
    )

    assert index == reference_index(data_dir, records)
    documents = {}
    for partition_dir in Path(store.newest_folder(DOCUMENTS)).glob("study_id=*"):
        text = "".join(
            file.read_text(encoding="utf-8")
            for file in sorted(partition_dir.glob("part-*"))
        )
        documents[int(partition_dir.name.partition("=")[2])] = [
            page.split("\n")[:-1] for page in text.split("\f")
        ]
    assert documents.keys() == {row[0] for row in index}
    assert all(
        len(page) <= 43 and len(set(map(len, page[1:]))) == 1
        for pages in documents.values()
        for page in pages
    )
    for study, table_no, _, lines, page_no, line_no, n_pages in index:
        title, headings, *_ = documents[study][page_no - 1]
        assert title.startswith(
            f"Study {study}    Table {table_no}"
        ) and title.endswith(f"Page {page_no} of {n_pages}")
        assert len(documents[study]) == n_pages and headings.split()[-1] == (
            "Causality" if table_no == 4 else "All"
        )
        rendered = [
            line for page in documents[study][page_no - 1 :] for line in page[3:]
        ][line_no - 1 :]
        offset = headings.index("PT") if table_no == 4 else 0
        assert all(
            actual[offset:].startswith(line.replace("\n", "␊"))
            for actual, line in zip(rendered, lines)
        )
        assert (study, table_no) != (20, 4) or (
            common_fields["group_label"] in rendered[0] and "Recovered" in rendered[0]
        )


def test_document_partitions_contain_only_part_files(spark, awkward_dir, store):
    JOBS["paged_study_documents"](spark, awkward_dir, store.path)
    files = list(Path(store.newest_folder(DOCUMENTS)).glob("study_id=*/*"))
    assert (
        files
        and [file.name for file in files if not file.name.startswith("part-")] == []
    )


def test_write_partitioned_text_matches_spark_writer(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    lines_df = spark.range(0, 100, 1, 3).selectExpr(
        "id", "nullif(id div 30, 0) key", "'é' || nullif(id % 9, 0) value"
    )
    lines_df = lines_df.sortWithinPartitions("key", "id").drop("id")
    lines_df.write.partitionBy("key").text(str(tmp_path / "plain"))
    write_partitioned_text(lines_df, f"file:{tmp_path}/100% direct", "key")

    def read_partitions(root: Path) -> dict[str, bytes]:
        return {
            path.name: b"".join(map(Path.read_bytes, sorted(path.glob("part-*"))))
            for path in root.glob("key=*")
        }

    assert len(read_partitions(tmp_path / "plain")) == 4 and read_partitions(
        tmp_path / "100% direct"
    ) == read_partitions(tmp_path / "plain")
