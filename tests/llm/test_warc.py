"""Test WARC round trips, deterministic output, file rollover and commits, using synthetic pages."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from cohortwatch.llm import jobs
from cohortwatch.llm.warc import ArchiveLayout, arrow_uri, read_archive, write_archive
from tests.comparing import collect_sorted_rows
from tests.llm.samples import random_text, with_passthrough_columns

SMALL_FILES = ArchiveLayout(file_bytes=4000, shard_bytes=30_000)
PAGES = [
    (i, f"https://example.org/{i}", random_text(i if i % 3 else 0, 80))
    for i in range(100)
]


def make_pages_df(spark, rows: list[tuple], n_partitions: int = 3):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_passthrough_columns(df.repartition(n_partitions))


def read_warc_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz*")}


def described(text: str | None) -> tuple[int, str]:
    payload = (text or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path, either_route):
    header_like_text = "\r\n\r\nWARC/1.1\r\né"
    long_text = random_text(1, 200_000)
    archive_dir = tmp_path / "an [odd] näme 5%"
    rows = [
        (5, "u", header_like_text),
        (2, "a b\r\nWARC-Type: x", header_like_text),
        (None, "u", header_like_text),
        (3, None, None),
        (4, "", ""),
    ]
    rows += [
        (0, "u", "twice"),
        (0, "u", "twice"),
        (0, "u", "other"),
        (None, "ü", long_text),
    ]
    write_archive(make_pages_df(spark, rows), archive_dir, SMALL_FILES)

    records = read_archive(spark, archive_dir).collect()

    payloads = {record.record_id: record.payload for record in records}
    texts = [
        payloads[record.refers_to_record_id or record.record_id].decode()
        for record in records
    ]
    assert len(payloads) == len(rows)
    assert [
        (record.payload_bytes, record.payload_digest) for record in records
    ] == list(map(described, texts))
    assert {
        (record.page_id, record.url, record.record_type, record.refers_to, text)
        for record, text in zip(records, texts)
    } == {
        (0, "u", "response", None, "twice"),
        (0, "u", "revisit", 0, "twice"),
        (0, "u", "response", None, "other"),
        (2, "a%20b%0D%0AWARC-Type:%20x", "response", None, header_like_text),
        (3, "about:blank", "response", None, ""),
        (4, "about:blank", "revisit", 3, ""),
        (5, "u", "revisit", 2, header_like_text),
        (None, "u", "revisit", 2, header_like_text),
        (None, "ü", "response", None, long_text),
    }


def test_files_are_sorted_size_limited_and_independent_of_input_partitioning(
    spark, tmp_path, configure
):
    manifest = (
        write_archive(make_pages_df(spark, PAGES), tmp_path / "one", SMALL_FILES)
        .orderBy("file")
        .collect()
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    write_archive(make_pages_df(spark, PAGES[::-1], 7), tmp_path / "two", SMALL_FILES)

    files = read_warc_bytes(tmp_path / "one")
    assert files == read_warc_bytes(tmp_path / "two")
    digests = {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert {entry.file: entry.sha256 for entry in manifest} == digests
    assert (
        len(files) > len({name.split("-")[1] for name in files}) > 1
        and max(map(len, files.values())) <= 4000
    )
    assert [
        page_id
        for entry in manifest
        for page_id in range(entry.first_page_id, entry.last_page_id + 1)
    ] == list(range(100))
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archive(
        make_pages_df(spark, rows), tmp_path, ArchiveLayout(min_revisit_bytes=3)
    )
    references = dict(
        read_archive(spark, tmp_path).select("page_id", "refers_to").collect()
    )
    assert references == {1: None, 2: None, 3: None, 4: 3}


def test_archive_is_visible_only_after_commit_and_never_overwritten(
    spark, tmp_path, monkeypatch
):
    original_save = DataFrameWriter.save

    def fail_before_commit(*args, **kwargs):
        original_save(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "save", fail_before_commit)
        write_archive(make_pages_df(spark, PAGES), tmp_path)
    with pytest.raises(FileNotFoundError, match="No archive"):
        read_archive(spark, tmp_path)
    write_archive(make_pages_df(spark, PAGES), tmp_path)
    assert read_archive(spark, tmp_path).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, PAGES), tmp_path)


def test_detects_corrupted_file(spark, tmp_path):
    path = (
        tmp_path
        / write_archive(make_pages_df(spark, [(1, "u", "original")]), tmp_path)
        .first()
        .file
    )
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
        )
    )
    with pytest.raises(PythonException, match="does not match its headers"):
        read_archive(spark, tmp_path).collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archive(make_pages_df(spark, []), tmp_path).collect()
        == read_archive(spark, tmp_path).collect()
        == []
    )


def test_job_matches_reference_on_sample_data(spark, small_dir):
    first_id_by_html, expected = {}, []
    for page in (
        pq.read_table(f"{small_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        outcome = (
            ("revisit", first_id_by_html[page["html"]])
            if page["html"] in first_id_by_html
            else ("response", None)
        )
        first_id_by_html.setdefault(page["html"], page["page_id"])
        expected.append((page["page_id"], *described(page["html"]), *outcome))
    assert collect_sorted_rows(jobs.archived_pages(spark, small_dir)) == sorted(
        expected, key=repr
    )


def test_arrow_uri_translates_hadoop_object_store_scheme():
    assert list(map(arrow_uri, ["s3a://bucket/s3a:", "hdfs://host/a"])) == [
        "s3://bucket/s3a:",
        "hdfs://host/a",
    ]
