"""Write pages to sharded WARC files that are byte-for-byte reproducible, and read them back.

    <folder>/<prefix>-<shard>-<serial>.warc.gz    one gzip member per record
    <folder>/manifest/                            a store with one JSON line per file

Each task writes to a temporary file and renames it on completion. Retried and speculative tasks produce
identical bytes, so the order of their renames does not matter. A marker file commits the manifest once all
files are written, and readers rely only on the committed manifest. Executors access the folder through ``pyarrow.fs``.
"""

import gzip
import hashlib
import itertools
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from os import PathLike, fspath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cohortwatch.llm import warc_records
from cohortwatch.llm.frames import SLICE_BYTES, id_or_surrogate, text_bytes
from cohortwatch.llm.warc_records import Capture, DamagedArchiveError
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import escape_glob, get_fs_and_path, stage

_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
_FILES = Table("files", format="json")
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, refers_to_record_id string, "
    "payload_bytes bigint, payload_digest string, payload binary, file string"
)

_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 32
_MIN_SHARD_BYTES = 256 * 1024
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, naming and format settings. Together with the input pages, they fully determine the output bytes.

    Each task writes one shard: about ``shard_bytes`` of input, or less if needed to reach ``min_shards``. It rolls
    over to a new file when the next record would push the compressed size past ``file_bytes``.
    Payloads shorter than ``min_revisit_bytes`` are not deduplicated. All records use the same ``date``.
    """

    prefix: str = "pages"
    file_bytes: int = 10**9
    shard_bytes: int = 8 * 10**9
    min_shards: int = 48
    min_revisit_bytes: int = 0
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"

    def __post_init__(self):
        if not re.fullmatch(r"\w[\w.-]*", self.prefix):
            raise ValueError(f"{self.prefix!r} cannot start a file name.")


def write_archive(
    pages: DataFrame, folder: str | PathLike, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)``, ordered by id, and return the manifest.

    Payloads are deduplicated: the first row by id, then URL, becomes a response and the rest become revisit records,
    so a duplicate row refers to its own id. Null html is written as empty, and a null or empty URL as ``about:blank``.
    Rows with a null id are written last, without an id. Other columns are not stored. Empty input produces an empty
    manifest. Raises ``FileExistsError`` if the folder already has a manifest, but an interrupted run can be retried.
    """
    spark, folder = pages.sparkSession, fspath(folder)
    manifest, (fs, folder_path) = _manifest_store(spark, folder), get_fs_and_path(
        spark, folder
    )
    if not manifest.is_empty():
        raise FileExistsError(f"{folder} already holds an archive.")
    fs.mkdirs(folder_path)

    payload = text_bytes("html")
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    captures = pages.select(
        id_or_surrogate("page_id", url, payload).alias("place"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(url).alias("url"),
        payload.alias("payload"),
    )
    index_df = stage(
        captures.withColumn("n_bytes", F.octet_length("payload").cast("long")).drop(
            "payload"
        )
    )
    # Each revisit marker sorts just before the page it applies to, so payloads are shuffled once and never joined.
    combined_df = captures.unionByName(
        _find_revisits(index_df, layout), allowMissingColumns=True
    )
    splits = [-math.inf, *_compute_shard_boundaries(index_df, layout), math.inf]
    combined_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="shard"
    ).transform(combined_df)
    sharded_df = combined_df.repartitionById(
        len(splits) - 1, F.col("shard").cast("int")
    )
    sorted_df = sharded_df.sortWithinPartitions(
        "place", "digest", F.asc_nulls_first("url")
    )

    uri = _resolve_uri(spark, folder)
    schema = to_arrow_schema(DataType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in itertools.groupby(
            records, lambda row: int(row["shard"])
        ):
            yield pa.RecordBatch.from_pylist(
                list(
                    _write_shard(
                        _build_gzip_members(shard_rows, layout), uri, shard, layout
                    )
                ),
                schema,
            )

    manifest.replace({_FILES: sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)})
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str | PathLike) -> DataFrame:
    """Return the name, page count, size, SHA-256 and id range of each file in a committed archive."""
    manifest = _manifest_store(spark, folder)
    if manifest.is_empty():
        raise FileNotFoundError(f"No archive has been committed to {fspath(folder)}.")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        escape_glob(manifest.newest_folder(_FILES)), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str | PathLike) -> DataFrame:
    """Read an archive as one row per page. Reading fails if a file or record does not match its digest.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload. A revisit record has a null
    ``payload`` and references the original response through ``refers_to`` and ``refers_to_record_id``.
    """
    manifest = read_manifest(spark, folder)
    uri = _resolve_uri(spark, fspath(folder))
    schema = to_arrow_schema(DataType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in _read_file(uri, entry)
        ):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row["payload"] or b"")
            if buffered_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its ``pyarrow.fs`` equivalent."""
    return re.sub(r"^s3[an]:", "s3:", hadoop_uri)


def _manifest_store(spark: SparkSession, folder: str | PathLike) -> Store:
    return Store(spark, f"{fspath(folder)}/manifest")


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    fs, path = get_fs_and_path(spark, folder)
    return arrow_uri(fs.makeQualified(path).toUri().toASCIIString())


def _find_revisits(index_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return a revisit marker referencing the ``original`` for each page whose payload occurs at a lower sort key."""
    eligible_df = index_df.where(F.col("n_bytes") >= layout.min_revisit_bytes)
    aggregates = [
        F.min(F.struct("place", "url", "page_id")).alias("original"),
        F.count("*").alias("n_pages"),
    ]
    originals = stage(
        eligible_df.groupBy("digest")
        .agg(*aggregates)
        .where("n_pages > 1")
        .drop("n_pages")
    )
    return skew_aware_join(
        eligible_df.select("place", "digest"), originals, "digest"
    ).where("place > original.place")


def _compute_shard_boundaries(
    index_df: DataFrame, layout: ArchiveLayout
) -> list[float]:
    """Return the ids that split the pages into ranges of roughly equal byte size.

    Spark's range partitioning samples differently on each run. This samples by a hash of the id, weighted
    by size, so the boundaries are deterministic. The sample size scales with the shard count, not the page count.
    """
    weight = F.col("n_bytes") + _HEADER_BYTES
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / layout.shard_bytes),
        min(layout.min_shards, total_bytes // _MIN_SHARD_BYTES),
        1,
    )
    stride = max(1, total_bytes // (n_shards * _SAMPLES_PER_SHARD))
    sample_df = (
        index_df.where(F.pmod(F.xxhash64("place"), F.lit(stride)) < weight)
        .select("place")
        .distinct()
    )
    sort_keys = sorted(sample_df.toArrow()["place"].to_pylist())
    boundaries = {
        float(sort_keys[len(sort_keys) * shard // n_shards])
        for shard in range(1, n_shards)
        if sort_keys
    }
    return sorted(boundaries) or [2.0**64]


def _build_gzip_members(
    rows: Iterator[dict], layout: ArchiveLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the id and compressed record of each page in a sorted stream of pages and revisit markers."""
    for (sort_key, digest), group in itertools.groupby(
        rows, lambda row: (row["place"], row["digest"])
    ):
        original, repeat_counter = None, itertools.count()
        for row in group:
            if row["original"]:
                original = Capture(digest=digest, repeat=0, **row["original"])
                continue
            capture = Capture(
                sort_key, digest, next(repeat_counter), row["page_id"], row["url"]
            )
            record = warc_records.build_page_record(
                capture, row["payload"], layout.date, original
            )
            yield capture.page_id, _compress_record(record, layout)
            if original is None and len(row["payload"]) >= layout.min_revisit_bytes:
                original = capture


def _compress_record(record: bytes, layout: ArchiveLayout) -> bytes:
    return zlib.compress(record, layout.compression_level, _GZIP_WBITS)


def _write_shard(
    members: Iterator[tuple[int | None, bytes]],
    uri: str,
    shard: int,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write a shard's files and yield their manifest entries. Each file has at least one page, even an oversized one."""
    fs, folder = FileSystem.from_uri(uri)
    file_counter, (page_id, member) = itertools.count(), next(members, (None, None))
    while member:
        file_name = f"{layout.prefix}-{shard:05d}-{next(file_counter):05d}.warc.gz"
        temp_path = f"{folder}/{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = _compress_record(
            warc_records.build_warcinfo_record(file_name, layout.date), layout
        )
        entry = {
            "file": file_name,
            "n_records": 0,
            "n_bytes": len(warcinfo),
            "first_page_id": page_id,
        }
        digest = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            stream.write(warcinfo)
            while member and (
                entry["n_records"] == 0
                or entry["n_bytes"] + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                entry["n_records"] += 1
                entry["n_bytes"] += len(member)
                entry["last_page_id"] = page_id
                page_id, member = next(members, (None, None))
        fs.move(temp_path, f"{folder}/{file_name}")
        yield {**entry, "sha256": digest.hexdigest()}


class _HashingReader:
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.digest.update(data)
        return data


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_stream(
        f"{folder}/{entry['file']}", compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        reader = _HashingReader(stream)
        for headers, block in warc_records.read_records(
            gzip.GzipFile(fileobj=reader, mode="rb")
        ):
            if headers["WARC-Type"] != "warcinfo":
                yield {**_page(headers, block), "file": entry["file"]}
    if reader.digest.hexdigest() != entry["sha256"]:
        raise DamagedArchiveError(f"{entry['file']} does not match the manifest.")


def _page(headers: dict[str, str], block: bytes) -> dict:
    length, payload = warc_records.parse_http_response(block)
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"]
    if is_response and (len(payload), warc_records.labelled_digest(payload)) != (
        length,
        digest,
    ):
        raise DamagedArchiveError(
            f"The payload of {headers['WARC-Record-ID']} does not match its headers."
        )
    page_id = headers.get(warc_records.PAGE_ID)
    refers_to = headers.get(warc_records.REFERS_TO_PAGE_ID)
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record_id": headers.get("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }
