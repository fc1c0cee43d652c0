"""Store results as Parquet directories with atomic commits.

Each write goes to a new numbered directory, and an empty marker file, created last, makes it visible::

    <path>/000001-<attempt>-<label>/<table>/part-*.parquet
    <path>/commits/000001-<attempt>-<label>.<kind>

Nothing is overwritten or deleted, so an interrupted job leaves the previous result readable, files never
disappear during a read, and there is no need for atomic directory renames, which object stores lack.
A store supports a single writer at a time. Data skipping is left to Spark and Parquet.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch.session import run_concurrently
from cohortwatch.sources.text_folders import write_partitioned_text
from cohortwatch.sources.workspace import escape_glob, get_fs_and_path, new_folder_path

# Commit kinds: a full snapshot, a delta on top of earlier commits, or a compaction of the keyed tables.
_WHOLE, _PART, _FOLDED = "whole", "part", "folded"

_COMMIT_MARKER_PATTERN = re.compile(
    r"/commits/(?P<name>(?P<number>\d+)-[0-9a-f]{12}-(?P<label>\w+))\.(?P<kind>\w+)"
)

_MAX_IN_LIST_VALUES = 100


@dataclass(frozen=True)
class Table:
    """A table definition, including how rows from successive commits are merged.

    Without a ``key``, rows are appended. With one, commits are upserts that replace all earlier rows
    for the keys they write. If a key can have multiple rows, or have all its rows deleted, ``listed_in``
    names a table in the same commit with one row per replaced key.

    ``partition_by`` writes one directory per column value. For high-cardinality columns, ``sorted_by``
    provides equivalent data skipping through Parquet statistics. A table with ``is_documents`` holds text
    lines pre-sorted by ``partition_by``, which keeps writing a very large number of partitions cheap.
    """

    name: str
    key: tuple[str, ...] = ()
    listed_in: "Table | None" = None
    format: str = "parquet"
    options: tuple[tuple[str, object], ...] = ()
    partition_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    is_documents: bool = False


@dataclass(frozen=True, order=True)
class Commit:
    number: int
    folder: str
    label: str
    kind: str


class Store:
    """A directory of tables that are committed together atomically.

    Keyed tables are compacted once they span ``max_parts`` commits, so reads stay fast no matter
    how long a streaming query runs.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike, max_parts: int = 32):
        self.spark = spark
        self.path = fspath(path).rstrip("/")
        self._max_parts = max_parts
        self._schemas: dict[str, StructType] = {}
        self._known: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return the store's active commits, oldest first. Other numbered directories can be deleted."""
        return self._list_commits() if (cached := self._known) is None else list(cached)

    @contextmanager
    def updating(self) -> Iterator[None]:
        """Pin the commit listing for a read-modify-write. The write fails if another job commits in between."""
        self._known = self._list_commits()
        try:
            yield
        finally:
            self._known = None

    def is_empty(self) -> bool:
        return not self.commits()

    def replace(self, tables: Mapping[Table, DataFrame], label: str = "whole") -> None:
        """Commit ``tables`` as a full snapshot that replaces the store's contents."""
        self._commit(tables, label, _WHOLE)

    def add(self, tables: Mapping[Table, DataFrame], label: str = "part") -> None:
        """Append or upsert rows in an incremental commit. Every commit must write the same tables."""
        commits = self._commit(tables, label, _PART)
        keyed_tables = [table for table in tables if table.key]
        if (
            keyed_tables
            and len(_commits_from_last(_FOLDED, commits)) >= self._max_parts
        ):
            self._commit(
                {table: self.read(table, commits) for table in keyed_tables},
                "folded",
                _FOLDED,
            )

    def read(self, table: Table, commits: list[Commit] | None = None) -> DataFrame:
        """Read the current rows of ``table``. Pass the same ``commits`` for a consistent snapshot across tables."""
        commits = commits or self.commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        if not table.key:
            data_commits = [commit for commit in commits if commit.kind != _FOLDED]
            if table.partition_by:
                return self._stack(table, data_commits).drop("_commit")
            return self._load(
                table, data_commits, self._schema(table, data_commits[-1])
            )
        commits = _commits_from_last(_FOLDED, commits)
        df = self._stack(table, commits)
        if len(commits) > 1:
            key = F.struct(*table.key)
            updates = (
                self._stack(table.listed_in or table, commits[1:])
                .select(key, "_commit")
                .toDF("_key", "_later")
            )
            df = df.join(
                updates,
                (key == F.col("_key")) & (F.col("_commit") < F.col("_later")),
                "left_anti",
            )
        return df.drop("_commit")

    def newest_folder(self, table: Table) -> str:
        """Return the path of ``table`` in the latest commit. After :meth:`replace`, any reader can load it directly."""
        return f"{self.commits()[-1].folder}/{table.name}"

    def _list_commits(self) -> list[Commit]:
        fs, commits_dir = get_fs_and_path(self.spark, f"{self.path}/commits")
        if not fs.exists(commits_dir):
            return []
        # Fetch all paths as one string; a JVM call per path would slow down a long-running streaming query.
        apache = self.spark._jvm.org.apache
        statuses = fs.listStatus(commits_dir)
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        commits = [
            Commit(
                int(marker["number"]),
                f"{self.path}/{marker['name']}",
                marker["label"],
                marker["kind"],
            )
            for marker in _COMMIT_MARKER_PATTERN.finditer(listing)
        ]
        return _commits_from_last(_WHOLE, sorted(commits))

    def _schema(self, table: Table, commit: Commit) -> StructType:
        table_dir = f"{commit.folder}/{table.name}"
        source = (
            (f"{table_dir}.columns", "parquet")
            if table.partition_by
            else (table_dir, table.format)
        )
        return (
            self._schemas.get(table_dir)
            or self.spark.read.load(escape_glob(source[0]), source[1]).schema
        )

    def _load(
        self, table: Table, commits: list[Commit], schema: StructType
    ) -> DataFrame:
        return self.spark.read.load(
            [escape_glob(f"{commit.folder}/{table.name}") for commit in commits],
            table.format,
            schema,
        )

    def _stack(self, table: Table, commits: list[Commit]) -> DataFrame:
        """Union the table's rows across ``commits``, tagging each row with its ``_commit`` number."""
        schema = self._schema(table, commits[-1])
        dfs = (
            self._load(table, [commit], schema).select(
                *schema.names, F.lit(commit.number)
            )
            for commit in commits
        )
        return reduce(DataFrame.union, dfs).toDF(*schema.names, "_commit")

    def _write(self, commit_dir: str, table: Table, df: DataFrame) -> None:
        table_dir = f"{commit_dir}/{table.name}"
        output_df = df.orderBy(*table.sorted_by) if table.sorted_by else df
        if table.is_documents:
            write_partitioned_text(output_df, table_dir, table.partition_by)
        else:
            output_df.write.save(
                table_dir,
                table.format,
                partitionBy=table.partition_by,
                **dict(table.options),
            )
        if table.partition_by:
            # Write the schema separately, as an empty partitioned table has no data files to infer it from.
            df.limit(0).write.parquet(f"{table_dir}.columns")

    def _commit(
        self, tables: Mapping[Table, DataFrame], label: str, kind: str
    ) -> list[Commit]:
        """Write and commit ``tables``. Return the previous commits followed by the new one."""
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"A commit's label may hold only letters, digits and underscores, not {label!r}."
            )
        previous_commits = self.commits()
        number = previous_commits[-1].number + 1 if previous_commits else 1
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}-{label}"
        commit_dir = f"{self.path}/{name}"
        run_concurrently(
            self.spark,
            *(partial(self._write, commit_dir, *entry) for entry in tables.items()),
        )
        if self._list_commits() != previous_commits:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; nothing was committed."
            )
        fs, marker_path = get_fs_and_path(
            self.spark, f"{self.path}/commits/{name}.{kind}"
        )
        fs.create(marker_path, False).close()
        self._schemas = {
            f"{commit_dir}/{table.name}": df.schema for table, df in tables.items()
        }
        commits = [*previous_commits, Commit(number, commit_dir, label, kind)]
        if self._known is not None:
            self._known = _commits_from_last(_WHOLE, commits)
        return commits


def get_output_store(
    spark: SparkSession, output_dir: str | PathLike | None, purpose: str
) -> Store:
    """Return the store at ``output_dir``, or a new store in the shared workspace if no directory is given."""
    return Store(spark, output_dir or new_folder_path(spark, purpose))


def with_pushdown_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` with a pushdown predicate that keeps all rows whose ``column`` value appears in ``keys_df``.

    Uses an IN list if there are few values, and otherwise their min/max range, which may keep extra rows.
    Nulls never match.
    """
    key_col = F.col(column)
    data_type = keys_df.schema[column].dataType
    distinct_keys = (
        keys_df.select(key_col.cast("string")).distinct().take(_MAX_IN_LIST_VALUES + 1)
    )
    if len(distinct_keys) <= _MAX_IN_LIST_VALUES:
        return df.where(
            key_col.isin([F.lit(key).cast(data_type) for (key,) in distinct_keys])
        )
    bounds = keys_df.agg(
        F.min(key_col).cast("string"), F.max(key_col).cast("string")
    ).first()
    return df.where(
        key_col.between(*(F.lit(bound).cast(data_type) for bound in bounds))
    )


def _commits_from_last(kind: str, commits: list[Commit]) -> list[Commit]:
    return commits[
        max((i for i, commit in enumerate(commits) if commit.kind == kind), default=0) :
    ]
