"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.catalog import load_sql

# Column names that could collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "row",
    "_scratch",
    "_place",
    "_key",
    "_page",
    "_digest",
    "id",
    "host",
    "label",
    "rank",
    "size",
    "a.b `c`",
)

_SYLLABLES = "ba ko ri tu Me sa lo vin der én çu ñ 語 7".split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null IDs, a duplicate row and an ID conflict."""
    return [
        *[
            (9001, None),
            (9002, ""),
            (9003, " \n\t\r\n"),
            (9004, "\0"),
            (9005, random_text(9005, 30_000)),
            (None, None),
        ],
        *[
            (None, random_text(9006, 70)),
            (9007, random_text(9007, 70)),
            (9007, random_text(9007, 70)),
        ],
        *[
            (9008, random_text(9008, 70)),
            (9008, random_text(9009, 70)),
            (-5, random_text(9010, 70)),
        ],
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame plus the ``PASSTHROUGH_COLUMNS``, each set to its own name."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_passthrough_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_passthrough_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in PASSTHROUGH_COLUMNS))


def collect_and_check(df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that column names are unique and the ``PASSTHROUGH_COLUMNS`` are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert set(PASSTHROUGH_COLUMNS) <= set(df.columns) and all(
        row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS
    )
    return rows


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component using pairwise comparison."""
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: component for component in components for node in component}


def run_reference_query(name: str, data_dir: str | Path) -> list[tuple]:
    """Run the query ``<name>.sql`` in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(load_sql(name)).fetchall(), key=repr)
