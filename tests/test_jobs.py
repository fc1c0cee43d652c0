"""Compare jobs with their reference SQL and check their query plans for patterns that do not scale."""

import contextlib
import inspect
import io
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cohortwatch.catalog import JOBS, load_sql, has_sql
from cohortwatch.plans.transfers import parsing
from cohortwatch.sources.tables import read_tables
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

UNSCALABLE_PLAN_PATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "window over a whole table": r"Window \[.*\n(.*Sort \[.*\n)?.*Exchange SinglePartition",
}


def build_job_params(names: Iterable[str]) -> list:
    """Build pytest params, marking all but the first job of each module as ``thorough``."""
    first_jobs = {
        JOBS[name].__module__: name for name in reversed(list(names))
    }.values()
    return [
        pytest.param(name, marks=() if name in first_jobs else pytest.mark.thorough)
        for name in names
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is checkpointed or written during the test."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or DataFrameWriter(df))
    )
    return dfs


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_in_non_default_time_zone_with_ansi_disabled(
    spark, sample_dir, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(
        JOBS[name](spark, sample_dir), load_sql(name), sample_dir, at_least=1
    )


@pytest.mark.parametrize("name", build_job_params(JOBS))
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_plan_patterns_detect_cross_join_and_unpartitioned_window(spark):
    plan = get_query_plan(
        spark.sql(
            "SELECT row_number() OVER (ORDER BY a.id + b.id) FROM range(9) AS a, range(9) AS b"
        )
    )
    assert re.search(UNSCALABLE_PLAN_PATTERNS["cross join"], plan) and re.search(
        UNSCALABLE_PLAN_PATTERNS["window over a whole table"], plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(JOBS["term_subject_counts"](spark, sample_dir), "formatted")
    assert "PushedFilters: [IsNotNull(pt)]" in plan
    assert (
        "ReadSchema: struct<subject_id:string,group_number:bigint,treatment_assignment:string,pt:string>"
        in plan
    )


def test_top_terms_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(JOBS["top_terms_by_compound"](spark, sample_dir)),
    )


def test_csv_parsing_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    files_df, lines_df = read_tables(spark, sample_dir, "csv_files", "csv_lines")
    code = get_query_plan(
        parsing.parse_lines(lines_df, parsing.file_layouts(files_df)), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not inspect.getdoc(job)] == []
