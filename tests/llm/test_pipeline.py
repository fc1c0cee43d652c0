"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pytest

import corpus_pipeline
from cohortwatch.llm.jobs import place_documents
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)

# The API key is fake.
LEAK = f"{random_text(4, 80)} api_key={'k9' * 10} {random_text(5, 10)}"
PLANTED = {
    1: random_text(1, 3000),
    2: replace_random_words(random_text(1, 3000), 1),
    3: f"{random_text(3, 60)} {random_text(2, 20)}",
    4: LEAK,
    5: "buy it now " * 40,
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on the given rows and returns each stage's stored output."""

    def run_pipeline(rows: list[tuple]) -> list:
        metadata_exprs = [
            "string(doc_id % 2) AS source",
            "bigint(length(text)) AS n_chars",
        ]
        documents_df = make_documents_df(spark, rows).selectExpr("*", *metadata_exprs)
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            [(1, random_text(2, 20))], "item_id int, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        stage_outputs = []
        original_stage = corpus_pipeline.stage
        monkeypatch.setattr(
            corpus_pipeline,
            "stage",
            lambda df: stage_outputs.append(original_stage(df)) or stage_outputs[-1],
        )
        assert corpus_pipeline.run(spark, str(tmp_path)) is stage_outputs[-1]
        assert [df.dtypes for df in stage_outputs[:-1]] == [documents_df.dtypes] * 4
        return stage_outputs

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run):
    *filtered_dfs, packed_df = run([*PLANTED.items(), *edge_case_rows()])
    rows_by_stage = [collect_and_check(df) for df in filtered_dfs]
    assert [
        sorted((row["doc_id"] for row in rows), key=repr) for rows in rows_by_stage
    ] == [
        [-5, 1, 2, 3, 4, 9005, 9007, 9007, 9008, 9008, None],
        [-5, 1, 3, 4, 9005, 9007, 9008, 9008, None],
        [-5, 1, 4, 9005, 9007, 9008, 9008, None],
        [-5, 1, 4, 9005, 9007, 9008, 9008, None],
    ]
    before, after = ({row["text"] for row in rows} for rows in rows_by_stage[2:])
    assert (before - after, after - before) == (
        {LEAK},
        {LEAK.replace("k9" * 10, "[REDACTED]")},
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage[3])
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        place_documents(filtered_dfs[3], keep_ids=True)
    )


@pytest.mark.parametrize(
    ("stage_no", "n_rows"), [(0, 7), (1, 8), (2, 12), (3, 12), (4, 12)]
)
def test_each_stage_handles_edge_cases_in_isolation(spark, small_dir, stage_no, n_rows):
    null_columns = ["string(NULL) AS source", "bigint(NULL) AS n_chars"]
    conflicting_columns = [
        "'mine' AS kept",
        "'mine' AS fingerprint",
        "'mine' AS n_hit",
        "'mine' AS secrets",
        "0 AS piece",
    ]
    documents_df = make_documents_df(spark, edge_case_rows()).selectExpr(
        "*", *null_columns, *conflicting_columns
    )
    result_df = corpus_pipeline.STAGES[stage_no][1](spark, documents_df, small_dir)
    assert len(result_df.where("piece = 0").collect()) == n_rows
    assert stage_no == 4 or result_df.dtypes == documents_df.dtypes


def test_indented_private_key_is_fully_redacted_before_packing(spark):
    # The private key is fake.
    text = "key: |\n  -----BEGIN PRIVATE KEY-----\n  bWFkZSB1cA==\n  -----END PRIVATE KEY-----\nnext: 1"
    assert corpus_pipeline.mask_secrets(
        spark, make_documents_df(spark, [(1, text)]), ""
    ).first().text == ("key: |\n  [REDACTED]\nnext: 1")


def test_empty_input(run):
    assert [df.count() for df in run([])] == [0] * 5
