"""Tests for text statistics, beta prior estimation and document filtering by host failure rate."""

import numpy as np
import pytest

from cohortwatch.llm import host_quality, jobs
from cohortwatch.llm.host_quality import (
    STATISTICS,
    filter_by_quality,
    with_quality_verdicts,
    with_text_statistics,
)
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    random_text,
    run_reference_query,
    with_passthrough_columns,
)

GOOD = random_text(1, 60)
SYMBOLS = random_text(2, 60).replace(" ", " | ")
SHORT = random_text(3, 49)


def test_text_statistics_on_short_and_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n\x0b": (0, 0, 0, 0, 0),
        "é 語 <#>\x1f": (2, 7, 3, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y a b": (10, 10, 0, 0, 6),
        "x\nx\nx \n\n\nX\nx": (5, 5, 0, 2, 0),
        "a b c d\n" * 50_000: (200_000, 200_000, 0, 49_999, 200_000),
    }
    actual = collect_and_check(
        with_text_statistics(
            make_documents_df(spark, enumerate(expected)).selectExpr(
                "*", "'old' AS N_WORDS"
            )
        )
    )
    assert {
        row["text"]: tuple(row[name] for name in STATISTICS) for row in actual
    } == expected


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 9, len(sizes))).tolist()
    )
    prior = host_quality.fit_beta_prior(
        spark.createDataFrame(counts, "n_documents bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.25, 12), rel=0.1)


def test_host_failure_rate_determines_filter_strictness(spark, either_route):
    hosts = {f"fine{i}": [GOOD] * 58 + [SYMBOLS, SHORT] for i in range(30)}
    hosts |= {"spam": [GOOD] * 4 + [SHORT] * 56, "mixed": [GOOD] * 40 + [SYMBOLS] * 20}
    hosts |= {"unlucky": [GOOD, SHORT, SHORT], None: [GOOD, SYMBOLS]}
    rows = [
        (host and f"https://WWW.{host}/page", text)
        for host, texts in hosts.items()
        for text in texts
    ]
    df = with_passthrough_columns(
        spark.createDataFrame(rows, "url string, text string")
    ).selectExpr("*", "1 AS kept")

    actual = collect_and_check(
        with_quality_verdicts(
            with_text_statistics(df), host_quality.extract_host("url")
        )
    )

    def get_host_result(host: str | None) -> tuple[set, set]:
        host_rows = [
            row for row in actual if row["url"] == (host and f"https://WWW.{host}/page")
        ]
        return {row["host_verdict"] for row in host_rows}, {
            row["text"] for row in host_rows if row["kept"]
        }

    assert len(actual) == len(rows)
    assert get_host_result("fine0") == ({"trusted"}, {GOOD, SYMBOLS})
    assert get_host_result("spam") == ({"blocked"}, set())
    assert (
        get_host_result("mixed")
        == get_host_result("unlucky")
        == get_host_result(None)
        == ({"screened"}, {GOOD})
    )


def reference_host_results(hosts: dict[str, list[str]]) -> dict[str, tuple[float, set]]:
    """Return each host's posterior failure rate and retained texts, fitting the prior by weighted method of moments."""
    sizes = np.array([len(texts) for texts in hosts.values()])
    rates = np.array(
        [np.mean([text != GOOD for text in texts]) for texts in hosts.values()]
    )
    mean = np.average(rates, weights=sizes)
    sampling_noise = mean * (1 - mean) * (len(hosts) - 1)
    sum_squares = sizes @ (rates - mean) ** 2
    correlation = (sum_squares - sampling_noise) / (
        mean * (1 - mean) * (sizes @ (1 - sizes / sizes.sum())) - sampling_noise
    )
    strength, results = 1 / correlation - 1, {}
    for host, size, rate in zip(hosts, sizes, rates):
        alpha = size * rate + strength * mean
        beta = size * (1 - rate) + strength * (1 - mean)
        posterior_mean = alpha / (alpha + beta)
        variance = alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)
        is_blocked = posterior_mean > 0.5 and posterior_mean - mean > 2 * variance**0.5
        results[host] = posterior_mean, (
            set() if is_blocked else {GOOD} if posterior_mean > 0.1 else {GOOD, SYMBOLS}
        )
    return results


def test_rates_and_verdicts_match_reference_implementation(spark):
    rng, hosts = np.random.default_rng(2), {}
    for i, failure_rate in enumerate(rng.beta(0.7, 2, 80)):
        text_indices = rng.choice(
            3,
            rng.integers(1, 60),
            p=[1 - failure_rate, failure_rate / 2, failure_rate / 2],
        )
        hosts[f"host{i}"] = [(GOOD, SYMBOLS, SHORT)[index] for index in text_indices]
    rows = [(host, text) for host, texts in hosts.items() for text in texts]
    expected = reference_host_results(hosts)
    df = spark.createDataFrame(rows, "source string, text string")

    for row in with_quality_verdicts(with_text_statistics(df)).collect():
        assert row.host_rate == pytest.approx(expected[row.source][0])
        assert row.kept == (row.text in expected[row.source][1])
    assert collect_sorted_rows(filter_by_quality(df)) == sorted(
        (row for row in rows if row[1] in expected[row[0]][1]), key=repr
    )
    assert {len(retained_texts) for _, retained_texts in expected.values()} == {0, 1, 2}


def test_retains_good_documents_in_low_quality_corpus(spark):
    rows = edge_case_rows() + [(i, SHORT) for i in range(50)]
    df = make_documents_df(spark, rows).selectExpr("*", "'one' AS source", "0 AS kept")
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns
    assert sorted(
        (row["doc_id"] for row in collect_and_check(filtered_df)), key=repr
    ) == [-5, 9005, 9007, 9007, 9008, 9008, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check(
            filter_by_quality(
                make_documents_df(spark, []).selectExpr("*", "NULL AS source")
            )
        )
        == []
    )


def test_job_matches_reference_query_and_labels_on_sample_data(spark, small_dir):
    verdicts_df = jobs.quality_verdicts(spark, small_dir)
    assert collect_sorted_rows(
        verdicts_df.select("doc_id", *STATISTICS, "base_failed")
    ) == run_reference_query("text_statistics", small_dir)
    labelled_df = verdicts_df.where("NOT base_failed").join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.95
    assert verdicts_df.where("base_failed AND kept").isEmpty()
