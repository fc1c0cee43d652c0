"""Rule-based document quality filtering using text statistics and per-host failure rates.

Three failures out of four pages is weak evidence about a host, while three thousand out of four
thousand is strong. Each host's failure rate is therefore shrunk towards the corpus rate, using a
beta prior estimated from all hosts.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import true_condition_names
from cohortwatch.llm.batches import Texts
from cohortwatch.llm.frames import text_bytes, make_text_udf, with_fields
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint, stage

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A document matching any of these conditions is dropped, regardless of its host.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}

# These are not enforced for trusted hosts, where a match more likely indicates a table, formula or refrain.
SOFT_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
}

SCREEN_RATE, BLOCK_RATE = 0.1, 0.5

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, with an effective sample size of ``strength`` documents."""

    mean: float
    strength: float


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for ``text``, splitting words on ASCII whitespace. Null text yields zeros.

    ``word_chars`` counts code points, ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a trigram
    that occurs more than once in the text.
    """
    arrow_type = pa.struct(dict.fromkeys(STATISTICS, pa.int64()))

    def compute_batch_statistics(texts: Texts) -> pa.Array:
        return pa.array([_compute_text_statistics(text) for text in texts], arrow_type)

    return_schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_fields(
        documents, make_text_udf(compute_batch_statistics, return_schema)(text_bytes())
    )


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = set()
    if len(trigram_counts) < len(words) - 2:
        for i, trigram in enumerate(zip(words, words[1:], words[2:])):
            if trigram_counts[trigram] > 1:
                repeated_positions.update((i, i + 1, i + 2))
    word_chars = len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def with_quality_verdicts(
    stats_df: DataFrame,
    host: Column | str = "source",
    soft_rules: Mapping[str, str] = SOFT_RULES,
    screen_rate: float = SCREEN_RATE,
    block_rate: float = BLOCK_RATE,
) -> DataFrame:
    """Add quality verdicts to the output of :func:`with_text_statistics`. Drop ``text`` first if it is not needed.

    Adds ``failed_rules``, ``base_failed``, ``host_rate``, ``host_verdict`` (see :func:`compute_host_verdicts`) and
    ``kept``. Documents from blocked hosts are never kept, those from screened hosts must pass every rule, and
    those from trusted hosts must pass the base rules. Documents without a host are screened and have a null
    rate. A rule that evaluates to null passes. Duplicate rows each count towards their host's totals.
    """
    rule_results = stage(_evaluate_rules(stats_df, host, soft_rules))
    return _apply_host_verdicts(
        rule_results, list({**BASE_RULES, **soft_rules}), screen_rate, block_rate
    )


def _evaluate_rules(
    stats_df: DataFrame, host: Column | str, soft_rules: Mapping[str, str]
) -> DataFrame:
    rules = {
        name: F.expr(condition)
        for name, condition in {**BASE_RULES, **soft_rules}.items()
    }
    host = F.col(host) if isinstance(host, str) else host
    columns = [
        host.cast("string").alias("host"),
        true_condition_names(rules).alias("failed_rules"),
    ]
    return stats_df.select(*columns, F.struct("*").alias("row"))


def _apply_host_verdicts(
    rule_results: DataFrame, rules: list[str], screen_rate: float, block_rate: float
) -> DataFrame:
    """Compute host verdicts and join them back to each document. Reads ``rule_results`` twice, once per step."""
    verdicts = compute_host_verdicts(
        rule_results, rules, screen_rate, block_rate
    ).select("host", "host_rate", "host_verdict")

    base_failed = F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES)))
    verdict = F.coalesce("host_verdict", F.lit("screened"))
    is_kept = F.when(verdict == "trusted", ~base_failed).otherwise(
        (verdict == "screened") & (F.size("failed_rules") == 0)
    )
    new_cols = {
        "failed_rules": F.col("failed_rules"),
        "base_failed": base_failed,
        "host_rate": F.col("host_rate"),
    }
    new_cols |= {"host_verdict": verdict, "kept": is_kept}
    input_cols = [
        F.col("row")[name].alias(name)
        for name in rule_results.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return skew_aware_join(rule_results, verdicts, "host", "left").select(
        *input_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def compute_host_verdicts(
    rule_results: DataFrame,
    rules: list[str],
    screen_rate: float = SCREEN_RATE,
    block_rate: float = BLOCK_RATE,
) -> DataFrame:
    """Aggregate ``rule_results(host, failed_rules)`` into per-host counts, ``host_rate`` and ``host_verdict``.

    The rate is the posterior mean fraction of documents that fail any rule. A host is ``blocked`` if its rate
    exceeds ``block_rate`` and is more than two posterior standard deviations above the corpus rate, so a uniformly
    low-quality corpus still retains its good documents. Other hosts are ``screened`` if their rate exceeds
    ``screen_rate``, and ``trusted`` otherwise.
    """
    failures_by_rule = F.struct(
        *(
            F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
            for rule in rules
        )
    )
    totals = [
        F.count("*").alias("n_documents"),
        F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
    ]
    host_counts = checkpoint(
        rule_results.where("host IS NOT NULL")
        .groupBy("host")
        .agg(*totals, failures_by_rule.alias("failures"))
    )
    prior = fit_beta_prior(host_counts)
    posterior_strength = F.col("n_documents") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    is_outlier = (
        rate - 2 * F.sqrt(rate * (1 - rate) / (posterior_strength + 1)) > prior.mean
    )
    verdict = F.when((rate > block_rate) & is_outlier, "blocked").when(
        rate > screen_rate, "screened"
    )
    return host_counts.withColumns(
        {"host_rate": rate, "host_verdict": verdict.otherwise("trusted")}
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``host_counts(n_documents, n_failed)`` using the beta-binomial method of moments.

    See Kleinman, JASA 68 (1973). The more overdispersed the host rates, the weaker the prior. If there is no
    overdispersion, or it cannot be estimated, the prior is so strong that every host gets roughly the corpus rate.
    """
    n_hosts, n_documents, n_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n_documents)",
            "sum(n_failed)",
            "sum(pow(n_documents, 2))",
            "sum(pow(n_failed, 2) / n_documents)",
        ).first()
    )
    mean = n_failed / n_documents if n_hosts else 0.0
    if not 0 < mean < 1 or n_hosts in (1, n_documents):
        return BetaPrior(mean, _MOST_STRENGTH)
    overdispersion = (weighted_sum_sq_rates - n_documents * mean**2) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    correlation = overdispersion / (
        n_documents - sum_sq_sizes / n_documents - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MOST_STRENGTH
    return BetaPrior(mean, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH))


def filter_by_quality(
    documents: DataFrame,
    host: Column | str = "source",
    soft_rules: Mapping[str, str] = SOFT_RULES,
    screen_rate: float = SCREEN_RATE,
    block_rate: float = BLOCK_RATE,
) -> DataFrame:
    """Return the documents that :func:`with_quality_verdicts` marks as kept, with their columns unchanged.

    Text statistics are computed twice to avoid copying the text; only the per-host counts are materialized.
    """
    other_cols = F.struct("*").withField("text", F.lit(False))
    nested_df = documents.select(host, "text", other_cols).toDF(
        "host", "text", "others"
    )
    rule_results = _evaluate_rules(with_text_statistics(nested_df), "host", soft_rules)
    filtered_df = _apply_host_verdicts(
        rule_results, list({**BASE_RULES, **soft_rules}), screen_rate, block_rate
    ).where("kept")
    return filtered_df.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")
