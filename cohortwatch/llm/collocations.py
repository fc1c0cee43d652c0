"""Extract collocations, such as names and fixed expressions, for tokenizer vocabularies or filter lists.

A phrase's cohesion is the minimum score over its two-way splits, where a split scores P(left|right) * P(right|left).
See da Silva and Lopes, "A local maxima method and a fair dispersion normalization for extracting multi-word
units from corpora" (1999).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.frames import stage_and_release
from cohortwatch.llm.ngram_counts import NgramCounts, count_ngrams
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint

MAX_WORDS = 3
MIN_COUNT = 10
NESTED_PERCENT = 50
MAX_SCORE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    top: int | None = None,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    nested_percent: int = NESTED_PERCENT,
) -> DataFrame:
    """Rank each language's frequent phrases in ``documents(lang, text)``; see :func:`rank_phrases`.

    Null text is treated as empty, a null language as ``und``, and rows are not deduplicated. Texts are read in full,
    other columns are ignored, and a table or language with no frequent phrases produces no rows.
    """
    return rank_phrases(
        count_ngrams(documents, max_words, min_count), top, nested_percent
    )


def rank_phrases(
    counts: NgramCounts, top: int | None = None, nested_percent: int = NESTED_PERCENT
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the ``top`` phrases per language, or all if None.

    A phrase occurs ``a`` times among the language's ``n`` words. A split whose sides occur ``l`` and ``r`` times
    scores exactly ``floor(1000000 * a * a / (l * r))``. The lowest-scoring split is used, the leftmost on ties.

    A phrase is excluded if a longer phrase containing it, even an excluded one, accounts for at least
    ``nested_percent`` percent of its occurrences. Phrases are ranked by score descending, then ``a`` descending,
    then phrase bytes, so there are no ties.
    """
    scored = stage_and_release(
        _find_weakest_splits(_with_subphrases(counts, nested_percent))
    )
    # Sort globally to avoid skew, since a single language may have most of the phrases.
    ordered = number_rows(scored, ["lang", F.desc("score"), F.desc("a"), "phrase"])
    language_stats = checkpoint(
        ordered.groupBy("lang")
        .agg(F.min("row_no").alias("first"))
        .join(counts.totals, "lang")
    )
    ranked = skew_aware_join(ordered, language_stats, "lang").withColumn(
        "rank", F.expr("row_no - first + 1")
    )
    ranked = ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return ranked if top is None else ranked.where(F.col("rank") <= top)


def _with_subphrases(counts: NgramCounts, nested_percent: int) -> DataFrame:
    """Return non-nested phrases with their subphrases in ``parts``. Subphrases of a frequent phrase are frequent too."""
    subphrase_lengths = counts.phrases.selectExpr(
        "ids", "n AS a", "explode(sequence(1, size(ids) - 1)) AS n_words"
    )
    subphrase_spans = subphrase_lengths.selectExpr(
        "*", "explode(sequence(1, size(ids) - n_words + 1)) AS start"
    )
    ngram_counts = counts.words.selectExpr("array(id) AS part", "n", "lang", "word")
    ngram_counts = ngram_counts.unionByName(
        counts.phrases.toDF("part", "n"), allowMissingColumns=True
    )
    subphrases = skew_aware_join(
        subphrase_spans.withColumn("part", F.slice("ids", "start", "n_words")),
        ngram_counts,
        "part",
    )
    # Emit one row per subphrase for its parent phrase, plus a marker row keyed by the subphrase if it is nested.
    is_nested = f"n_words > 1 AND 100 * a >= {nested_percent:d} * n"
    flagged = subphrases.selectExpr(
        "*", f"explode(IF({is_nested}, array(false, true), array(false))) AS nested"
    )
    subphrase = F.when(~F.col("nested"), F.struct("n_words", "start", "n", "word"))
    phrases = flagged.groupBy(F.expr("IF(nested, part, ids) AS ids")).agg(
        F.expr("max(lang) AS lang"),
        F.expr("max(a) AS a"),
        F.expr("bool_or(nested) AS nested"),
        F.sort_array(F.collect_list(subphrase)).alias("parts"),
    )
    return phrases.where("NOT nested")


def _find_weakest_splits(phrases: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each phrase.

    ``parts`` is sorted by length, so the k-th prefix pairs with the k-th suffix from the end.
    """
    split_counts = phrases.selectExpr(
        "lang",
        "array_join(slice(parts.word, 1, size(ids)), ' ') AS phrase",
        "a",
        "filter(parts, it -> it.start = 1).n AS lefts",
        "reverse(filter(parts, it -> it.start + it.n_words > size(ids)).n) AS rights",
    )
    score = f"({MAX_SCORE} * CAST(a AS DECIMAL(38)) * a) div (CAST(l AS DECIMAL(38)) * rights[k])"
    splits = f"transform(lefts, (l, k) -> named_struct('score', {score}, 'k', k, 'l', l, 'r', rights[k]))"
    return split_counts.selectExpr(
        "lang", "phrase", "a", f"inline(array(array_min({splits})))"
    ).drop("k")
