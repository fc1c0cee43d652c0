"""Logistic dose-response regression for all frequent terms at once.

The model is ``logit P(term) = a + b x`` with ``x = ln(1 + dose)``. Its likelihood depends only on the
count and mean ``x`` of the subjects with the term, plus one histogram of ``x`` shared by all terms.
Spark aggregates these sufficient statistics once, and Newton's method then runs on one row per term.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.errors import ConvergenceError
from cohortwatch.functions.expressions import finite_or_null
from cohortwatch.operators.skew import skew_aware_join, ensure_parallelism
from cohortwatch.plans.populations import filter_dosed, subject_terms
from cohortwatch.plans.risk import newton
from cohortwatch.plans.risk.newton import Fit, LikelihoodSums, Term
from cohortwatch.sources.workspace import checkpoint

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# A Term, Fit or LikelihoodSums is stored in a column as an array of its fields.
_FIELDS_TYPE = "array<double>"


def fit_dose_response(
    subjects: DataFrame,
    records: DataFrame,
    min_subjects: int = 10,
    max_steps: int = 200,
) -> DataFrame:
    """Fit maximum-likelihood ``base_odds`` exp(a) and ``odds_ratio`` exp(b) per term with at least ``min_subjects``.

    Only dosed subjects with a finite, non-negative dose are included. Both estimates are null where no
    finite maximum exists because a dose threshold separates subjects with the term from those without.
    Raises ``ConvergenceError`` if a fit does not converge within ``max_steps`` iterations.
    """
    exposed = (
        filter_dosed(subjects)
        .where(finite_or_null("dose_mg") >= 0)
        .select("subject_id", F.log1p("dose_mg").alias("x"))
    )
    dose_levels = checkpoint(exposed.groupBy("x").agg(F.count("*").alias("n")))
    n_levels, n_exposed = dose_levels.agg(
        F.count("*"), F.zeroifnull(F.sum("n"))
    ).first()
    affected = skew_aware_join(
        subject_terms(records), exposed, "subject_id", costly=True
    )
    affected = affected.groupBy("pt", "x").agg(F.count("*").alias("n"))

    n_affected = F.sum("n")
    term_stats = Term(
        n_affected,
        F.expr("sum(n * x)") / n_affected,
        F.min("x"),
        F.min_by("n", "x"),
        F.max("x"),
        F.max_by("n", "x"),
    )
    initial_fit = Fit(
        level=F.log(n_affected / F.greatest(n_exposed - n_affected, F.lit(1)))
    )
    terms = affected.groupBy("pt").agg(
        n_affected.alias("n_subjects"),
        F.array(*term_stats).alias("term"),
        F.array(*map(F.lit, initial_fit)).alias("fit"),
    )
    terms = checkpoint(terms.where(F.col("n_subjects") >= min_subjects))

    n_blocks = math.ceil(n_levels / limits.MAX_GROUP_ROWS.of(subjects.sparkSession))
    if n_blocks <= 1:
        fitted = _fit_with_broadcast(terms, dose_levels, max_steps)
    else:
        fitted = _fit_over_blocks(terms, dose_levels, n_blocks, max_steps)
    if unfinished := fitted.where(_fit_field("state") == newton.SEARCHING).first():
        raise ConvergenceError(
            f"Some curves, such as that of {unfinished.pt!r}, need more than {max_steps} steps."
        )
    slope = F.when(_fit_field("state") != newton.SEPARATED, _fit_field("slope"))
    intercept = (
        _fit_field("level") - slope * F.col("term")[Term._fields.index("centre")]
    )
    return fitted.select(
        "pt",
        "n_subjects",
        F.exp(intercept).alias("base_odds"),
        F.exp(slope).alias("odds_ratio"),
    )


def _fit_with_broadcast(
    terms: DataFrame, dose_levels: DataFrame, max_steps: int
) -> DataFrame:
    """Fit with a small dose histogram by copying it to every task, which runs all Newton steps for its terms."""
    histogram = [column.to_numpy() for column in dose_levels.toArrow().columns]

    @F.pandas_udf(_FIELDS_TYPE)
    def fit_terms(term_rows: pd.Series, fits: pd.Series) -> pd.Series:
        inputs = zip(term_rows, fits)
        return pd.Series(
            [
                newton.solve(Term(*term), Fit(*fit), *histogram, max_steps)
                for term, fit in inputs
            ]
        )

    return checkpoint(
        ensure_parallelism(terms, "pt").withColumn("fit", fit_terms("term", "fit"))
    )


def _fit_over_blocks(
    terms: DataFrame, dose_levels: DataFrame, n_blocks: int, max_steps: int
) -> DataFrame:
    """Fit with high-cardinality doses by joining each batch of terms to every histogram block in each iteration."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for term_batch, block in (
            pair for batch in batches for pair in zip(batch["terms"], batch["levels"])
        ):
            term_names, *arrays = term_batch.values.flatten()
            matrices = (
                array.flatten().to_numpy().reshape(len(term_names), -1)
                for array in arrays
            )
            sums = newton.compute_batch_sums(
                *matrices, *(column.to_numpy() for column in block.values.flatten())
            )
            offsets = np.arange(len(term_names) + 1) * len(LikelihoodSums._fields)
            yield pa.record_batch(
                {
                    "pt": term_names,
                    "sums": pa.ListArray.from_arrays(offsets, sums.ravel()),
                }
            )

    @F.pandas_udf(_FIELDS_TYPE)
    def apply_newton_step(
        term_rows: pd.Series, fits: pd.Series, totals: pd.Series
    ) -> pd.Series:
        inputs = zip(term_rows, fits, totals)
        return pd.Series(
            [
                newton.step(Term(*term), Fit(*fit), LikelihoodSums(*sums))
                for term, fit, sums in inputs
            ]
        )

    blocks = dose_levels.groupBy(
        F.pmod(F.xxhash64("x"), F.lit(n_blocks)).alias("block")
    )
    blocks = checkpoint(blocks.agg(F.collect_list(F.struct("x", "n")).alias("levels")))
    elementwise_sum = F.array(
        *(F.sum(F.col("sums")[i]) for i in range(len(LikelihoodSums._fields)))
    ).alias("sums")
    is_searching = _fit_field("state") == newton.SEARCHING
    for _ in range(max_steps):
        active = terms.where(is_searching)
        n_batches = math.ceil(
            active.count() / limits.MAX_GROUP_ROWS.of(terms.sparkSession)
        )
        if n_batches == 0:
            break
        term_batches = active.groupBy(F.pmod(F.xxhash64("pt"), F.lit(n_batches)))
        term_batches = term_batches.agg(
            F.collect_list(F.struct("pt", "term", "fit")).alias("terms")
        )
        batch_block_pairs = term_batches.withColumn(
            "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}))")
        )
        batch_block_pairs = batch_block_pairs.repartition(n_blocks, "block").join(
            blocks.repartition(n_blocks, "block"), "block"
        )
        sums = batch_block_pairs.select("terms", "levels").mapInArrow(
            compute_partial_sums, f"pt string, sums {_FIELDS_TYPE}"
        )
        sums = sums.groupBy("pt").agg(elementwise_sum)
        updated = (
            active.join(sums, "pt")
            .withColumn("fit", apply_newton_step("term", "fit", "sums"))
            .drop("sums")
        )
        terms = checkpoint(
            updated.unionByName(terms.where(~is_searching)).hint("rebalance", "pt")
        )
    return terms


def _fit_field(field: str) -> Column:
    return F.col("fit")[Fit._fields.index(field)]
