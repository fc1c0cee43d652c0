"""Tail probabilities that Spark has no built-in function for."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# By Hoeffding's inequality, less than 1e-120 of a hypergeometric distribution lies more than
# 12 * sqrt(draws) from its mean. Twice that covers every term that affects a double-precision sum.
_TAIL_CUTOFF = 24

# Abramowitz and Stegun, Handbook of Mathematical Functions, formula 26.2.17.
_NORMAL_SCALE = 0.2316419
_NORMAL_SERIES = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def hypergeometric_tail(
    successes: Column, failures: Column, total_successes: Column, total_failures: Column
) -> Column:
    """Return the probability of at least ``successes`` in ``successes + failures`` draws without replacement.

    Consecutive probabilities are related by a simple ratio, so both tails are summed outwards relative
    to the observed outcome. This avoids factorials and stays accurate for billions of items.
    """
    max_terms = F.ceil(F.sqrt(successes + failures) * _TAIL_CUTOFF)
    successes_left = total_successes - successes
    failures_left = total_failures - failures
    upper_tail = _sum_of_running_products(
        F.least(failures, successes_left, max_terms),
        lambda i: (successes_left - i + 1)
        / (successes + i)
        * ((failures - i + 1) / (failures_left + i)),
    )
    lower_tail = _sum_of_running_products(
        F.least(successes, failures_left, max_terms),
        lambda i: (successes - i + 1)
        / (successes_left + i)
        * ((failures_left - i + 1) / (failures + i)),
    )
    return 1 / (1 + lower_tail / (1 + upper_tail))


def _sum_of_running_products(
    n_terms: Column, ratio: Callable[[Column], Column]
) -> Column:
    """Sum the first ``n_terms`` terms of ``r(1) + r(1) r(2) + ...``. Overflow gives infinity, never NaN."""

    def add_term(acc: Column, i: Column) -> Column:
        product = acc["product"] * ratio(i)
        return F.struct(
            product.alias("product"), (acc["total"] + product).alias("total")
        )

    initial = F.expr("named_struct('product', 1D, 'total', 0D)")
    total = F.aggregate(F.sequence(F.lit(1), n_terms), initial, add_term)["total"]
    return F.when(n_terms > 0, total).otherwise(0.0)


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    t = 1 / (1 + F.abs(z) * _NORMAL_SCALE)
    series = F.lit(0.0)
    for coefficient in reversed(_NORMAL_SERIES):
        series = (series + coefficient) * t
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, 1 - tail).otherwise(tail)
