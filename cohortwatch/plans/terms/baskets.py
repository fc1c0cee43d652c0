"""Term baskets (watch lists), which may be nested to any depth."""

from pyspark.sql import DataFrame

from cohortwatch.operators.graphs import find_ancestors
from cohortwatch.sources.workspace import checkpoint


def expand_basket_terms(baskets: DataFrame) -> DataFrame:
    """Return the distinct ``(basket_id, pt)`` pairs for each basket, including the terms of all its descendants.

    Unknown parents are ignored, and baskets in a cycle include each other's terms.
    """
    ancestors = find_ancestors(
        baskets.selectExpr("basket_id AS node", "parent_basket_id AS parent")
    )
    direct_terms = baskets.selectExpr("basket_id AS node", "explode(terms) AS pt")
    expanded_terms = direct_terms.join(ancestors, "node").selectExpr(
        "ancestor AS basket_id", "pt"
    )
    return checkpoint(expanded_terms.join(baskets, "basket_id", "left_semi").distinct())
