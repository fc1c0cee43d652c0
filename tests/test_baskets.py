"""Test incidence counts by term basket, using synthetic events."""

from cohortwatch import limits
from cohortwatch.plans.incidence.by_cohort import incidence_by_basket
from tests.comparing import collect_sorted_rows
from tests.plans import max_fixed_partitions


def test_partition_count_accounts_for_fan_out_from_overlapping_baskets(
    spark, configure
):
    configure({limits.ROWS_PER_TASK.setting: "100"})
    records_df = spark.range(400).selectExpr(
        "id row_id", "string(id div 2) subject_id", "'Rash' pt"
    )
    records_df = records_df.selectExpr(
        "*", "1 group_number", "'low' group_label", "'Active' treatment_assignment"
    )
    baskets_df = spark.range(20).selectExpr(
        "id basket_id", "bigint(NULL) parent_basket_id", "array('Rash') terms"
    )

    result_df = incidence_by_basket(records_df, baskets_df)

    assert max_fixed_partitions(result_df, "subject_id") >= 400 * 20 / 100
    assert (
        collect_sorted_rows(result_df.drop("basket_id"))
        == [("1", 200, 400, 200)] * 20 + [("All", 200, 400, 200)] * 20
    )
