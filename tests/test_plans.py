"""Plan shape: built-in expressions only, no single-task stage over order rows, stable under repartition."""

from dataclasses import replace

from orderlens.plans import analytics as A
from orderlens.plans import features as FE
from orderlens.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_stays_in_the_jvm_and_never_funnels(spark, sf001):
    t = load_tables(spark, sf001)
    plan = _plan(FE.build_delivery_dataset(t))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    t = load_tables(spark, sf001)
    plan = A.late_review_impact(t)._jdf.queryExecution().executedPlan().toString()
    assert "review_comment_message" not in plan and "order_approved_at" not in plan


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    shuffled = replace(
        t, shop_orders=t.shop_orders.repartition(13), order_items=t.order_items.repartition(3, "seller_id"),
        order_payments=t.order_payments.repartition(7),
    )
    a = sorted(map(tuple, FE.build_delivery_dataset(t).collect()))
    b = sorted(map(tuple, FE.build_delivery_dataset(shuffled).collect()))
    assert a == b
    g1 = sorted(map(tuple, A.purchase_gaps(t).collect()))
    g2 = sorted(map(tuple, A.purchase_gaps(shuffled).collect()))
    assert g1 == g2
