"""Physical plans: no nested-loop or cartesian joins, scans read only what they need."""

import os

import pytest

from sheetwise.operators.loads import load_star, new_payments
from sheetwise.plans import  checks, matching, profiles, reports
from sheetwise.plans.common import accepted_staged, loadable_sheets, verdicts
from sheetwise.sources.tables import Tables

QUERIES = [
    checks.quality_report, checks.gate_verdicts, checks.failure_report, checks.row_violations,
    checks.duplicate_order_numbers, checks.price_mismatches, checks.unloaded_orders,
    checks.rejection_rate_by_month, profiles.spelling_variants, profiles.column_profile,
    profiles.batch_profile, profiles.resent_sheets, profiles.late_rows,
    profiles.resent_order_conflicts, profiles.product_type_conflicts,
    profiles.replay_unsafe_sheets, profiles.out_of_order_sheets, profiles.price_outliers,
    profiles.dimension_integrity_audit, profiles.foreign_key_audit,
    matching.similar_client_names, reports.revenue_by_delivery,
    reports.revenue_by_product_type, reports.monthly_revenue_by_currency,
    reports.revenue_rollup_country_city, reports.top_products_per_type,
    reports.orders_on_expired_rows, reports.payment_code_case_collisions,
    reports.denormalized_orders, reports.client_running_revenue,
    reports.first_last_order_per_delivery, reports.revenue_cube_payment_type_currency,
    reports.order_line_counts, reports.top_clients_by_revenue, reports.current_rows_per_client,
    
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_nested_loop_or_cartesian_join(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_backfill_plan_uses_equi_joins_only(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    star = load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact,
                     accepted_staged(t, verdicts(t)))
    for df in (star.delivery, star.product, star.payment, star.new_facts):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = checks.price_mismatches(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ClientName" not in scan and "DeliveryAddress" not in scan


def _nodes(node):
    yield node
    for i in range(node.children().size()):
        yield from _nodes(node.children().apply(i))


def _inputs(df, kind: str) -> list:
    """Inputs of the plan's joins or aggregates, without joins to a broadcast table."""
    return [n.children().apply(i) for n in _nodes(df._jdf.queryExecution().optimizedPlan())
            if n.nodeName() == kind and not (kind == "Join" and "broadcast" in n.hint().toString())
            for i in range(n.children().size())]


def _columns(node) -> str:
    return node.output().mkString(" ")


def test_row_violations_join_keys_and_values_only(spark, data_root):
    joined = _inputs(checks.row_violations(spark, os.path.join(data_root, "sf0.001")), "Join")
    assert joined and not any("ClientName" in _columns(n) for n in joined)


def test_rejected_rows_stay_where_they_are_read(spark, data_root):
    joined = _inputs(checks.rejected_rows(Tables(spark, os.path.join(data_root, "sf0.001"))), "Join")
    assert joined and not any("SheetRow" in _columns(n) for n in joined)


def test_sheet_choice_joins_one_row_per_sheet(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    whole = loadable_sheets(t, t.sheets.selectExpr("BatchId", "true passed"))
    order_rows = [n for n in _inputs(whole, "Join") if "order_rows" in n.toString() or n.nodeName() == "Aggregate"]
    assert [n.nodeName() for n in order_rows] == ["Aggregate"]


def test_type_conflicts_compare_whole_rows_of_ties_only(spark, data_root):
    df = profiles.product_type_conflicts(spark, os.path.join(data_root, "sf0.001"))
    wide = [n for n in _inputs(df, "Aggregate") if "DeliveryAddress" in _columns(n)]
    assert wide and all(any(m.nodeName() == "Join" for m in _nodes(n)) for n in wide)


def test_fact_load_moves_rows_without_product_names(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    star = load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact,
                     accepted_staged(t, t.sheets.selectExpr("BatchId", "true passed")))
    lookups = [n for n in _nodes(star.new_facts._jdf.queryExecution().optimizedPlan())
               if n.nodeName() == "Join" and n.joinType().toString() == "Inner" and "TotalPrice" in _columns(n)
               and "broadcast" not in n.hint().toString()]
    assert len(lookups) == 1 and not any("kname" in _columns(n) for n in lookups)


def test_fact_load_works_out_identities_for_looked_up_rows_only(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    star = load_star(t.prior_delivery, t.prior_product, t.prior_payment, t.prior_fact,
                     accepted_staged(t, t.sheets.selectExpr("BatchId", "true passed")))
    nodes = list(_nodes(star.new_facts._jdf.queryExecution().optimizedPlan()))
    assert not any("md5(" in n.simpleString(100) for n in nodes if n.nodeName() == "Filter")
    keyed = [n for n in nodes if n.nodeName() == "Project" and "md5(" in n.simpleString(100)]
    assert len(keyed) == 2
    assert all(any(m.nodeName() == "Join" and m.joinType().toString() in ("LeftAnti", "LeftSemi") for m in _nodes(n))
               for n in keyed)


def test_payments_move_without_keys_that_their_texts_give(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    new = new_payments(t.prior_payment, accepted_staged(t, t.sheets.selectExpr("BatchId", "true passed")))
    moved = [_columns(n) for n in _nodes(new._jdf.queryExecution().optimizedPlan())
             if n.nodeName() == "RepartitionByExpression"]
    assert len(moved) == 1 and "PaymentType" in moved[0] and "kt" not in moved[0]


def _joins(df):
    return [n for n in _nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]


def test_wide_orders_take_delivery_columns_last(spark, data_root):
    last, *earlier = _joins(reports.denormalized_orders(spark, os.path.join(data_root, "sf0.001")))
    assert "DeliveryAddress" in _columns(last) and len(earlier) == 2
    assert not any("DeliveryAddress" in _columns(n) for n in earlier)
