"""Each query against the SQL of its result, run by DuckDB, on the shipped test tables."""

import os

import pytest

from sheetwise.plans import checks, loading, matching, profiles, reports
from tests.oracle import assert_same

CASES = {
    "quality_report": (checks.quality_report, checks.QUALITY_REPORT_SQL),
    "gate_verdicts": (checks.gate_verdicts, checks.GATE_VERDICTS_SQL),
    "failure_report": (checks.failure_report, checks.FAILURE_REPORT_SQL),
    "reject_failed_sheets": (checks.reject_failed_sheets, checks.REJECT_FAILED_SHEETS_SQL),
    "row_violations": (checks.row_violations, checks.ROW_VIOLATIONS_SQL),
    "duplicate_order_numbers": (checks.duplicate_order_numbers,
                                checks.DUPLICATE_ORDER_NUMBERS_SQL),
    "price_mismatches": (checks.price_mismatches, checks.PRICE_MISMATCHES_SQL),
    "parse_payment_dates": (checks.parse_payment_dates, checks.PARSE_PAYMENT_DATES_SQL),
    "unloaded_orders": (checks.unloaded_orders, checks.UNLOADED_ORDERS_SQL),
    "rejection_rate_by_month": (checks.rejection_rate_by_month,
                                checks.REJECTION_RATE_BY_MONTH_SQL),
    "spelling_variants": (profiles.spelling_variants, profiles.SPELLING_VARIANTS_SQL),
    "column_profile": (profiles.column_profile, profiles.COLUMN_PROFILE_SQL),
    "batch_profile": (profiles.batch_profile, profiles.BATCH_PROFILE_SQL),
    "resent_sheets": (profiles.resent_sheets, profiles.RESENT_SHEETS_SQL),
    "late_rows": (profiles.late_rows, profiles.LATE_ROWS_SQL),
    "resent_order_conflicts": (profiles.resent_order_conflicts,
                               profiles.RESENT_ORDER_CONFLICTS_SQL),
    "product_type_conflicts": (profiles.product_type_conflicts,
                               profiles.PRODUCT_TYPE_CONFLICTS_SQL),
    "replay_unsafe_sheets": (profiles.replay_unsafe_sheets, profiles.REPLAY_UNSAFE_SHEETS_SQL),
    "out_of_order_sheets": (profiles.out_of_order_sheets, profiles.OUT_OF_ORDER_SHEETS_SQL),
    "price_outliers": (profiles.price_outliers, profiles.PRICE_OUTLIERS_SQL),
    "dimension_integrity_audit": (profiles.dimension_integrity_audit,
                                  profiles.DIMENSION_INTEGRITY_AUDIT_SQL),
    "foreign_key_audit": (profiles.foreign_key_audit, profiles.FOREIGN_KEY_AUDIT_SQL),
    "revenue_by_delivery": (reports.revenue_by_delivery, reports.REVENUE_BY_DELIVERY_SQL),
    "revenue_by_product_type": (reports.revenue_by_product_type,
                                reports.REVENUE_BY_PRODUCT_TYPE_SQL),
    "monthly_revenue_by_currency": (reports.monthly_revenue_by_currency,
                                    reports.MONTHLY_REVENUE_BY_CURRENCY_SQL),
    "revenue_rollup_country_city": (reports.revenue_rollup_country_city,
                                    reports.REVENUE_ROLLUP_COUNTRY_CITY_SQL),
    "top_products_per_type": (reports.top_products_per_type, reports.TOP_PRODUCTS_PER_TYPE_SQL),
    "delivery_as_of": (reports.delivery_as_of, reports.DELIVERY_AS_OF_SQL),
    "orders_on_expired_rows": (reports.orders_on_expired_rows,
                               reports.ORDERS_ON_EXPIRED_ROWS_SQL),
    "payment_code_case_collisions": (reports.payment_code_case_collisions,
                                     reports.PAYMENT_CODE_CASE_COLLISIONS_SQL),
    "denormalized_orders": (reports.denormalized_orders, reports.DENORMALIZED_ORDERS_SQL),
    "client_running_revenue": (reports.client_running_revenue,
                               reports.CLIENT_RUNNING_REVENUE_SQL),
    "first_last_order_per_delivery": (reports.first_last_order_per_delivery,
                                      reports.FIRST_LAST_ORDER_PER_DELIVERY_SQL),
    "revenue_cube_payment_type_currency": (reports.revenue_cube_payment_type_currency,
                                           reports.REVENUE_CUBE_PAYMENT_TYPE_CURRENCY_SQL),
    "order_line_counts": (reports.order_line_counts, reports.ORDER_LINE_COUNTS_SQL),
    "top_clients_by_revenue": (reports.top_clients_by_revenue,
                               reports.TOP_CLIENTS_BY_REVENUE_SQL),
    "current_rows_per_client": (reports.current_rows_per_client,
                                reports.CURRENT_ROWS_PER_CLIENT_SQL),
    "scd2_expire": (loading.scd2_expire, loading.SCD2_EXPIRE_SQL),
    "scd2_insert": (loading.scd2_insert, loading.SCD2_INSERT_SQL),
    "load_delivery_dimension": (loading.load_delivery_dimension,
                                loading.LOAD_DELIVERY_DIMENSION_SQL),
    "scd1_update": (loading.scd1_update, loading.SCD1_UPDATE_SQL),
    "scd1_insert": (loading.scd1_insert, loading.SCD1_INSERT_SQL),
    "load_product_dimension": (loading.load_product_dimension,
                               loading.LOAD_PRODUCT_DIMENSION_SQL),
    "scd0_insert": (loading.scd0_insert, loading.SCD0_INSERT_SQL),
    "fact_load": (loading.fact_load, loading.FACT_LOAD_SQL),
    "run_ingest": (loading.run_ingest, loading.RUN_INGEST_SQL),
    "product_price_as_of": (loading.product_price_as_of, loading.PRODUCT_PRICE_AS_OF_SQL),
    "revenue_by_delivery_after_run": (reports.revenue_by_delivery_after_run,
                                      reports.REVENUE_BY_DELIVERY_AFTER_RUN_SQL),
}


def _cases():
    return CASES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(_cases()))
def test_query_matches_its_sql(spark, data_root, scale, name):
    fn, sql = _cases()[name]
    folder = os.path.join(data_root, scale)
    assert_same(fn(spark, folder), folder, sql)
