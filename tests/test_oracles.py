"""Each job at the 0.01 scale against an independent SQL statement of what it returns."""

import pytest

from shoplens.operators import activity, catalog, cohorts, customers, facts, hierarchy, lookups, orders, products, segments, sellers
from shoplens.plans import adhoc, analytics, reports
from shoplens.operators import ledger, loading, logs, passthrough, privacy, promotions, quality, statements, timeseries
from shoplens.plans import catalog as catalog_jobs
from shoplens.plans import ledger as ledger_jobs
from shoplens.plans import quality as quality_jobs
from shoplens.plans import streams as stream_jobs
from shoplens.streaming import aggregates as stream_aggregates
from shoplens.streaming import catalog as catalog_stream
from tests.compare import assert_same

CASES = {
    "customer_segments": (reports.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    "list_users": (reports.list_users, lookups.LIST_USERS_SQL),
    "users_by_id": (reports.users_by_id, lookups.USERS_BY_ID_SQL),
    "users_by_email": (reports.users_by_email, lookups.USERS_BY_EMAIL_SQL),
    "users_registered_after": (reports.users_registered_after, lookups.USERS_REGISTERED_AFTER_SQL),
    "users_name_like": (reports.users_name_like, lookups.USERS_NAME_LIKE_SQL),
    "count_users": (reports.count_users, lookups.COUNT_USERS_SQL),
    "user_orders_page": (reports.user_orders_page, lookups.USER_ORDERS_PAGE_SQL),
    "products_in_price_range": (reports.products_in_price_range, lookups.PRODUCTS_IN_PRICE_RANGE_SQL),
    "count_products_in_range": (reports.count_products_in_range, lookups.COUNT_PRODUCTS_IN_RANGE_SQL),
    "search_products": (reports.search_products, lookups.SEARCH_PRODUCTS_SQL),
    "order_details": (reports.order_details, lookups.ORDER_DETAILS_SQL),
    "user_order_analytics": (reports.user_order_analytics, orders.USER_ORDER_ANALYTICS_SQL),
    "top_customers": (reports.top_customers, orders.TOP_CUSTOMERS_SQL),
    "monthly_order_stats": (reports.monthly_order_stats, orders.MONTHLY_ORDER_STATS_SQL),
    "users_with_total_above": (reports.users_with_total_above, orders.USERS_WITH_TOTAL_ABOVE_SQL),
    "users_with_order_count": (reports.users_with_order_count, orders.USERS_WITH_ORDER_COUNT_SQL),
    "top_selling_products": (reports.top_selling_products, orders.TOP_SELLING_PRODUCTS_SQL),
    "city_top_buyers": (reports.city_top_buyers, orders.CITY_TOP_BUYERS_SQL),
    "region_status_summary": (reports.region_status_summary, orders.REGION_STATUS_SUMMARY_SQL),
    "user_statistics": (reports.user_statistics, orders.USER_STATISTICS_SQL),
    "vip_customers": (reports.vip_customers, orders.VIP_CUSTOMERS_SQL),
    "tier_activity": (reports.tier_activity, orders.TIER_ACTIVITY_SQL),
    "upsell_candidates": (reports.upsell_candidates, orders.UPSELL_CANDIDATES_SQL),
    "seller_ranking": (analytics.seller_ranking, sellers.SELLER_RANKING_SQL),
    "top_sellers": (analytics.top_sellers, sellers.TOP_SELLERS_SQL),
    "ranking_violations": (analytics.ranking_violations, sellers.RANKING_VIOLATIONS_SQL),
    "seller_vs_region": (analytics.seller_vs_region, sellers.SELLER_VS_REGION_SQL),
    "seller_quartile": (analytics.seller_quartile, sellers.SELLER_QUARTILE_SQL),
    "daily_running_totals": (analytics.daily_running_totals, sellers.DAILY_RUNNING_TOTALS_SQL),
    "abc_analysis": (analytics.abc_analysis, products.ABC_ANALYSIS_SQL),
    "abc_xyz": (analytics.abc_xyz, products.ABC_XYZ_SQL),
    "product_trends": (analytics.product_trends, products.PRODUCT_TRENDS_SQL),
    "unsold_products": (analytics.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    "category_growth": (analytics.category_growth, products.CATEGORY_GROWTH_SQL),
    "sales_by_dimension": (analytics.sales_by_dimension, products.SALES_BY_DIMENSION_SQL),
    "anomalous_orders": (analytics.anomalous_orders, products.ANOMALOUS_ORDERS_SQL),
    "category_hierarchy": (analytics.category_hierarchy, hierarchy.CATEGORY_HIERARCHY_SQL),
    "org_sales_hierarchy": (analytics.org_sales_hierarchy, hierarchy.ORG_SALES_HIERARCHY_SQL),
    "cohort_retention": (analytics.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "sales_time_series": (analytics.sales_time_series, timeseries.SALES_TIME_SERIES_SQL),
    "sales_forecast": (analytics.sales_forecast, timeseries.SALES_FORECAST_SQL),
    "sales_forecast_linear": (analytics.sales_forecast_linear, timeseries.SALES_FORECAST_LINEAR_SQL),
    "user_activity": (analytics.user_activity, activity.USER_ACTIVITY_SQL),
    "catalog_bulk_load": (catalog_jobs.catalog_bulk_load, catalog.CATALOG_BULK_LOAD_SQL),
    "catalog_upsert": (catalog_jobs.catalog_upsert, catalog.CATALOG_UPSERT_SQL),
    "catalog_update": (catalog_jobs.catalog_update, catalog.CATALOG_UPDATE_SQL),
    "catalog_delete": (catalog_jobs.catalog_delete, catalog.CATALOG_DELETE_SQL),
    "catalog_insert_missing": (catalog_jobs.catalog_insert_missing, catalog.CATALOG_INSERT_MISSING_SQL),
    "transfer_postings": (ledger_jobs.transfer_postings, ledger.TRANSFER_POSTINGS_SQL),
    "count_postings_at_least": (ledger_jobs.count_postings_at_least, ledger.COUNT_POSTINGS_AT_LEAST_SQL),
    "account_balances": (ledger_jobs.account_balances, ledger.ACCOUNT_BALANCES_SQL),
    "transaction_history": (ledger_jobs.transaction_history, ledger.TRANSACTION_HISTORY_SQL),
    "reconcile_balances": (ledger_jobs.reconcile_balances, ledger.RECONCILE_BALANCES_SQL),
    "incident_rate": (ledger_jobs.incident_rate, logs.INCIDENT_RATE_SQL),
    "settle_transfers": (ledger_jobs.settle_transfers, ledger.SETTLE_TRANSFERS_SQL),
    "backfill_order_columns": (quality_jobs.backfill_order_columns, quality.BACKFILL_ORDER_COLUMNS_SQL),
    "constraint_audit": (quality_jobs.constraint_audit, quality.CONSTRAINT_AUDIT_SQL),
    "order_total_mismatches": (quality_jobs.order_total_mismatches, quality.ORDER_TOTAL_MISMATCHES_SQL),
    "read_table": (quality_jobs.read_table, quality_jobs.READ_TABLE_SQL),
    "write_table": (quality_jobs.write_table, quality_jobs.WRITE_TABLE_SQL),
    "export_csv": (quality_jobs.export_csv, quality_jobs.EXPORT_CSV_SQL),
    "cluster_table": (quality_jobs.cluster_table, quality_jobs.CLUSTER_TABLE_SQL),
    "sales_cube": (analytics.sales_cube, facts.SALES_CUBE_SQL),
    "promotion_results": (analytics.promotion_results, promotions.PROMOTION_RESULTS_SQL),
    "pass_through_transfers": (ledger_jobs.pass_through_transfers, passthrough.PASS_THROUGH_TRANSFERS_SQL),
    "load_constrained_tables": (quality_jobs.load_constrained_tables, loading.LOAD_CONSTRAINED_TABLES_SQL),
    "erase_customers": (quality_jobs.erase_customers, privacy.ERASE_CUSTOMERS_SQL),
    "interleave_products": (quality_jobs.interleave_products, quality_jobs.INTERLEAVE_PRODUCTS_SQL),
    "order_revenue_stream": (stream_jobs.order_revenue_stream, stream_aggregates.ORDER_REVENUE_STREAM_SQL),
    "transfer_incident_stream": (stream_jobs.transfer_incident_stream, stream_aggregates.TRANSFER_INCIDENT_STREAM_SQL),
    "catalog_change_stream": (stream_jobs.catalog_change_stream, catalog_stream.CATALOG_CHANGE_STREAM_SQL),
    "stock_valuation": (analytics.stock_valuation, hierarchy.STOCK_VALUATION_SQL),
    "refund_rate_by_region": (analytics.refund_rate_by_region, sellers.REFUND_RATE_BY_REGION_SQL),
    "seller_commission": (analytics.seller_commission, sellers.SELLER_COMMISSION_SQL),
    "review_quality": (analytics.review_quality, products.REVIEW_QUALITY_SQL),
    "blocking_pairs": (analytics.blocking_pairs, logs.BLOCKING_PAIRS_SQL),
    "account_statements": (ledger_jobs.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
    "merge_customers": (analytics.merge_customers, customers.MERGE_CUSTOMERS_SQL),
    "recommended_products": (analytics.recommended_products, products.RECOMMENDED_PRODUCTS_SQL),
    "sales_facts": (analytics.sales_facts, facts.SALES_FACTS_SQL),
    "run_sql": (adhoc.run_sql, adhoc.RUN_SQL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_runs_on_odd_rows(spark, data_root, name):
    """The small table copy with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
