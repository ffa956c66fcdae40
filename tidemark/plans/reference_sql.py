"""Collects the DuckDB statements that restate each query, keyed by query name."""

from __future__ import annotations

from tidemark.plans import audits, customers, pipeline, quality, refine, reports, sketches, storage, streams, trends

ALL: dict[str, str] = {
    "stg_orders": reports.STG_ORDERS_SQL,
    "daily_revenue": reports.DAILY_REVENUE_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "top_products_by_volume": reports.TOP_PRODUCTS_BY_VOLUME_SQL,
    "product_sales": reports.PRODUCT_SALES_SQL,
    "total_orders": reports.TOTAL_ORDERS_SQL,
    "customer_order_summary": reports.CUSTOMER_ORDER_SUMMARY_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "revenue_by_category": reports.REVENUE_BY_CATEGORY_SQL,
    "unknown_product_orders": audits.UNKNOWN_PRODUCT_ORDERS_SQL,
    "amount_price_mismatch": audits.AMOUNT_PRICE_MISMATCH_SQL,
    "late_arrival_report": audits.LATE_ARRIVAL_REPORT_SQL,
    "duplicate_conflicts": audits.DUPLICATE_CONFLICTS_SQL,
    "data_quality_profile": audits.DATA_QUALITY_PROFILE_SQL,
    "silver_bronze_reconciliation": audits.SILVER_BRONZE_RECONCILIATION_SQL,
    "landing_gap_alerts": audits.LANDING_GAP_ALERTS_SQL,
    "late_revenue_restatement": audits.LATE_REVENUE_RESTATEMENT_SQL,
    "cumulative_daily_revenue": trends.CUMULATIVE_DAILY_REVENUE_SQL,
    "day_over_day_revenue_change": trends.DAY_OVER_DAY_REVENUE_CHANGE_SQL,
    "hourly_order_profile": trends.HOURLY_ORDER_PROFILE_SQL,
    "weekly_category_share": trends.WEEKLY_CATEGORY_SHARE_SQL,
    "product_daily_sales": trends.PRODUCT_DAILY_SALES_SQL,
    "monthly_category_rollup": trends.MONTHLY_CATEGORY_ROLLUP_SQL,
    "revenue_cube": trends.REVENUE_CUBE_SQL,
    "product_rank_by_category": trends.PRODUCT_RANK_BY_CATEGORY_SQL,
    "customer_rfm_scores": customers.CUSTOMER_RFM_SCORES_SQL,
    "customer_id_variants": customers.CUSTOMER_ID_VARIANTS_SQL,
    "customer_cohort_retention": customers.CUSTOMER_COHORT_RETENTION_SQL,
    "new_vs_returning_daily": customers.NEW_VS_RETURNING_DAILY_SQL,
    "repeat_order_intervals": customers.REPEAT_ORDER_INTERVALS_SQL,
    "customer_sessions": customers.CUSTOMER_SESSIONS_SQL,
    "source_freshness": quality.SOURCE_FRESHNESS_SQL,
    "quality_gate": quality.QUALITY_GATE_SQL,
    "silver_key_checks": quality.SILVER_KEY_CHECKS_SQL,
    "silver_repeated_keys": quality.SILVER_REPEATED_KEYS_SQL,
    "report_reconciliation": quality.REPORT_RECONCILIATION_SQL,
    "silver_schema_validation": quality.SILVER_SCHEMA_VALIDATION_SQL,
    "silver_load_audit": quality.SILVER_LOAD_AUDIT_SQL,
    "bronze_to_silver": refine.BRONZE_TO_SILVER_SQL,
    "silver_dedup_repair": refine.SILVER_DEDUP_REPAIR_SQL,
    "silver_upsert_latest": refine.SILVER_UPSERT_LATEST_SQL,
    "order_version_history": refine.ORDER_VERSION_HISTORY_SQL,
    "silver_change_feed": refine.SILVER_CHANGE_FEED_SQL,
    "daily_revenue_as_of": refine.DAILY_REVENUE_AS_OF_SQL,
    "retention_expiry": refine.RETENTION_EXPIRY_SQL,
    "price_orders": refine.PRICE_ORDERS_SQL,
    "assign_time_ordered_keys": refine.ASSIGN_TIME_ORDERED_KEYS_SQL,
    "unit_price_outliers": sketches.UNIT_PRICE_OUTLIERS_SQL,
    "bronze_landing": storage.BRONZE_LANDING_SQL,
    "silver_create": storage.SILVER_CREATE_SQL,
    "silver_append": storage.SILVER_APPEND_SQL,
    "silver_schema_merge": storage.SILVER_SCHEMA_MERGE_SQL,
    "silver_external_scan": storage.SILVER_EXTERNAL_SCAN_SQL,
    "gold_table_refresh": storage.GOLD_TABLE_REFRESH_SQL,
    "daily_medallion_run": pipeline.DAILY_MEDALLION_RUN_SQL,
    "incremental_bronze_load": pipeline.INCREMENTAL_BRONZE_LOAD_SQL,
    "streaming_bronze_ingest": streams.STREAMING_BRONZE_INGEST_SQL,
    "streaming_daily_revenue": streams.STREAMING_DAILY_REVENUE_SQL,
    "streaming_hourly_revenue_sliding": streams.STREAMING_HOURLY_REVENUE_SLIDING_SQL,
}
