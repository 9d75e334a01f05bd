"""Catalog of the library's jobs.

``JOBS`` maps each job name to its function of (spark, tables_dir), which
returns the job's result as a DataFrame. ``REFERENCE_SQL`` maps jobs whose
result SQL can state exactly to a DuckDB statement over the same tables,
which the test suite compares with the job.
"""

from __future__ import annotations

from ledgerlens.plans import (allocation, approx, batch_run, cross_sell, customers, drivers, lifetime,
                              mart, models, products, profit, quality, recommendations, regions,
                              revisions, sampling, scorecard, sensitivity, snapshots, territory,
                              trends, views)
from ledgerlens.streaming import category_sales, feeds

JOBS = {
    "customer_average_order_cents": views.customer_average_order_cents,
    "customer_order_span": views.customer_order_span,
    "customer_territory_pairs": views.customer_territory_pairs,
    "customer_types": views.customer_types,
    "large_online_orders": views.large_online_orders,
    "order_customers": views.order_customers,
    "order_line_sums": views.order_line_sums,
    "order_tax_rate_values": views.order_tax_rate_values,
    "order_tax_rates": views.order_tax_rates,
    "order_total_check": views.order_total_check,
    "order_years": views.order_years,
    "orders_before_today": views.orders_before_today,
    "orders_per_year": views.orders_per_year,
    "orders_without_lines": views.orders_without_lines,
    "product_known_growth": views.product_known_growth,
    "product_line_counts": views.product_line_counts,
    "territory_average_order_value": views.territory_average_order_value,
    "territory_labels_table": views.territory_labels_table,
    "territory_order_revenue": views.territory_order_revenue,
    "territory_table": views.territory_table,
    "territory_with_profit": views.territory_with_profit,
    "order_status_funnel": trends.order_status_funnel,
    "freight_cost_share": trends.freight_cost_share,
    "territory_growth_profit": territory.territory_growth_profit,
    "territory_quartile_ranking": territory.territory_quartile_ranking,
    "territory_quartiles": territory.territory_quartiles,
    "budget_allocation": allocation.budget_allocation,
    "budget_allocation_low_cac": allocation.budget_allocation_low_cac,
    "territory_allocation_weights": allocation.territory_allocation_weights,
    "territory_efficiency_quartiles": allocation.territory_efficiency_quartiles,
    "territory_opportunity_score": allocation.territory_opportunity_score,
    "territory_unit_economics": allocation.territory_unit_economics,
    "territory_metrics": scorecard.territory_metrics,
    "territory_normalized_scores": scorecard.territory_normalized_scores,
    "territory_scorecard": scorecard.territory_scorecard,
    "territory_scorecard_order_revenue": scorecard.territory_scorecard_order_revenue,
    "territory_weighted_score": scorecard.territory_weighted_score,
    "category_growth_matrix": products.category_growth_matrix,
    "product_abc_classes": products.product_abc_classes,
    "product_annual_revenue": products.product_annual_revenue,
    "product_growth_matrix": products.product_growth_matrix,
    "product_growth_thresholds": products.product_growth_thresholds,
    "product_revenue_percent_rank": products.product_revenue_percent_rank,
    "product_revenue_percentiles": products.product_revenue_percentiles,
    "product_yoy_growth": products.product_yoy_growth,
    "top_products_per_category": products.top_products_per_category,
    "at_risk_revenue_by_territory": customers.at_risk_revenue_by_territory,
    "customer_abc_classes": customers.customer_abc_classes,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "customer_recency": customers.customer_recency,
    "customer_revenue_deciles": customers.customer_revenue_deciles,
    "customer_segment_summary": customers.customer_segment_summary,
    "customer_tertiles": customers.customer_tertiles,
    "customer_type_revenue_mix": customers.customer_type_revenue_mix,
    "customer_value_metrics": customers.customer_value_metrics,
    "repeat_purchase_intervals": customers.repeat_purchase_intervals,
    "segment_revenue_share": customers.segment_revenue_share,
    "top_customers_per_territory": customers.top_customers_per_territory,
    "category_affinity": cross_sell.category_affinity,
    "cross_sell_gaps": cross_sell.cross_sell_gaps,
    "cross_sell_priority": cross_sell.cross_sell_priority,
    "cross_sell_recommendations": cross_sell.cross_sell_recommendations,
    "cross_sell_territory_totals": cross_sell.cross_sell_territory_totals,
    "customer_category_history": cross_sell.customer_category_history,
    "customer_category_never_bought": cross_sell.customer_category_never_bought,
    "high_margin_categories": cross_sell.high_margin_categories,
    "account_number_mismatch": quality.account_number_mismatch,
    "order_header_current": quality.order_header_current,
    "order_header_quarantine": quality.order_header_quarantine,
    "order_line_dedupe": quality.order_line_dedupe,
    "order_line_quarantine": quality.order_line_quarantine,
    "order_subtotal_reconciliation": quality.order_subtotal_reconciliation,
    "referential_integrity_report": quality.referential_integrity_report,
    "sales_model_load": quality.sales_model_load,
    "sell_window_violations": quality.sell_window_violations,
    "territory_sales_reconciliation": quality.territory_sales_reconciliation,
    "basket_size_distribution": trends.basket_size_distribution,
    "category_revenue_by_territory": trends.category_revenue_by_territory,
    "discount_cost_by_offer": trends.discount_cost_by_offer,
    "monthly_revenue_trend": trends.monthly_revenue_trend,
    "order_amount_text": trends.order_amount_text,
    "product_pair_affinity": trends.product_pair_affinity,
    "sales_person_performance": trends.sales_person_performance,
    "shipping_lead_time": trends.shipping_lead_time,
    "territory_annual_growth": trends.territory_annual_growth,
    "territory_revenue_share": trends.territory_revenue_share,
    "territory_year_distinct_counts": trends.territory_year_distinct_counts,
    "territory_revenue_trend_forecast": models.territory_revenue_trend_forecast,
    "sales_analytics_batch_run": batch_run.sales_analytics_batch_run,
    "stream_current_orders": feeds.stream_current_orders,
    "stream_customer_activity": feeds.stream_customer_activity,
    "stream_late_arrivals": feeds.stream_late_arrivals,
    "stream_product_line_totals": feeds.stream_product_line_totals,
    "stream_territory_monthly_revenue": feeds.stream_territory_monthly_revenue,
    "approx_customer_revenue_tertiles": customers.approx_customer_revenue_tertiles,
    "approx_distinct_customers_by_territory_month": approx.approx_distinct_customers_by_territory_month,
    "approx_line_total_quantiles": approx.approx_line_total_quantiles,
    "approx_frequent_products": approx.approx_frequent_products,
    "customer_rfm_clusters": models.customer_rfm_clusters,
    "customer_churn_model": models.customer_churn_model,
    "product_demand_forecast": models.product_demand_forecast,
    "stratified_order_sample": sampling.stratified_order_sample,
    "sales_line_mart": mart.sales_line_mart,
    "regional_sales_rollup": regions.regional_sales_rollup,
    "store_account_concentration": regions.store_account_concentration,
    "product_recommendations": recommendations.product_recommendations,
    "customer_lifetime_value": lifetime.customer_lifetime_value,
    "customer_segment_migration": customers.customer_segment_migration,
    "report_threshold_sensitivity": sensitivity.report_threshold_sensitivity,
    "scorecard_weight_sensitivity": sensitivity.scorecard_weight_sensitivity,
    "revision_impact": revisions.revision_impact,
    "revenue_restatements": revisions.revenue_restatements,
    "product_profitability": profit.product_profitability,
    "cost_change_impact": profit.cost_change_impact,
    "revenue_change_drivers": drivers.revenue_change_drivers,
    "territory_growth_confidence": drivers.territory_growth_confidence,
    "customer_monthly_features": snapshots.customer_monthly_features,
    "stream_category_sales": category_sales.stream_category_sales,
}

REFERENCE_SQL = {
    "customer_average_order_cents": views.CUSTOMER_AVERAGE_ORDER_CENTS_SQL,
    "customer_order_span": views.CUSTOMER_ORDER_SPAN_SQL,
    "customer_territory_pairs": views.CUSTOMER_TERRITORY_PAIRS_SQL,
    "customer_types": views.CUSTOMER_TYPES_SQL,
    "large_online_orders": views.LARGE_ONLINE_ORDERS_SQL,
    "order_customers": views.ORDER_CUSTOMERS_SQL,
    "order_line_sums": views.ORDER_LINE_SUMS_SQL,
    "order_tax_rate_values": views.ORDER_TAX_RATE_VALUES_SQL,
    "order_tax_rates": views.ORDER_TAX_RATES_SQL,
    "order_total_check": views.ORDER_TOTAL_CHECK_SQL,
    "order_years": views.ORDER_YEARS_SQL,
    "orders_before_today": views.ORDERS_BEFORE_TODAY_SQL,
    "orders_per_year": views.ORDERS_PER_YEAR_SQL,
    "orders_without_lines": views.ORDERS_WITHOUT_LINES_SQL,
    "product_known_growth": views.PRODUCT_KNOWN_GROWTH_SQL,
    "product_line_counts": views.PRODUCT_LINE_COUNTS_SQL,
    "territory_average_order_value": views.TERRITORY_AVERAGE_ORDER_VALUE_SQL,
    "territory_labels_table": views.TERRITORY_LABELS_TABLE_SQL,
    "territory_order_revenue": views.TERRITORY_ORDER_REVENUE_SQL,
    "territory_table": views.TERRITORY_TABLE_SQL,
    "territory_with_profit": views.TERRITORY_WITH_PROFIT_SQL,
    "order_status_funnel": trends.ORDER_STATUS_FUNNEL_SQL,
    "freight_cost_share": trends.FREIGHT_COST_SHARE_SQL,
    "territory_growth_profit": territory.TERRITORY_GROWTH_PROFIT_SQL,
    "territory_quartile_ranking": territory.TERRITORY_QUARTILE_RANKING_SQL,
    "territory_quartiles": territory.TERRITORY_QUARTILES_SQL,
    "budget_allocation": allocation.BUDGET_ALLOCATION_SQL,
    "budget_allocation_low_cac": allocation.BUDGET_ALLOCATION_LOW_CAC_SQL,
    "territory_allocation_weights": allocation.TERRITORY_ALLOCATION_WEIGHTS_SQL,
    "territory_efficiency_quartiles": allocation.TERRITORY_EFFICIENCY_QUARTILES_SQL,
    "territory_opportunity_score": allocation.TERRITORY_OPPORTUNITY_SCORE_SQL,
    "territory_unit_economics": allocation.TERRITORY_UNIT_ECONOMICS_SQL,
    "territory_metrics": scorecard.TERRITORY_METRICS_SQL,
    "territory_normalized_scores": scorecard.TERRITORY_NORMALIZED_SCORES_SQL,
    "territory_scorecard": scorecard.TERRITORY_SCORECARD_SQL,
    "territory_scorecard_order_revenue": scorecard.TERRITORY_SCORECARD_ORDER_REVENUE_SQL,
    "territory_weighted_score": scorecard.TERRITORY_WEIGHTED_SCORE_SQL,
    "category_growth_matrix": products.CATEGORY_GROWTH_MATRIX_SQL,
    "product_abc_classes": products.PRODUCT_ABC_CLASSES_SQL,
    "product_annual_revenue": products.PRODUCT_ANNUAL_REVENUE_SQL,
    "product_growth_matrix": products.PRODUCT_GROWTH_MATRIX_SQL,
    "product_growth_thresholds": products.PRODUCT_GROWTH_THRESHOLDS_SQL,
    "product_revenue_percent_rank": products.PRODUCT_REVENUE_PERCENT_RANK_SQL,
    "product_revenue_percentiles": products.PRODUCT_REVENUE_PERCENTILES_SQL,
    "product_yoy_growth": products.PRODUCT_YOY_GROWTH_SQL,
    "top_products_per_category": products.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "at_risk_revenue_by_territory": customers.AT_RISK_REVENUE_BY_TERRITORY_SQL,
    "customer_abc_classes": customers.CUSTOMER_ABC_CLASSES_SQL,
    "customer_cohort_retention": customers.CUSTOMER_COHORT_RETENTION_SQL,
    "customer_recency": customers.CUSTOMER_RECENCY_SQL,
    "customer_revenue_deciles": customers.CUSTOMER_REVENUE_DECILES_SQL,
    "customer_segment_summary": customers.CUSTOMER_SEGMENT_SUMMARY_SQL,
    "customer_tertiles": customers.CUSTOMER_TERTILES_SQL,
    "customer_type_revenue_mix": customers.CUSTOMER_TYPE_REVENUE_MIX_SQL,
    "customer_value_metrics": customers.CUSTOMER_VALUE_METRICS_SQL,
    "repeat_purchase_intervals": customers.REPEAT_PURCHASE_INTERVALS_SQL,
    "segment_revenue_share": customers.SEGMENT_REVENUE_SHARE_SQL,
    "top_customers_per_territory": customers.TOP_CUSTOMERS_PER_TERRITORY_SQL,
    "category_affinity": cross_sell.CATEGORY_AFFINITY_SQL,
    "cross_sell_gaps": cross_sell.CROSS_SELL_GAPS_SQL,
    "cross_sell_priority": cross_sell.CROSS_SELL_PRIORITY_SQL,
    "cross_sell_recommendations": cross_sell.CROSS_SELL_RECOMMENDATIONS_SQL,
    "cross_sell_territory_totals": cross_sell.CROSS_SELL_TERRITORY_TOTALS_SQL,
    "customer_category_history": cross_sell.CUSTOMER_CATEGORY_HISTORY_SQL,
    "customer_category_never_bought": cross_sell.CUSTOMER_CATEGORY_NEVER_BOUGHT_SQL,
    "high_margin_categories": cross_sell.HIGH_MARGIN_CATEGORIES_SQL,
    "account_number_mismatch": quality.ACCOUNT_NUMBER_MISMATCH_SQL,
    "order_header_current": quality.ORDER_HEADER_CURRENT_SQL,
    "order_header_quarantine": quality.ORDER_HEADER_QUARANTINE_SQL,
    "order_line_dedupe": quality.ORDER_LINE_DEDUPE_SQL,
    "order_line_quarantine": quality.ORDER_LINE_QUARANTINE_SQL,
    "order_subtotal_reconciliation": quality.ORDER_SUBTOTAL_RECONCILIATION_SQL,
    "referential_integrity_report": quality.REFERENTIAL_INTEGRITY_REPORT_SQL,
    "sales_model_load": quality.SALES_MODEL_LOAD_SQL,
    "sell_window_violations": quality.SELL_WINDOW_VIOLATIONS_SQL,
    "territory_sales_reconciliation": quality.TERRITORY_SALES_RECONCILIATION_SQL,
    "basket_size_distribution": trends.BASKET_SIZE_DISTRIBUTION_SQL,
    "category_revenue_by_territory": trends.CATEGORY_REVENUE_BY_TERRITORY_SQL,
    "discount_cost_by_offer": trends.DISCOUNT_COST_BY_OFFER_SQL,
    "monthly_revenue_trend": trends.MONTHLY_REVENUE_TREND_SQL,
    "order_amount_text": trends.ORDER_AMOUNT_TEXT_SQL,
    "product_pair_affinity": trends.PRODUCT_PAIR_AFFINITY_SQL,
    "sales_person_performance": trends.SALES_PERSON_PERFORMANCE_SQL,
    "shipping_lead_time": trends.SHIPPING_LEAD_TIME_SQL,
    "territory_annual_growth": trends.TERRITORY_ANNUAL_GROWTH_SQL,
    "territory_revenue_share": trends.TERRITORY_REVENUE_SHARE_SQL,
    "territory_year_distinct_counts": trends.TERRITORY_YEAR_DISTINCT_COUNTS_SQL,
    "territory_revenue_trend_forecast": models.TERRITORY_REVENUE_TREND_FORECAST_SQL,
    "sales_analytics_batch_run": batch_run.SALES_ANALYTICS_BATCH_RUN_SQL,
    "stream_current_orders": feeds.STREAM_CURRENT_ORDERS_SQL,
    "stream_customer_activity": feeds.STREAM_CUSTOMER_ACTIVITY_SQL,
    "stream_late_arrivals": feeds.STREAM_LATE_ARRIVALS_SQL,
    "stream_product_line_totals": feeds.STREAM_PRODUCT_LINE_TOTALS_SQL,
    "stream_territory_monthly_revenue": feeds.STREAM_TERRITORY_MONTHLY_REVENUE_SQL,
    "sales_line_mart": mart.SALES_LINE_MART_SQL,
    "regional_sales_rollup": regions.REGIONAL_SALES_ROLLUP_SQL,
    "store_account_concentration": regions.STORE_ACCOUNT_CONCENTRATION_SQL,
    "customer_segment_migration": customers.CUSTOMER_SEGMENT_MIGRATION_SQL,
    "report_threshold_sensitivity": sensitivity.REPORT_THRESHOLD_SENSITIVITY_SQL,
    "scorecard_weight_sensitivity": sensitivity.SCORECARD_WEIGHT_SENSITIVITY_SQL,
    "revision_impact": revisions.REVISION_IMPACT_SQL,
    "revenue_restatements": revisions.REVENUE_RESTATEMENTS_SQL,
    "product_profitability": profit.PRODUCT_PROFITABILITY_SQL,
    "cost_change_impact": profit.COST_CHANGE_IMPACT_SQL,
    "revenue_change_drivers": drivers.REVENUE_CHANGE_DRIVERS_SQL,
    "customer_monthly_features": snapshots.CUSTOMER_MONTHLY_FEATURES_SQL,
    "stream_category_sales": category_sales.STREAM_CATEGORY_SALES_SQL,
}
