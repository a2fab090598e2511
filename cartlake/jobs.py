"""Job registry for the CLI, keyed by job name."""

from cartlake.models import complaints, delivery, demand, recommendations, segments
from cartlake.plans import (
    batch,
    cataloging,
    changes,
    cleaning,
    conversion,
    dimensions,
    erasure,
    joining,
    late_items,
    publishing,
    quarantine,
    refreshing,
    scheduled,
)
from cartlake.reports import (
    baskets,
    buyers,
    deliveries,
    estimates,
    finance,
    freight,
    geography,
    reviews,
    sales,
    sellers,
)
from cartlake.streaming import aggregates, alerts, bundles, ingest, matching

JOBS = {
    job.__name__: job
    for job in (
        batch.run_lake_batch,
        batch.quarantine_summary,
        cataloging.catalog_joined_table,
        cataloging.query_sql,
        changes.upsert_orders,
        changes.refresh_order_summary,
        changes.order_status_history,
        changes.daily_status_counts,
        changes.order_snapshot_diff,
        changes.late_arrival_report,
        cleaning.profile_columns,
        cleaning.cast_columns,
        cleaning.normalize_text,
        cleaning.handle_nulls,
        cleaning.deduplicate_exact,
        cleaning.deduplicate_by_key,
        cleaning.split_rejects,
        cleaning.clean_staged_lines,
        cleaning.clean_zone_tables,
        conversion.convert_to_parquet,
        conversion.scan_landing_csv,
        conversion.validate_landing_files,
        conversion.infer_landing_types,
        conversion.landing_freshness,
        dimensions.zip_dimension,
        dimensions.product_dimension,
        dimensions.repair_city_names,
        joining.join_order_items,
        joining.join_order_totals,
        joining.order_facts,
        joining.find_orphans,
        late_items.merge_late_items,
        publishing.scan_zone,
        publishing.publish_after_audit,
        scheduled.scheduled_landing_runs,
        scheduled.incremental_lake_batch,
        refreshing.refresh_wide_items,
        refreshing.refresh_seller_figures,
        quarantine.replay_quarantine,
        erasure.erase_buyers,
        baskets.products_bought_together,
        baskets.frequent_product_kits,
        baskets.product_rank,
        baskets.seller_groups,
        buyers.buyer_cohort_retention,
        buyers.buyer_rfm,
        deliveries.delivery_times,
        deliveries.delivery_summary,
        deliveries.carrier_seller_deliveries,
        deliveries.delivery_lanes,
        deliveries.late_delivery_causes,
        deliveries.order_funnel,
        deliveries.carrier_backlog,
        deliveries.delivery_probability_curve,
        estimates.approx_distinct_buyers,
        estimates.approx_lead_percentiles,
        estimates.approx_best_sellers,
        estimates.audit_sample,
        finance.payment_reconciliation,
        finance.seller_payouts,
        finance.monthly_receivables,
        freight.freight_by_distance,
        freight.freight_outliers,
        freight.freight_rate_model,
        geography.seller_coverage,
        geography.delivery_hubs,
        reviews.review_score_by_delay,
        reviews.complaint_terms,
        sales.sales_summary,
        sales.sales_cube,
        sales.top_products_per_category,
        sales.price_changes,
        sales.daily_order_anomalies,
        sellers.seller_scorecard,
        sellers.seller_monthly_growth,
        sellers.seller_dispatch_compliance,
        sellers.seller_lateness_index,
        sellers.seller_revenue_classes,
        sellers.seller_ratings,
        aggregates.stream_slice_counts,
        aggregates.stream_order_state,
        aggregates.stream_seller_sales,
        alerts.stream_dispatch_alerts,
        bundles.stream_order_bundles,
        ingest.stream_landing_ingest,
        matching.stream_order_item_match,
        complaints.predict_bad_review,
        complaints.complaint_topics,
        delivery.predict_late_delivery,
        delivery.predict_delivery_days,
        demand.forecast_state_demand,
        recommendations.recommend_products,
        segments.buyer_segments,
    )
}
