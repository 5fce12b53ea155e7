"""Job registry, grouped by subject area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pointsmith.plans.engagement import habits, lifecycle, retention, segments, winback
from pointsmith.plans.estimates import audiences, distributions
from pointsmith.plans.items import baskets, recommendations
from pointsmith.plans.ledger import balances, expiry, overdrafts, statements
from pointsmith.plans.loading import customers, published, snapshot, transactions
from pointsmith.plans.models import (
    churn,
    clusters,
    forecasts,
    geometry,
    outlook,
    trial,
    uplift,
)
from pointsmith.plans.profile import details, drift, history, refresh, snapshots
from pointsmith.plans.quality import bursts, integrity, reconciliation, rings
from pointsmith.plans.reports import daily, dashboard, membership, volume
from pointsmith.streaming import accounts, reports, spells

Job = Callable[..., DataFrame]

SUBJECTS: dict[str, tuple[Job, ...]] = {
    "profile": (
        snapshots.customer_profile,
        snapshots.customer_profile_with_categories,
        snapshots.customer_profile_with_platforms,
        snapshots.customer_profile_all_customers,
        snapshots.customer_profile_source_names,
        history.profile_month_end_backfill,
        history.profile_snapshot_changes,
        drift.profile_drift_report,
        refresh.profile_incremental_refresh,
        details.customer_summary,
        details.customer_attributes,
        details.product_usage_ranks,
        details.customer_top_products,
        details.weekday_activity_ranks,
        details.period_activity_ranks,
        details.top_product_reliability,
    ),
    "loading": (
        snapshot.load_snapshot,
        snapshot.table_row_counts,
        transactions.ingest_transaction_files,
        transactions.merge_transaction_changes,
        customers.upsert_customers,
        customers.customer_platform_history,
        published.clean_transactions,
        published.enriched_transactions,
    ),
    "reports": (
        daily.daily_cumulative_report,
        daily.daily_report_restatement,
        daily.recent_customers_d28,
        volume.source_share,
        volume.category_share,
        volume.top_products_overall,
        volume.redemption_share,
        membership.inactive_customers,
        membership.customer_coverage,
        membership.platform_flag_rates,
        membership.engagement_by_platform_mix,
        dashboard.activity_dashboard_cube,
    ),
    "quality": (
        integrity.source_integrity_audit,
        integrity.product_join_coverage,
        integrity.redeem_rule_violations,
        integrity.change_lateness_report,
        reconciliation.balance_reconciliation,
        reconciliation.line_value_reconciliation,
        reconciliation.double_posted_transactions,
        bursts.burst_accounts,
        rings.linked_account_rings,
    ),
    "ledger": (
        statements.running_balance_statement,
        statements.profile_at_redemption,
        statements.points_fifo_allocation,
        statements.points_ageing,
        expiry.points_expiry_cost,
        overdrafts.refused_redemptions,
        balances.points_liability_rollforward,
        balances.monthly_leaderboard,
        balances.balance_concentration,
    ),
    "engagement": (
        habits.session_habits,
        habits.attendance_streaks,
        retention.cohort_retention,
        retention.activation_funnel,
        retention.customer_survival_curve,
        lifecycle.monthly_lifecycle_counts,
        lifecycle.rolling_active_customers,
        lifecycle.lifecycle_state_forecast,
        segments.rfm_segments,
        segments.campaign_holdout_sample,
        winback.winback_bonus_response,
    ),
    "items": (
        baskets.item_affinity,
        baskets.frequent_item_sets,
        recommendations.item_recommendations,
    ),
    "estimates": (
        audiences.approx_active_customers,
        audiences.approx_category_overlap,
        distributions.approx_profile_quantiles,
        distributions.approx_heavy_customers,
    ),
    "models": (
        clusters.customer_clusters,
        clusters.assign_saved_segments,
        geometry.profile_principal_components,
        geometry.unusual_customers,
        geometry.lookalike_customers,
        churn.churn_scores,
        churn.churn_drivers,
        forecasts.future_points_forecast,
        outlook.customer_outlook,
        outlook.score_with_saved_models,
        forecasts.daily_volume_forecast,
        uplift.winback_uplift,
        trial.winback_trial_uplift,
    ),
    "streaming": (
        accounts.stream_customer_summary,
        accounts.stream_balances_from_changes,
        accounts.stream_top_product,
        reports.stream_daily_report,
        reports.stream_category_activity,
        reports.stream_sliding_activity,
        spells.stream_sessions,
        spells.stream_lapse_alerts,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}
