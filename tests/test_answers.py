"""Every answer with an exact definition, checked against an independent DuckDB query.

Runs on the sf0.01 tables and on the copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from bizlytics.plans import bank, delivery, loyalty, mart, subscriptions
from bizlytics.plans import bank_sql as B
from bizlytics.plans import delivery_sql as D
from bizlytics.plans import loyalty_sql as L
from bizlytics.plans import mart_sql as M
from bizlytics.plans import subscriptions_sql as S
from bizlytics.streaming import live_balance, withdrawal_alerts
from tests.conftest import data_root
from tests.oracle import assert_same

ANSWERS = [
    ("loyalty_load", loyalty.load, L.LOAD),
    ("loyalty_total_spend", loyalty.total_spend, L.TOTAL_SPEND),
    ("loyalty_visit_days", loyalty.visit_days, L.VISIT_DAYS),
    ("loyalty_first_item", loyalty.first_item, L.FIRST_ITEM),
    ("loyalty_top_item_purchases", loyalty.top_id_purchases, L.TOP_ID_PURCHASES),
    ("loyalty_top_item_purchases_fixed", loyalty.top_item_purchases, L.TOP_ITEM_PURCHASES),
    ("loyalty_favourite_id", loyalty.favourite_id, L.FAVOURITE_ID),
    ("loyalty_favourite_name", loyalty.favourite_name, L.FAVOURITE_NAME),
    ("loyalty_first_after_join", loyalty.first_after_join, L.FIRST_AFTER_JOIN),
    ("loyalty_last_before_join", loyalty.last_before_join, L.LAST_BEFORE_JOIN),
    ("loyalty_last_before_join_dated", loyalty.last_before_join_dated, L.LAST_BEFORE_JOIN_DATED),
    ("loyalty_pre_join_totals", loyalty.pre_join_totals, L.PRE_JOIN_TOTALS),
    ("loyalty_points", loyalty.points, L.POINTS),
    ("loyalty_member_points", loyalty.member_points, L.MEMBER_POINTS),
    ("loyalty_member_points_fixed", loyalty.member_points_fixed, L.MEMBER_POINTS_FIXED),
    ("loyalty_dish_pairs", loyalty.dish_pairs, L.DISH_PAIRS),
    ("delivery_load", delivery.load, D.LOAD),
    ("delivery_clean_runner_orders", delivery.clean_runner_orders, D.CLEAN_RUNNER_ORDERS),
    ("delivery_clean_customer_orders", delivery.clean_customer_orders, D.CLEAN_CUSTOMER_ORDERS),
    ("delivery_item_count", delivery.item_count, D.ITEM_COUNT),
    ("delivery_unique_orders", delivery.unique_customers, D.UNIQUE_CUSTOMERS),
    ("delivery_unique_orders_fixed", delivery.unique_orders, D.UNIQUE_ORDERS),
    ("delivery_by_runner", delivery.by_runner, D.BY_RUNNER),
    ("delivery_by_item", delivery.by_item, D.BY_ITEM),
    ("delivery_customer_items", delivery.customer_items, D.CUSTOMER_ITEMS),
    ("delivery_largest_order", delivery.largest_order, D.LARGEST_ORDER),
    ("delivery_changes", delivery.changes, D.CHANGES),
    ("delivery_both_changes", delivery.both_changes, D.BOTH_CHANGES),
    ("delivery_hourly_volume", delivery.hourly_volume, D.HOURLY_VOLUME),
    ("delivery_weekday_volume", delivery.weekday_volume, D.WEEKDAY_VOLUME),
    ("delivery_runner_signups", delivery.runner_signups, D.RUNNER_SIGNUPS),
    ("delivery_pickup_time", delivery.pickup_time_by_line, D.PICKUP_TIME_BY_LINE),
    ("delivery_pickup_time_fixed", delivery.pickup_time, D.PICKUP_TIME),
    ("delivery_prep_time_by_size", delivery.prep_time_by_size, D.PREP_TIME_BY_SIZE),
    ("delivery_customer_distance", delivery.customer_distance_by_line, D.CUSTOMER_DISTANCE_BY_LINE),
    ("delivery_customer_distance_fixed", delivery.customer_distance, D.CUSTOMER_DISTANCE),
    ("delivery_range", delivery.distance_range, D.DISTANCE_RANGE),
    ("delivery_range_fixed", delivery.duration_range, D.DURATION_RANGE),
    ("delivery_speed", delivery.speed, D.SPEED),
    ("delivery_speed_fixed", delivery.speed_per_order, D.SPEED_PER_ORDER),
    ("delivery_success_rate", delivery.success_rate, D.SUCCESS_RATE),
    ("delivery_recipes", delivery.recipes, D.RECIPES),
    ("delivery_top_extra", delivery.top_extra_token, D.TOP_EXTRA_TOKEN),
    ("delivery_top_extra_fixed", delivery.top_extra, D.TOP_EXTRA),
    ("delivery_top_exclusion", delivery.top_exclusion_token, D.TOP_EXCLUSION_TOKEN),
    ("delivery_top_exclusion_fixed", delivery.top_exclusion, D.TOP_EXCLUSION),
    ("delivery_item_labels_fixed", delivery.item_labels, D.ITEM_LABELS),
    ("delivery_ingredient_list", delivery.ingredient_list_by_group, D.INGREDIENT_LIST_BY_GROUP),
    ("delivery_ingredient_list_fixed", delivery.ingredient_list, D.INGREDIENT_LIST),
    ("delivery_ingredient_usage", delivery.ingredient_usage_by_order, D.INGREDIENT_USAGE_BY_ORDER),
    ("delivery_ingredient_usage_fixed", delivery.ingredient_usage, D.INGREDIENT_USAGE),
    ("delivery_order_revenue", delivery.order_revenue, D.ORDER_REVENUE),
    ("delivery_runner_ratings", delivery.runner_ratings, D.RUNNER_RATINGS),
    ("delivery_quality_audit", delivery.quality_audit, D.QUALITY_AUDIT),
    ("delivery_time_forecast", delivery.time_forecast, D.TIME_FORECAST),
    ("delivery_runner_load", delivery.runner_load, D.RUNNER_LOAD),
    ("subs_load", subscriptions.load, S.LOAD),
    ("subs_customer_count", subscriptions.customer_count, S.CUSTOMER_COUNT),
    ("subs_monthly_trials", subscriptions.monthly_trials, S.MONTHLY_TRIALS),
    ("subs_events_after", subscriptions.events_after, S.EVENTS_AFTER),
    ("subs_events_after_fixed", subscriptions.events_after_named, S.EVENTS_AFTER_NAMED),
    ("subs_churn_rate", subscriptions.churn_rate, S.CHURN_RATE),
    ("subs_churn_rate_fixed", subscriptions.churn_rate_rounded, S.CHURN_RATE_ROUNDED),
    ("subs_churn_after_trial", subscriptions.churn_after_trial, S.CHURN_AFTER_TRIAL),
    ("subs_churn_after_trial_fixed", subscriptions.churn_after_trial_rounded, S.CHURN_AFTER_TRIAL_ROUNDED),
    ("subs_plan_after_trial", subscriptions.plan_after_trial, S.PLAN_AFTER_TRIAL),
    ("subs_plan_after_trial_fixed", subscriptions.plan_after_trial_shares, S.PLAN_AFTER_TRIAL_SHARES),
    ("subs_plan_snapshot", subscriptions.plan_snapshot, S.PLAN_SNAPSHOT),
    ("subs_plan_snapshot_fixed", subscriptions.plan_snapshot_shares, S.PLAN_SNAPSHOT_SHARES),
    ("subs_annual_upgrades", subscriptions.annual_upgrades, S.ANNUAL_UPGRADES),
    ("subs_days_to_annual", subscriptions.days_to_annual, S.DAYS_TO_ANNUAL),
    ("subs_days_to_annual_buckets", subscriptions.days_to_annual_buckets, S.DAYS_TO_ANNUAL_BUCKETS),
    ("subs_downgrades", subscriptions.basic_to_pro_pairs, S.BASIC_TO_PRO_PAIRS),
    ("subs_downgrades_fixed", subscriptions.downgrades, S.DOWNGRADES),
    ("subs_transition_detail", subscriptions.transition_detail, S.TRANSITION_DETAIL),
    ("subs_paid_customers_monthly", subscriptions.paid_customers_monthly, S.PAID_CUSTOMERS_MONTHLY),
    ("subs_payments_2020", subscriptions.payments_2020, S.PAYMENTS_2020),
    ("subs_revenue_movements", subscriptions.revenue_movements, S.REVENUE_MOVEMENTS),
    ("subs_cohort_retention", subscriptions.cohort_retention, S.COHORT_RETENTION),
    ("subs_survival", subscriptions.survival, S.SURVIVAL),
    ("bank_load", bank.load, B.LOAD),
    ("bank_unique_nodes", bank.unique_nodes, B.UNIQUE_NODES),
    ("bank_region_nodes", bank.region_nodes, B.REGION_NODES),
    ("bank_region_customers", bank.region_customers, B.REGION_CUSTOMERS),
    ("bank_avg_reallocation", bank.avg_reallocation, B.AVG_REALLOCATION),
    ("bank_reallocation_stats", bank.reallocation_stats, B.REALLOCATION_STATS),
    ("bank_reallocation_stats_fixed", bank.reallocation_stats_by_stay, B.REALLOCATION_STATS_BY_STAY),
    ("bank_node_moves", bank.node_moves, B.NODE_MOVES),
    ("bank_txn_summary", bank.txn_summary, B.TXN_SUMMARY),
    ("bank_avg_deposits", bank.avg_deposits_per_day, B.AVG_DEPOSITS_PER_DAY),
    ("bank_avg_deposits_fixed", bank.avg_deposits, B.AVG_DEPOSITS),
    ("bank_active_customers", bank.active_by_month_number, B.ACTIVE_BY_MONTH_NUMBER),
    ("bank_active_customers_fixed", bank.active_customers, B.ACTIVE_CUSTOMERS),
    ("bank_closing_balance", bank.closing_by_month_number, B.CLOSING_BY_MONTH_NUMBER),
    ("bank_closing_balance_fixed", bank.closing_balance, B.CLOSING_BALANCE),
    ("bank_balance_growth", bank.growth_by_month_number, B.GROWTH_BY_MONTH_NUMBER),
    ("bank_balance_growth_fixed", bank.balance_growth, B.BALANCE_GROWTH),
    ("bank_running_balance", bank.running_balance, B.RUNNING_BALANCE),
    ("bank_balance_stats", bank.balance_stats, B.BALANCE_STATS),
    ("bank_allocation_prior_month", bank.allocation_prior_month, B.ALLOCATION_PRIOR_MONTH),
    ("bank_allocation_trailing_avg", bank.allocation_trailing_avg, B.ALLOCATION_TRAILING_AVG),
    ("bank_allocation_realtime", bank.allocation_realtime, B.ALLOCATION_REALTIME),
    ("bank_node_storage", bank.node_storage, B.NODE_STORAGE),
    ("bank_node_overlaps", bank.node_overlaps, B.NODE_OVERLAPS),
    ("bank_withdrawal_alerts", withdrawal_alerts.withdrawal_alerts, B.WITHDRAWAL_ALERTS),
    ("bank_live_balance", live_balance.live_balance, B.LIVE_BALANCE),
    ("mart_clean_weekly_sales", mart.clean_weekly_sales, M.CLEANED_AS_GIVEN),
    ("mart_clean_weekly_sales_fixed", mart.cleaned_weekly_sales, M.CLEANED),
    ("mart_weekdays", mart.weekdays, M.WEEKDAYS),
    ("mart_missing_weeks", mart.missing_weeks, M.MISSING_WEEKS),
    ("mart_yearly_transactions", mart.yearly_transactions, M.YEARLY_TRANSACTIONS),
    ("mart_region_monthly", mart.transactions_by_month_number_region, M.TRANSACTIONS_BY_MONTH_NUMBER_REGION),
    ("mart_region_monthly_fixed", mart.sales_by_region_month, M.SALES_BY_REGION_MONTH),
    ("mart_platform_transactions", mart.transactions_by_month_number_platform, M.TRANSACTIONS_BY_MONTH_NUMBER_PLATFORM),
    ("mart_platform_transactions_fixed", mart.transactions_by_platform, M.TRANSACTIONS_BY_PLATFORM),
    ("mart_platform_share", mart.platform_share, M.PLATFORM_SHARE),
    ("mart_demographic_share", mart.demographic_share, M.DEMOGRAPHIC_SHARE),
    ("mart_retail_contributors", mart.retail_contributors, M.RETAIL_CONTRIBUTORS),
    ("mart_avg_transaction", mart.avg_transaction, M.AVG_TRANSACTION),
    ("mart_yearly_growth", mart.yearly_growth, M.YEARLY_GROWTH),
    ("mart_before_after", mart.before_after, M.BEFORE_AFTER),
    ("mart_before_after_by_region", mart.before_after_by_region, M.BEFORE_AFTER_BY_REGION),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,run,sql", ANSWERS, ids=[a[0] for a in ANSWERS])
def test_answer_matches_duckdb(spark, name, run, sql, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_same(run(spark, data_dir), data_dir, sql)
