"""Every job and report by name, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from perkline.plans import (
    activity_reports,
    comparisons,
    costs,
    erasure,
    generation,
    insights,
    policy_analysis,
    storage,
)
from perkline.streaming import activity_streams, benefit_stream, incremental, roster_stream


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "qualified_employees": costs.qualified_employees_job,
    "cost_models_job": costs.cost_models_job,
    "quality_report": costs.quality_report_job,
    "assertion_failures": costs.assertion_failures_job,
    "budget_check": costs.budget_check_job,
    "benefit_costs_for_policy": costs.benefit_costs_for_policy,
    "cost_rollup_mode_salary_band": costs.cost_rollup_mode_salary_band,
    "roster_self_join_status": costs.roster_self_join_status,
    "roster_key_links": costs.roster_key_links,
    "policy_sweep": policy_analysis.policy_sweep,
    "budget_rate_search": policy_analysis.budget_rate_search,
    "activity_threshold_search": policy_analysis.activity_threshold_search,
    "policy_in_effect_costs": policy_analysis.policy_in_effect_costs,
    "benefit_path_diff": comparisons.benefit_path_diff,
    "path_totals_reconciliation": comparisons.path_totals_reconciliation,
    "eligibility_by_commute_mode": comparisons.eligibility_by_commute_mode,
    "employee_benefit_statement": comparisons.employee_benefit_statement,
    "benefit_cost_change": comparisons.benefit_cost_change,
    "activity_dedup": activity_reports.activity_dedup,
    "duplicate_activity_report": activity_reports.duplicate_activity_report,
    "near_duplicate_activities": activity_reports.near_duplicate_activities,
    "monthly_activity_counts": activity_reports.monthly_activity_counts,
    "top_active_employees": activity_reports.top_active_employees,
    "activity_concentration": activity_reports.activity_concentration,
    "orphan_activities": activity_reports.orphan_activities,
    "key_case_collisions": activity_reports.key_case_collisions,
    "implausible_activities": activity_reports.implausible_activities,
    "activity_type_normalization": activity_reports.activity_type_normalization,
    "activity_type_summary": activity_reports.activity_type_summary,
    "employee_activity_profile": activity_reports.employee_activity_profile,
    "declared_sport_match": activity_reports.declared_sport_match,
    "declared_sport_domain": activity_reports.declared_sport_domain,
    "approx_duration_quantiles_by_type": activity_reports.approx_duration_quantiles_by_type,
    "approx_active_employees_by_month": activity_reports.approx_active_employees_by_month,
    "ingest_lag_percentiles": activity_reports.ingest_lag_percentiles,
    "activity_streaks": activity_reports.activity_streaks,
    "wellness_progress": activity_reports.wellness_progress,
    "monthly_benefit_snapshots": activity_reports.monthly_benefit_snapshots,
    "wellness_first_eligible_date": activity_reports.wellness_first_eligible_date,
    "late_activity_report": activity_reports.late_activity_report,
    "late_data_restatement": activity_reports.late_data_restatement,
    "departed_employee_erasure": erasure.departed_employee_erasure,
    "source_fallback": generation.source_fallback,
    "activity_generation_job": generation.activity_generation_job,
    "activities_csv_export": storage.activities_csv_export,
    "activity_lake_write": storage.activity_lake_write,
    "payroll_history_append": storage.payroll_history_append,
    "payroll_incremental_upsert": storage.payroll_incremental_upsert,
    "activity_stream_dedup": activity_streams.activity_stream_dedup,
    "activity_stream_wellness": activity_streams.activity_stream_wellness,
    "daily_activity_stream_totals": activity_streams.daily_activity_stream_totals,
    "roster_change_stream_upsert": roster_stream.roster_change_stream_upsert,
    "benefit_status_stream": benefit_stream.benefit_status_stream,
    "activity_incremental_ingest": incremental.activity_incremental_ingest,
    "cost_forecast_next_months": insights.cost_forecast_next_months,
    "wellness_eligibility_forecast": insights.wellness_eligibility_forecast,
    "employee_activity_clusters": insights.employee_activity_clusters,
    "activity_anomaly_scores": insights.activity_anomaly_scores,
}
