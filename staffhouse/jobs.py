"""Registry of the jobs that run on a folder of input tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffhouse.analytics.band_schemes import (
    band_scheme_coverage,
    reband_facts,
    salary_band_proposal,
)
from staffhouse.analytics.estimates import (
    approx_distinct_employees,
    approx_frequent_values,
    approx_salary_quantiles,
)
from staffhouse.analytics.hiring import (
    hire_birth_cohorts,
    hiring_calendar_pattern,
    hiring_trend,
)
from staffhouse.analytics.history import employee_history, payroll_month_end
from staffhouse.analytics.movement import (
    extract_diff,
    headcount_bridge,
    payroll_bridge,
    salary_band_moves,
)
from staffhouse.analytics.pay_distribution import (
    gender_pay_gap,
    payroll_deciles,
    salary_percentiles_by_city,
    salary_position,
    top_earners_by_city,
)
from staffhouse.analytics.payroll import (
    payroll_geography_rollup,
    raise_by_tenure,
    workforce_cube,
)
from staffhouse.audits.facts import (
    audit_dropped_rows,
    band_gap_losses,
    date_measure_check,
)
from staffhouse.audits.keys import (
    audit_foreign_keys,
    audit_unique,
    survivorship_conflicts,
    unused_dimension_members,
)
from staffhouse.audits.payroll import salary_outlier_trim, stratified_audit_sample
from staffhouse.audits.privacy import (
    access_decisions,
    access_outside_employment,
    anonymous_pay_extract,
    grant_usage,
    reidentification_risk,
)
from staffhouse.audits.values import (
    audit_not_null,
    audit_types,
    hire_columns_check,
    staging_profile,
)
from staffhouse.identity.matching import employee_match_model
from staffhouse.identity.persons import identity_clusters
from staffhouse.identity.spelling import city_spelling_variants, similar_employee_pairs
from staffhouse.models.attrition import leaver_risk_model
from staffhouse.models.pay import adjusted_pay_gap, salary_model
from staffhouse.models.segments import workforce_segments
from staffhouse.plans.csv_loads import csv_load_gate, csv_stage
from staffhouse.plans.incremental import (
    changes_to_role_views,
    fact_incremental_load,
    mart_incremental_refresh,
    warehouse_compaction,
)
from staffhouse.plans.loads import (
    dim_calendar_load,
    dim_employee_load,
    dim_location_load,
    dim_state_load,
    fact_load,
    fixed_dimensions_load,
    repeatable_fact_keys,
)
from staffhouse.plans.merges import (
    dim_employee_merge,
    dim_location_extend,
    staging_merge_changes,
)
from staffhouse.plans.publishing import audience_publish, dashboard_path_refresh
from staffhouse.plans.refresh import warehouse_full_refresh, warehouse_refresh_restart
from staffhouse.plans.retention import (
    employee_erasure,
    erasure_after_changes,
    old_load_purge,
)
from staffhouse.plans.serving import (
    mart_band_by_gender,
    mart_flat,
    mart_hires_by_quarter,
    mart_salary_by_state,
    top_payroll,
    view_director,
    view_employee,
    view_hr,
    view_previews,
    view_reconciliation,
)
from staffhouse.streaming.access_log import (
    stream_access_after_leaving,
    stream_access_sessions,
    stream_denied_access,
)
from staffhouse.streaming.change_feed import (
    stream_band_by_gender,
    stream_daily_load_quality,
    stream_fact_append,
    stream_hr_view,
)
from staffhouse.streaming.deliveries import stream_csv_ingest
from staffhouse.warehouse.staging import staging_typed

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        staging_typed,
        csv_stage,
        csv_load_gate,
        fact_incremental_load,
        mart_incremental_refresh,
        fixed_dimensions_load,
        dim_state_load,
        dim_location_load,
        dim_calendar_load,
        dim_employee_load,
        fact_load,
        repeatable_fact_keys,
        staging_merge_changes,
        dim_employee_merge,
        dim_location_extend,
        warehouse_full_refresh,
        warehouse_refresh_restart,
        mart_flat,
        view_employee,
        view_hr,
        view_director,
        mart_salary_by_state,
        mart_hires_by_quarter,
        mart_band_by_gender,
        top_payroll,
        audience_publish,
        view_previews,
        view_reconciliation,
        changes_to_role_views,
        warehouse_compaction,
        dashboard_path_refresh,
        old_load_purge,
        employee_erasure,
        erasure_after_changes,
        audit_dropped_rows,
        band_gap_losses,
        date_measure_check,
        audit_unique,
        audit_foreign_keys,
        unused_dimension_members,
        survivorship_conflicts,
        stratified_audit_sample,
        salary_outlier_trim,
        grant_usage,
        access_outside_employment,
        access_decisions,
        reidentification_risk,
        anonymous_pay_extract,
        audit_types,
        audit_not_null,
        staging_profile,
        hire_columns_check,
        reband_facts,
        band_scheme_coverage,
        salary_band_proposal,
        approx_distinct_employees,
        approx_salary_quantiles,
        approx_frequent_values,
        hiring_trend,
        hiring_calendar_pattern,
        hire_birth_cohorts,
        employee_history,
        payroll_month_end,
        extract_diff,
        headcount_bridge,
        payroll_bridge,
        salary_band_moves,
        gender_pay_gap,
        salary_percentiles_by_city,
        top_earners_by_city,
        salary_position,
        payroll_deciles,
        payroll_geography_rollup,
        workforce_cube,
        raise_by_tenure,
        employee_match_model,
        identity_clusters,
        city_spelling_variants,
        similar_employee_pairs,
        leaver_risk_model,
        adjusted_pay_gap,
        salary_model,
        workforce_segments,
        stream_denied_access,
        stream_access_sessions,
        stream_access_after_leaving,
        stream_fact_append,
        stream_hr_view,
        stream_band_by_gender,
        stream_daily_load_quality,
        stream_csv_ingest,
    )
}
