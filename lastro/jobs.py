"""Job registry, keyed by name. Each job takes `(spark, data_dir)` and keyword options, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lastro.plans.etl.catalog import csv_catalog_load
from lastro.plans.etl.extract import extract_stage
from lastro.plans.etl.load import load_stage
from lastro.plans.etl.run import bank_etl_run
from lastro.plans.etl.scans import (
    csv_encoding_fallback,
    csv_scan_transactions,
    csv_schema_inference,
    xlsx_scan_customers,
)
from lastro.plans.etl.transform import transform_stage
from lastro.plans.incremental.accounts import account_history, account_upsert
from lastro.plans.incremental.transactions import transaction_features_refresh
from lastro.plans.models.anomaly import transaction_anomaly_model
from lastro.plans.models.approval import proposal_approval_model
from lastro.plans.models.dormancy import account_dormancy_model
from lastro.plans.models.forecast import branch_volume_forecast
from lastro.plans.models.segments import account_segments
from lastro.plans.quality.customers import (
    customer_duplicate_candidates,
    customer_identity_groups,
)
from lastro.plans.quality.dates import date_layout_recovery
from lastro.plans.quality.deliveries import delivery_validation
from lastro.plans.quality.structure import (
    column_profile,
    key_integrity_report,
    orphan_reference_report,
    table_shape_report,
)
from lastro.plans.quality.transactions import (
    suspected_double_charges,
    transaction_quarantine,
    volume_reconciliation,
)
from lastro.plans.quality.values import (
    address_state_audit,
    date_parse_audit,
    unmapped_code_report,
)
from lastro.plans.reports.accounts import account_statement, dormant_accounts
from lastro.plans.reports.branches import (
    branch_monthly_evolution,
    branch_state_rollup,
    branch_transfer_flows,
    branch_volume_as_of,
)
from lastro.plans.reports.credit import (
    branch_credit_performance,
    employee_ranking_in_branch,
    identity_group_credit,
    proposal_status_by_month,
)
from lastro.plans.reports.customers import (
    customer_cohort_retention,
    customer_demographics,
    customer_overview,
    customer_value_scores,
)
from lastro.plans.risk.anomalies import (
    account_amount_outliers,
    adaptive_clip_bounds,
    anomaly_transfer_reach,
    transaction_velocity,
)
from lastro.plans.risk.credit import proposal_history_features, proposal_prior_activity
from lastro.plans.risk.liquidity import (
    liquidity_risk_accounts,
    top_risk_transactions_per_branch,
    transaction_ratio_as_of,
)
from lastro.plans.sketches.transactions import (
    approx_active_accounts,
    approx_amount_quantiles,
    approx_busiest_accounts,
)
from lastro.plans.treated.accounts import account_profile, accounts_with_branch
from lastro.plans.treated.branches import branch_scorecard
from lastro.plans.treated.customers import customer_preview, customer_profile
from lastro.plans.treated.employees import employee_branch_passthrough, employee_profile
from lastro.plans.treated.proposals import (
    customer_credit_summary,
    employee_approval_rate,
    proposal_features,
)
from lastro.plans.treated.transactions import (
    monthly_transaction_total,
    recode_transaction_types,
    transaction_features,
    transactions_with_branch,
)
from lastro.plans.warehouse.change_feed import treated_change_feed
from lastro.plans.warehouse.mart import analysis_mart
from lastro.plans.warehouse.month_close import account_month_close
from lastro.plans.warehouse.repayments import credit_repayment_projection
from lastro.streaming.alerts import stream_liquidity_alerts
from lastro.streaming.bursts import stream_account_bursts
from lastro.streaming.files import stream_file_ingest
from lastro.streaming.totals import (
    stream_approval_windows,
    stream_branch_volume,
    stream_monthly_totals,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        customer_profile,
        branch_scorecard,
        account_profile,
        transaction_features,
        proposal_features,
        employee_profile,
        employee_branch_passthrough,
        recode_transaction_types,
        customer_preview,
        transactions_with_branch,
        monthly_transaction_total,
        employee_approval_rate,
        customer_credit_summary,
        accounts_with_branch,
        bank_etl_run,
        extract_stage,
        transform_stage,
        load_stage,
        csv_scan_transactions,
        csv_encoding_fallback,
        xlsx_scan_customers,
        csv_schema_inference,
        column_profile,
        key_integrity_report,
        orphan_reference_report,
        transaction_quarantine,
        unmapped_code_report,
        address_state_audit,
        date_parse_audit,
        volume_reconciliation,
        suspected_double_charges,
        customer_duplicate_candidates,
        customer_identity_groups,
        table_shape_report,
        branch_monthly_evolution,
        branch_state_rollup,
        branch_transfer_flows,
        account_statement,
        dormant_accounts,
        customer_overview,
        customer_demographics,
        customer_cohort_retention,
        customer_value_scores,
        branch_credit_performance,
        employee_ranking_in_branch,
        proposal_status_by_month,
        branch_volume_as_of,
        identity_group_credit,
        liquidity_risk_accounts,
        top_risk_transactions_per_branch,
        account_amount_outliers,
        transaction_velocity,
        proposal_prior_activity,
        proposal_history_features,
        transaction_ratio_as_of,
        anomaly_transfer_reach,
        adaptive_clip_bounds,
        account_upsert,
        account_history,
        transaction_features_refresh,
        stream_file_ingest,
        stream_monthly_totals,
        stream_branch_volume,
        stream_liquidity_alerts,
        stream_account_bursts,
        stream_approval_windows,
        approx_amount_quantiles,
        approx_active_accounts,
        approx_busiest_accounts,
        proposal_approval_model,
        account_dormancy_model,
        account_segments,
        branch_volume_forecast,
        transaction_anomaly_model,
        delivery_validation,
        csv_catalog_load,
        date_layout_recovery,
        analysis_mart,
        treated_change_feed,
        account_month_close,
        credit_repayment_projection,
    )
}
