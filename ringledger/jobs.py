"""Registry of jobs by name. Each job takes a SparkSession and a source and returns a DataFrame."""

from ringledger.billing.audits import (
    billable_changes,
    country_code_double_billing,
    cross_account_double_billing,
    cutover_reconciliation,
    eligibility_funnel,
    leads_without_a_payer,
    practice_key_conflicts,
)
from ringledger.billing.deliveries import delivery_history, lead_deliveries
from ringledger.billing.leads import (
    billable_leads,
    client_billables,
    export_billing_report,
)
from ringledger.billing.ledger import (
    ledger_append,
    ledger_constraint_report,
    ledger_reconciliation,
)
from ringledger.billing.statements import monthly_client_statements
from ringledger.billing.trends import (
    lead_channel_mix,
    lead_return_cohorts,
    repeat_deliveries,
)
from ringledger.identity.audit import person_match_quality
from ringledger.identity.numbers import billable_people, caller_identity_groups
from ringledger.identity.people import same_person_matching
from ringledger.incremental.calls import merge_new_reports, restate_call_accounts
from ringledger.incremental.db_calls import upsert_db_lookback
from ringledger.incremental.leads import merge_billable_leads
from ringledger.ingest.carrier import ingest_carrier_files
from ringledger.ingest.extra_columns import typed_message_columns
from ringledger.ingest.history import ingest_history_csv
from ringledger.ingest.lookups import (
    ingest_client_workbooks,
    ingest_practice_json,
    ingest_toll_json,
)
from ringledger.ingest.messages import ingest_message_workbooks
from ringledger.ingest.sheets import (
    workbook_cells,
    workbook_column_types,
    workbook_header_drift,
)
from ringledger.ingest.unpack import unpack_inbox
from ringledger.loads.calls import (
    load_calls,
    recover_clock_change_calls,
    rejected_calls,
)
from ringledger.loads.db_calls import load_recent_db_calls
from ringledger.loads.forms import load_form_leads
from ringledger.loads.history import load_prior_billables, profile_prior_billables
from ringledger.loads.messages import (
    load_messages,
    message_client_domain,
    state_domain_violations,
)
from ringledger.loads.practices import form_label_map, load_practices
from ringledger.loads.strict import strict_load_gate
from ringledger.loads.tolls import toll_account_map
from ringledger.loads.vintages import discover_feed_files, feed_vintages
from ringledger.models.dispositions import message_dispo_model
from ringledger.models.forecast import call_volume_forecast
from ringledger.models.propensity import call_lead_propensity
from ringledger.plans.client_maps import export_client_maps
from ringledger.plans.database import publish_calls_to_database
from ringledger.plans.file_billing import billing_from_files
from ringledger.plans.file_refresh import refresh_from_files
from ringledger.plans.refresh import (
    publish_sql_catalog,
    refresh_incremental,
    refresh_warehouse,
)
from ringledger.quality.arrivals import (
    feed_gaps,
    freshness_report,
    late_call_arrivals,
    short_report_days,
)
from ringledger.quality.carrier import (
    carrier_file_reconciliation,
    db_report_clock_offsets,
    db_report_reconciliation,
    duplicate_call_audit,
    toll_account_audit,
)
from ringledger.quality.labels import (
    form_option_coverage,
    form_practice_options,
    unresolved_form_labels,
)
from ringledger.quality.logs import parse_run_logs, run_log_summary
from ringledger.quality.messages import resent_messages
from ringledger.quality.offices import office_sheet_drift
from ringledger.streaming.calls import stream_calls, stream_hourly_calls
from ringledger.streaming.deliveries import stream_billable_leads, stream_deliveries
from ringledger.streaming.matching import stream_call_message_match
from ringledger.traffic.attribution import (
    delivery_call_attribution,
    missed_callers,
    toll_conversion,
    unmatched_deliveries,
)
from ringledger.traffic.outcomes import call_deliveries, call_summary
from ringledger.traffic.sketches import (
    approx_caller_reach,
    approx_duration_percentiles,
    approx_heavy_callers,
)
from ringledger.traffic.volume import (
    call_volume_rollup,
    peak_concurrent_calls,
    redial_sessions,
)

_ORDERED_JOBS = (
    # End-to-end pipelines
    export_client_maps,
    publish_calls_to_database,
    billing_from_files,
    refresh_warehouse,
    refresh_from_files,
    refresh_incremental,
    publish_sql_catalog,
    # Loads
    load_calls,
    rejected_calls,
    recover_clock_change_calls,
    load_recent_db_calls,
    load_form_leads,
    load_prior_billables,
    profile_prior_billables,
    load_messages,
    message_client_domain,
    state_domain_violations,
    load_practices,
    form_label_map,
    strict_load_gate,
    toll_account_map,
    discover_feed_files,
    feed_vintages,
    # File ingestion
    ingest_carrier_files,
    ingest_history_csv,
    ingest_client_workbooks,
    ingest_practice_json,
    ingest_toll_json,
    ingest_message_workbooks,
    workbook_cells,
    workbook_header_drift,
    workbook_column_types,
    typed_message_columns,
    unpack_inbox,
    # Billing
    eligibility_funnel,
    cutover_reconciliation,
    cross_account_double_billing,
    practice_key_conflicts,
    billable_changes,
    country_code_double_billing,
    leads_without_a_payer,
    lead_deliveries,
    delivery_history,
    billable_leads,
    client_billables,
    export_billing_report,
    ledger_append,
    ledger_constraint_report,
    ledger_reconciliation,
    monthly_client_statements,
    repeat_deliveries,
    lead_return_cohorts,
    lead_channel_mix,
    # Call analytics
    unmatched_deliveries,
    missed_callers,
    toll_conversion,
    delivery_call_attribution,
    call_deliveries,
    call_summary,
    approx_caller_reach,
    approx_duration_percentiles,
    approx_heavy_callers,
    call_volume_rollup,
    peak_concurrent_calls,
    redial_sessions,
    # Data quality audits
    freshness_report,
    feed_gaps,
    late_call_arrivals,
    short_report_days,
    duplicate_call_audit,
    carrier_file_reconciliation,
    toll_account_audit,
    db_report_reconciliation,
    db_report_clock_offsets,
    form_practice_options,
    form_option_coverage,
    unresolved_form_labels,
    parse_run_logs,
    run_log_summary,
    resent_messages,
    office_sheet_drift,
    # Incremental updates
    merge_new_reports,
    restate_call_accounts,
    upsert_db_lookback,
    merge_billable_leads,
    # Streaming
    stream_calls,
    stream_hourly_calls,
    stream_deliveries,
    stream_billable_leads,
    stream_call_message_match,
    # Identity resolution
    caller_identity_groups,
    billable_people,
    same_person_matching,
    person_match_quality,
    # Models
    message_dispo_model,
    call_volume_forecast,
    call_lead_propensity,
)
JOBS = {job.__name__: job for job in _ORDERED_JOBS}
