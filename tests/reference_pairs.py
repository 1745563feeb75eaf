"""Each job paired with the reference SQL that states its result."""

from __future__ import annotations

from casetrail.operators import gold_sql, silver_sql
from casetrail.plans import jobs
from casetrail.plans import questions_sql as qs
from casetrail.sources import ingest_sql
from casetrail.streaming import state_sql

PAIRS = {
    "build_silver_cases": (jobs.build_silver_cases, silver_sql.BUILD_SILVER_CASES),
    "build_silver_events": (jobs.build_silver_events, silver_sql.BUILD_SILVER_EVENTS),
    "classify_events": (jobs.classify_events, silver_sql.CLASSIFY_EVENTS),
    "extract_milestones": (jobs.extract_milestones, silver_sql.EXTRACT_MILESTONES),
    "milestone_rule_coverage": (jobs.milestone_rule_coverage, silver_sql.MILESTONE_RULE_COVERAGE),
    "build_court_caseload": (jobs.build_court_caseload, silver_sql.BUILD_COURT_CASELOAD),
    "build_subject_bridge": (jobs.build_subject_bridge, silver_sql.BUILD_SUBJECT_BRIDGE),
    "build_subject_catalog": (jobs.build_subject_catalog, silver_sql.BUILD_SUBJECT_CATALOG),
    "build_case_profile": (jobs.build_case_profile, silver_sql.BUILD_CASE_PROFILE),
    "collection_scope": (jobs.collection_scope, silver_sql.COLLECTION_SCOPE),
    "event_code_labels": (jobs.event_code_labels, silver_sql.EVENT_CODE_LABELS),
    "bronze_ingestion_summary": (jobs.bronze_ingestion_summary, silver_sql.BRONZE_INGESTION_SUMMARY),
    "validate_bronze": (jobs.validate_bronze, silver_sql.VALIDATE_BRONZE),
    "duplicate_capture_report": (jobs.duplicate_capture_report, silver_sql.DUPLICATE_CAPTURE_REPORT),
    "silver_quality_report": (jobs.silver_quality_report, gold_sql.SILVER_QUALITY_REPORT),
    "build_analytic_mart": (jobs.build_analytic_mart, gold_sql.BUILD_ANALYTIC_MART),
    "build_incident_fact": (jobs.build_incident_fact, gold_sql.BUILD_INCIDENT_FACT),
    "build_class_dimension": (jobs.build_class_dimension, gold_sql.BUILD_CLASS_DIMENSION),
    "build_court_dimension": (jobs.build_court_dimension, gold_sql.BUILD_COURT_DIMENSION),
    "build_case_dimension": (jobs.build_case_dimension, gold_sql.BUILD_CASE_DIMENSION),
    "temporal_gate_report": (jobs.temporal_gate_report, gold_sql.TEMPORAL_GATE_REPORT),
    "time_to_grant": (jobs.time_to_grant, qs.TIME_TO_GRANT),
    "grant_window_sensitivity": (jobs.grant_window_sensitivity, qs.GRANT_WINDOW_SENSITIVITY),
    "stay_duration": (jobs.stay_duration, qs.STAY_DURATION),
    "stay_upper_bound": (jobs.stay_upper_bound, qs.STAY_UPPER_BOUND),
    "bankruptcy_coverage": (jobs.bankruptcy_coverage, qs.BANKRUPTCY_COVERAGE),
    "bankruptcy_by_regime": (jobs.bankruptcy_by_regime, qs.BANKRUPTCY_BY_REGIME),
    "compare_courts": (jobs.compare_courts, qs.COMPARE_COURTS),
    "court_rank_effect": (jobs.court_rank_effect, qs.COURT_RANK_EFFECT),
    "duration_by_outcome": (jobs.duration_by_outcome, qs.DURATION_BY_OUTCOME),
    "conversion_rate": (jobs.conversion_rate, qs.CONVERSION_RATE),
    "outcome_board": (jobs.outcome_board, qs.OUTCOME_BOARD),
    "outcome_objections": (jobs.outcome_objections, qs.OUTCOME_OBJECTIONS),
    "stay_coherence": (jobs.stay_coherence, qs.STAY_COHERENCE),
    "incident_incidence": (jobs.incident_incidence, qs.INCIDENT_INCIDENCE),
    "incident_contrast": (jobs.incident_contrast, qs.INCIDENT_CONTRAST),
    "relief_in_case": (jobs.relief_in_case, qs.RELIEF_IN_CASE),
    "relief_standalone": (jobs.relief_standalone, qs.RELIEF_STANDALONE),
    "appeal_windows": (jobs.appeal_windows, qs.APPEAL_WINDOWS),
    "link_diagnostics": (jobs.link_diagnostics, qs.LINK_DIAGNOSTICS),
    "gold_regression_gate": (jobs.gold_regression_gate, qs.GOLD_REGRESSION_GATE),
    "filing_trend_monthly": (jobs.filing_trend_monthly, qs.FILING_TREND_MONTHLY),
    "grant_source_breakdown": (jobs.grant_source_breakdown, qs.GRANT_SOURCE_BREAKDOWN),
    "milestone_order_anomalies": (jobs.milestone_order_anomalies, qs.MILESTONE_ORDER_ANOMALIES),
    "event_code_profile": (jobs.event_code_profile, qs.EVENT_CODE_PROFILE),
    "subject_cooccurrence": (jobs.subject_cooccurrence, qs.SUBJECT_COOCCURRENCE),
    "court_name_variants": (jobs.court_name_variants, qs.COURT_NAME_VARIANTS),
    "regime_comparison": (jobs.regime_comparison, qs.REGIME_COMPARISON),
    "case_family_rollup": (jobs.case_family_rollup, qs.CASE_FAMILY_ROLLUP),
    "appeal_rate_by_tribunal": (jobs.appeal_rate_by_tribunal, qs.APPEAL_RATE_BY_TRIBUNAL),
    "open_case_aging": (jobs.open_case_aging, qs.OPEN_CASE_AGING),
    "event_gap_stats": (jobs.event_gap_stats, qs.EVENT_GAP_STATS),
    "dormant_cases": (jobs.dormant_cases, qs.DORMANT_CASES),
    "date_precision_profile": (jobs.date_precision_profile, qs.DATE_PRECISION_PROFILE),
    "tribunal_freshness": (jobs.tribunal_freshness, qs.TRIBUNAL_FRESHNESS),
    "stay_exceedance_by_tribunal": (jobs.stay_exceedance_by_tribunal, qs.STAY_EXCEEDANCE_BY_TRIBUNAL),
    "tribunal_scorecard": (jobs.tribunal_scorecard, qs.TRIBUNAL_SCORECARD),
    "court_scorecard": (jobs.court_scorecard, qs.COURT_SCORECARD),
    "grant_survival_curve": (jobs.grant_survival_curve, qs.GRANT_SURVIVAL_CURVE),
}

PAIRS.update(
    {
        "case_timeline": (jobs.case_timeline, qs.CASE_TIMELINE),
        "tribunal_coverage": (jobs.tribunal_coverage, qs.TRIBUNAL_COVERAGE),
        "plan_confirmation_time": (jobs.plan_confirmation_time, qs.PLAN_CONFIRMATION_TIME),
        "court_monthly_workload": (jobs.court_monthly_workload, qs.COURT_MONTHLY_WORKLOAD),
        "case_number_tribunal_check": (jobs.case_number_tribunal_check, qs.CASE_NUMBER_TRIBUNAL_CHECK),
        "build_lifecycle_fact": (jobs.build_lifecycle_fact, gold_sql.BUILD_LIFECYCLE_FACT),
        "publish_marking_rules": (jobs.publish_marking_rules, gold_sql.PUBLISH_MARKING_RULES),
        "recapture_changes": (jobs.recapture_changes, qs.RECAPTURE_CHANGES),
        "land_search_pages": (jobs.land_search_pages, ingest_sql.LAND_SEARCH_PAGES),
        "ingest_tribunal_batches": (jobs.ingest_tribunal_batches, ingest_sql.INGEST_TRIBUNAL_BATCHES),
        "upsert_cases_from_backfill": (jobs.upsert_cases_from_backfill, ingest_sql.UPSERT_CASES_FROM_BACKFILL),
        "refresh_bronze_to_mart": (jobs.refresh_bronze_to_mart, ingest_sql.REFRESH_BRONZE_TO_MART),
        "stream_latest_case_state": (jobs.stream_latest_case_state, state_sql.STREAM_LATEST_CASE_STATE),
        "stream_event_collapse": (jobs.stream_event_collapse, state_sql.STREAM_EVENT_COLLAPSE),
        "stream_first_milestones": (jobs.stream_first_milestones, state_sql.STREAM_FIRST_MILESTONES),
        "stream_ingest_hourly_counts": (jobs.stream_ingest_hourly_counts, state_sql.STREAM_INGEST_HOURLY_COUNTS),
    }
)
