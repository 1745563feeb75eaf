"""Ready-to-run jobs: each takes a session and the folder holding the source
tables and returns the job's result as a DataFrame.

These are the entry points a scheduler calls. Jobs over the same folder in
one session share materialised layers (``Layers.shared``), so the raw
documents are parsed and deduplicated once. Jobs whose work is writing
(refresh, catalog, ingestion, upsert, streams) write under a folder inside
the session's shared checkpoint folder and return what they wrote; their
library functions take an explicit destination for production use.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from casetrail.config import DEFAULT
from casetrail.operators import catalog
from casetrail.operators import dimensions as dims
from casetrail.operators import lifecycle as life
from casetrail.operators import names
from casetrail.operators import quality
from casetrail.operators import rules as rule_ops
from casetrail.operators import schemas
from casetrail.operators import silver
from casetrail.plans import questions as q
from casetrail.plans import approx, backfill, captures, decisions, linked_cases, models, refresh, reports, reviews
from casetrail.plans.layers import Layers, source_fingerprint
from casetrail.session import scratch_location, stored
from casetrail.sources import ingest
from casetrail.sources import search_pages as pages_src
from casetrail.streaming import state
from casetrail.sources import tables


def _layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.shared(spark, folder, DEFAULT)


# Silver ----------------------------------------------------------------
def build_silver_cases(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per case from the latest valid capture."""
    return _layers(spark, folder).cases


def build_silver_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event log, one row per distinct event content with its multiplicity."""
    return _layers(spark, folder).events


def build_court_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per exact court code, spelling, tribunal and municipality."""
    return dims.court_caseload(_layers(spark, folder).cases)


def build_subject_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cases per subject code and name."""
    return dims.subject_catalog(_layers(spark, folder).cases_full)


def build_subject_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct case-to-subject pairs."""
    return dims.subject_bridge(_layers(spark, folder).cases_full)


def build_case_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Slim per-case profile: tribunal, instance, system and format."""
    return dims.case_profile(_layers(spark, folder).cases)


def collection_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Cases filed since the floor date with an insolvency subject."""
    return dims.collection_scope(_layers(spark, folder).cases_full)


def publish_marking_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The validated rule table with its explicit priority."""
    return rule_ops.publish_rules(tables.read_rules(spark, folder))


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the category and rule id of its first matching rule."""
    return _layers(spark, folder).classified


def extract_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Classified events with a day-precise date."""
    return _layers(spark, folder).milestones


def milestone_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Milestones per category and rule."""
    return rule_ops.rule_coverage(_layers(spark, folder).milestones)


# Gold ------------------------------------------------------------------
def build_class_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Class code and name pairs with dense keys."""
    return _layers(spark, folder).class_dimension


def build_court_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical courts per code and tribunal with dense keys."""
    return _layers(spark, folder).court_dimension


def build_case_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Cases with dense keys and class, court and filing-day keys."""
    return _layers(spark, folder).case_dimension


def build_lifecycle_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One lifecycle row per case with its dimension keys."""
    return _layers(spark, folder).lifecycle_fact.select(*life.FACT_COLUMNS)


def build_incident_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of claim and claim objections with their link key."""
    return _layers(spark, folder).incidents


def build_analytic_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The analytic mart: one row per case."""
    return _layers(spark, folder).mart


def temporal_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The lifecycle fact's blocking checks as a report."""
    return life.temporal_gate(_layers(spark, folder).lifecycle)


# Questions over the mart -------------------------------------------------
def _on_mart(question):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return question(_layers(spark, folder).mart)

    job.__name__ = question.__name__
    job.__doc__ = question.__doc__
    return job


time_to_grant = _on_mart(q.time_to_grant)
grant_window_sensitivity = _on_mart(q.grant_window_sensitivity)
stay_duration = _on_mart(q.stay_duration)
stay_upper_bound = _on_mart(q.stay_upper_bound)
bankruptcy_coverage = _on_mart(q.bankruptcy_coverage)
bankruptcy_by_regime = _on_mart(q.bankruptcy_by_regime)
compare_courts = _on_mart(q.compare_courts)
court_rank_effect = _on_mart(q.court_rank_effect)
duration_by_outcome = _on_mart(q.duration_by_outcome)
conversion_rate = _on_mart(q.conversion_rate)
outcome_board = _on_mart(q.outcome_board)
outcome_objections = _on_mart(q.outcome_objections)
stay_coherence = _on_mart(q.stay_coherence)
incident_incidence = _on_mart(q.incident_incidence)
incident_contrast = _on_mart(q.incident_contrast)
relief_in_case = _on_mart(q.relief_in_case)
relief_standalone = _on_mart(q.relief_standalone)
appeal_windows = _on_mart(q.appeal_windows)
link_diagnostics = _on_mart(q.link_diagnostics)


# Reports -----------------------------------------------------------------
def filing_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly filings per insolvency class with later grants and decrees."""
    layers = _layers(spark, folder)
    return reports.filing_trend_monthly(layers.mart, dims.calendar(spark, DEFAULT.calendar_start, DEFAULT.calendar_end))


grant_source_breakdown = _on_mart(reports.grant_source_breakdown)
regime_comparison = _on_mart(reports.regime_comparison)
grant_survival_curve = _on_mart(reports.grant_survival_curve)
case_family_rollup = _on_mart(reports.case_family_rollup)
open_case_aging = _on_mart(reports.open_case_aging)


def milestone_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose lifecycle dates are out of legal order."""
    return reports.milestone_order_anomalies(_layers(spark, folder).lifecycle)


def event_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every event code in the event log."""
    return reports.event_code_profile(_layers(spark, folder).events)


def event_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Names seen for the configured event codes."""
    return reports.event_code_labels(_layers(spark, folder).events, DEFAULT.label_codes)


def recapture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between each case's winning capture and the previous one."""
    return reports.recapture_changes(tables.read_bronze(spark, folder))


def case_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's milestones as one sorted array."""
    return reports.case_timeline(_layers(spark, folder).milestones)


def subject_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per pair of subjects found together."""
    return reports.subject_cooccurrence(dims.subject_bridge(_layers(spark, folder).cases_full))


def court_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every court spelling with its cases and canonical flag."""
    return reports.court_name_variants(_layers(spark, folder).cases)


def appeal_rate_by_tribunal(spark: SparkSession, folder: str) -> DataFrame:
    """Per tribunal, reorganisations drawing appeals."""
    layers = _layers(spark, folder)
    return reports.appeal_rate_by_tribunal(layers.mart, layers.cases)


def event_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per case activity span and longest silence between dated events."""
    return reports.event_gap_stats(_layers(spark, folder).events)


def dormant_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Open insolvency cases idle for longer than the threshold."""
    layers = _layers(spark, folder)
    return reports.dormant_cases(layers.mart, layers.events)


def date_precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per tribunal mix of event date precisions."""
    return reports.date_precision_profile(_layers(spark, folder).cases_full)


def tribunal_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per tribunal last load, newest filing and newest dated event."""
    layers = _layers(spark, folder)
    return reports.tribunal_freshness(layers.bronze, layers.cases, layers.events)


def stay_exceedance_by_tribunal(spark: SparkSession, folder: str) -> DataFrame:
    """Per tribunal share of stays above the limit."""
    layers = _layers(spark, folder)
    return reports.stay_exceedance_by_tribunal(layers.mart, layers.cases)


def duplicate_capture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tribunal capture repeats, invalid documents and re-captured cases."""
    return reports.duplicate_capture_report(tables.read_bronze(spark, folder))


def tribunal_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per tribunal scorecard of current-law reorganisations."""
    layers = _layers(spark, folder)
    return reports.tribunal_scorecard(layers.mart, layers.cases)


def court_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per canonical court scorecard of reorganisations and bankruptcies."""
    layers = _layers(spark, folder)
    return reports.court_scorecard(layers.mart, layers.cases, layers.court_dimension)


# Quality -----------------------------------------------------------------
def validate_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze checks as a report (the blocking variant is ``quality.enforce``)."""
    return quality.validate_bronze(tables.read_bronze(spark, folder))


def bronze_ingestion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and first and last load per tribunal, largest first."""
    return quality.ingestion_summary(tables.read_bronze(spark, folder))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the silver layer."""
    layers = _layers(spark, folder)
    return quality.silver_metrics(layers.bronze, layers.cases, layers.events, layers.classified, layers.milestones)


def gold_regression_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics against the frozen baseline (report only, no gate)."""
    baseline = tables.read_table(spark, folder, tables.METRIC_BASELINE)
    return quality.regression_check(_layers(spark, folder).mart, baseline)


# Search pages --------------------------------------------------------------
LANDING_TIME = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)


def land_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every saved page as bronze rows stamped with one load time."""
    return pages_src.land_pages(tables.read_table(spark, folder, tables.SEARCH_PAGES), LANDING_TIME)


# Jobs that write tables ----------------------------------------------------
# Without an explicit destination these write under a fresh folder inside the
# session's shared checkpoint folder.
def _fresh_root(spark: SparkSession, name: str) -> str:
    return scratch_location(spark, f"{name}-{uuid.uuid4().hex}")


REFRESH_SOURCES = (tables.BRONZE, tables.SEARCH_PAGES, tables.MARKING_RULES, tables.METRIC_BASELINE, tables.COLUMN_NOTES)


def _session_warehouse(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Warehouse folder and catalog database of this session's refresh of
    ``folder``. Both are named after the source files' listing, so a second
    job over unchanged sources resumes the completed refresh instead of
    rebuilding it, and changed sources get a fresh warehouse."""
    paths = [tables.table_path(folder, t) for t in REFRESH_SOURCES]
    fingerprint = source_fingerprint(spark, paths)
    digest = hashlib.sha1(repr((spark.sparkContext.applicationId, folder, fingerprint)).encode()).hexdigest()[:16]
    return scratch_location(spark, f"warehouse-{digest}"), f"casetrail_{digest}"


def refresh_bronze_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every silver and gold table from bronze and return the mart."""
    root, database = _session_warehouse(spark, folder)
    return refresh.refresh(spark, folder, root, database=database)


def annotate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Comment the gold tables' columns and report each note's status."""
    root, database = _session_warehouse(spark, folder)
    refresh.refresh(spark, folder, root, database=database)
    return catalog.annotate_columns(spark, database, tables.read_table(spark, folder, tables.COLUMN_NOTES))


def build_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary written as the refresh's last table."""
    root, database = _session_warehouse(spark, folder)
    refresh.refresh(spark, folder, root, database=database)
    return refresh.Warehouse(spark, root, database).read("gold_data_dictionary").orderBy("table_name", "position").drop("position")


CONTRACTS = {
    "build_silver_cases": "silver_processos",
    "build_silver_events": "silver_fato_movimento",
    "extract_milestones": "silver_marcos_processo",
    "build_class_dimension": "dim_classe_processual",
    "build_court_dimension": "dim_orgao_julgador",
    "build_case_dimension": "dim_processo",
    "build_lifecycle_fact": "fato_tramitacao",
    "build_incident_fact": "fato_incidentes",
    "build_analytic_mart": "gold_base_analitica",
}


def check_table_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Declared and stored type and comment of every column that the table-building jobs publish."""
    root, database = _session_warehouse(spark, folder)
    refresh.refresh(spark, folder, root, database=database)
    warehouse = refresh.Warehouse(spark, root, database)
    stored_as = {table: warehouse.read(table).schema if warehouse.exists(table) else None for table in CONTRACTS.values()}
    return schemas.contract_report(spark, stored_as, CONTRACTS)


def ingest_tribunal_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze plus every loadable backfill page, appended page by page."""
    target = os.path.join(_fresh_root(spark, "bronze"), "bronze_capturas")
    ingest.ingest_pages(spark, tables.read_bronze(spark, folder), tables.read_table(spark, folder, tables.SEARCH_PAGES), target)
    return ingest.read_bronze_table(spark, target)


def upsert_cases_from_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the backfill's captures into a published case table.

    The numbers of inserted and updated cases are published beside it as ``silver_processos_mudancas``.
    """
    root = _fresh_root(spark, "cases")
    path = os.path.join(root, "silver_processos")
    cases = spark.read.parquet(tables.publish_table(_layers(spark, folder).cases_full, path))
    source = pages_src.land_pages(tables.read_table(spark, folder, tables.SEARCH_PAGES))
    merged, report = silver.upsert_cases(cases, source, DEFAULT)
    merged = spark.read.parquet(tables.publish_table(merged, path))
    tables.publish_table(report, os.path.join(root, "silver_processos_mudancas"))
    return merged.select(*silver.CASE_COLUMNS)


def _capture_files(spark: SparkSession, folder: str) -> tuple[str, str | None]:
    """The folder to stream captures from, and the file name to keep if it holds other tables."""
    path = tables.table_path(folder, tables.BRONZE)
    return (path, None) if tables.is_folder(spark, path) else (folder, os.path.basename(path))


_STREAMS: dict[tuple, tuple[frozenset, str]] = {}


def _stream_place(spark: SparkSession, folder: str, kind: str, rules: DataFrame | None = None) -> str:
    """Where the streams of ``kind`` over ``folder`` keep their progress and what they found.

    A session's later calls go on where the last one stopped and read new files only. Captures
    that were removed or rewritten, or other rules, start a new place.
    """
    files = frozenset(source_fingerprint(spark, [tables.table_path(folder, tables.BRONZE)]))
    by_rules = None if rules is None else repr(sorted(map(repr, rules.collect())))
    key = (spark.sparkContext.applicationId, folder, kind, by_rules)
    seen, root = _STREAMS.get(key, (None, ""))
    if seen is None or not seen <= files:
        root = _fresh_root(spark, "stream")
    _STREAMS[key] = (files, root)
    return root


def _case_state(spark: SparkSession, folder: str, with_rules: bool) -> state.CaseStateSink:
    rules = tables.read_rules(spark, folder) if with_rules else None
    source, name = _capture_files(spark, folder)
    return state.run_case_state(spark, source, _stream_place(spark, folder, "cases", rules), rules, DEFAULT, file_glob=name)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def stream_latest_case_state(spark: SparkSession, folder: str) -> DataFrame:
    """The case table kept current from the capture stream."""
    sink = _case_state(spark, folder, with_rules=False)
    return sink.cases.read().select(*silver.CASE_COLUMNS)


def stream_event_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """The event log kept current from the capture stream."""
    sink = _case_state(spark, folder, with_rules=False)
    return sink.events.read().select(*silver.EVENT_COLUMNS)


def stream_first_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First milestone dates per case kept current from the capture stream."""
    sink = _case_state(spark, folder, with_rules=True)
    schema = "numero_processo string, " + ", ".join(f"{c} date" for c in state.FIRST_MILESTONES)
    return _or_empty(spark, sink.read_first_milestones(), schema)


def stream_ingest_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ingestion counts per tribunal from the capture stream."""
    source, name = _capture_files(spark, folder)
    return state.run_hourly_counts(spark, source, _stream_place(spark, folder, "hours"), file_glob=name)


# Approximate monitoring -----------------------------------------------------
approx_duration_percentiles = _on_mart(approx.approx_duration_percentiles)


def approx_distinct_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct case numbers per tribunal (HyperLogLog++)."""
    return approx.approx_distinct_cases(tables.read_bronze(spark, folder))


def approx_top_event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent event codes by occurrences."""
    return approx.approx_top_event_codes(_layers(spark, folder).events, k=20)


# Name clusters and learned models -------------------------------------------
def court_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Court spellings grouped into clusters of the same name."""
    return names.name_clusters(_layers(spark, folder).cases)


def conversion_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion risk of every granted reorganisation."""
    layers = _layers(spark, folder)
    return models.conversion_risk(layers.mart, layers.cases)


def event_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested categories for unmatched event texts."""
    return models.suggest_categories(_layers(spark, folder).classified)


# Collection coverage ---------------------------------------------------------
def tribunal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Collection coverage per catalog and bronze tribunal."""
    layers = _layers(spark, folder)
    return reports.tribunal_coverage(layers.bronze, layers.cases, tables.read_table(spark, folder, tables.TRIBUNAL_CATALOG))


def case_number_tribunal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose number disagrees with the tribunal that served them."""
    return reports.case_number_tribunal_check(_layers(spark, folder).cases, tables.read_table(spark, folder, tables.TRIBUNAL_CATALOG))


def plan_confirmation_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from grant to plan confirmation per tribunal."""
    layers = _layers(spark, folder)
    return reports.plan_confirmation_time(layers.mart, layers.cases)


def court_monthly_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per court and month, cases filed, granted, decreed and closed."""
    layers = _layers(spark, folder)
    return reports.court_monthly_workload(layers.mart, layers.cases, layers.court_dimension)


# Captures over time ------------------------------------------------------------
def build_case_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a case across its captures, with the period it was current."""
    return stored(captures.case_history(tables.read_bronze(spark, folder)))


def quarantine_bad_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures that the silver layer cannot use, each with its reason; the case table is built from the others."""
    root = _fresh_root(spark, "silver")
    usable, unusable = captures.split_captures(tables.read_bronze(spark, folder))
    quarantine = tables.publish_table(unusable, os.path.join(root, "bronze_quarentena"))
    tables.publish_table(silver.silver_cases(usable), os.path.join(root, "silver_processos"))
    return spark.read.parquet(quarantine)


def silver_quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the silver layer at the end of each load day.

    A session's later calls for the same folder extend the history that the first one began.
    """
    digest = hashlib.sha1(repr((spark.sparkContext.applicationId, folder)).encode()).hexdigest()[:16]
    path = scratch_location(spark, f"silver_qualidade_historico-{digest}")
    captures.extend_history(captures.quality_history(tables.read_bronze(spark, folder), tables.read_rules(spark, folder)), path)
    return spark.read.parquet(path)


def apply_backfill_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a published mart up to date after the backfill and list the cases that changed."""
    layers = _layers(spark, folder)
    path = os.path.join(_fresh_root(spark, "mart"), "gold_base_analitica")
    before = spark.read.parquet(tables.publish_table(layers.mart, path))
    pages = ingest.landed_pages(tables.read_table(spark, folder, tables.SEARCH_PAGES))
    after, rows = backfill.with_captures(layers, stored(pages.select(*ingest.BRONZE_COLUMNS)))
    refresh.check_mart(after.mart)  # a failure leaves the published mart as it is
    tables.publish_table(after.mart, path)
    return stored(refresh.mart_changes(before, rows))


# Reviews of settings -----------------------------------------------------------
def mart_link_key_review(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose claim counts change when court segment and tribunal must agree too."""
    layers = _layers(spark, folder)
    return reviews.link_key_review(layers.mart, layers.incidents, reviews.SAME_TRIBUNAL)


def grant_proxy_check(spark: SparkSession, folder: str) -> DataFrame:
    """How far the routine order that stands in for a grant lies from recorded grants."""
    layers = _layers(spark, folder)
    return reviews.grant_proxy_check(layers.mart, layers.case_dates)


def milestone_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which milestone follows which, in how many cases and after how many days."""
    layers = _layers(spark, folder)
    return reviews.milestone_transitions(layers.cases, layers.milestones)


# Linked cases, decisions and courts ----------------------------------------------
def build_case_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every child case tied to its parent insolvency case by the link key."""
    return stored(linked_cases.case_links(_layers(spark, folder).cases))


def claim_filing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a reorganisation's filing to its claims and objections, per tribunal."""
    return linked_cases.claim_filing_lag(_layers(spark, folder).cases)


outcome_incidence_curve = _on_mart(decisions.outcome_incidence_curve)


def relief_decision_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Granted and denied relief events per tribunal, and which rule hid the decision."""
    return decisions.relief_decision_mix(_layers(spark, folder).classified, tables.read_rules(spark, folder))


def specialised_court_review(spark: SparkSession, folder: str) -> DataFrame:
    """Specialised courts that an accent-sensitive name test misses."""
    layers = _layers(spark, folder)
    return decisions.specialised_court_review(layers.court_dimension, layers.cases)
