"""Persisted refresh from bronze to the analytic mart.

Every silver and gold table is written in dependency order under one root
folder and registered in the session catalog; each stage reads the tables
written before it, so the raw documents are parsed once. Blocking gates run
before the write they protect. A progress log records finished stages per run
id: a run stopped after any write and started again with the same run id
resumes after the last finished stage, and a fresh run rewrites the same
tables with the same rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.operators import catalog as cat
from casetrail.operators import dimensions as dims
from casetrail.operators import lifecycle as life
from casetrail.operators import mart as mart_ops
from casetrail.operators import quality
from casetrail.operators import rules as rule_ops
from casetrail.operators import schemas
from casetrail.plans import captures
from casetrail.plans.layers import Layers
from casetrail.session import stored
from casetrail.sources import ingest, tables

PROGRESS = "_progress"


class StageStopped(RuntimeError):
    """Raised when a run is asked to stop after a given stage (restart drills)."""


@dataclass
class Warehouse:
    """Published tables under ``root``, registered in one database.

    ``notes`` holds column comments by table, which replace the usual meanings."""

    spark: SparkSession
    root: str
    database: str = "casetrail"
    notes: dict[str, dict[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        cat.ensure_database(self.spark, self.database, os.path.join(self.root, "_catalog"))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        version = tables.publish_table(schemas.in_declared_form(df, name, self.notes.get(name)), self.path(name), partition_by)
        cat.register_table(self.spark, self.database, name, version)
        return self.read(name)

    def append_missing(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Append only rows whose key is not in the table yet; meant for histories of a few rows a run."""
        if self.exists(name):
            held = self.read(name)
            rows = held.unionByName(rows.join(held.select(*keys), keys, "left_anti"))
        return self.write(name, rows)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(tables.published_path(self.spark, self.path(name)))

    def exists(self, name: str) -> bool:
        return tables.published_path(self.spark, self.path(name)) is not None

    def register(self, name: str) -> None:
        """Make a table of an earlier session known to this one's catalog."""
        cat.register_table(self.spark, self.database, name, tables.published_path(self.spark, self.path(name)))


class Progress:
    """Finished stages per run id, kept as an append-only table.

    Stages count while no other run has finished one since: its tables would be in their place."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.wh = warehouse
        self.run_id = run_id
        self._done = self._load()

    def _load(self) -> set[str]:
        path = self.wh.path(PROGRESS)
        if not tables.table_exists(self.wh.spark, path):
            return set()
        log, own = self.wh.spark.read.parquet(path), F.col("run_id") == self.run_id
        other = log.where(~own).agg(F.max("finished_at")).first()[0]
        since = own if other is None else own & (F.col("finished_at") > F.lit(other))
        return {r[0] for r in log.where(since).select("stage").distinct().collect()}

    def done(self, stage: str) -> bool:
        return stage in self._done

    def mark(self, stage: str) -> None:
        row = self.wh.spark.createDataFrame(
            [(self.run_id, stage, dt.datetime.now(dt.timezone.utc))], "run_id string, stage string, finished_at timestamp"
        )
        tables.append_table(row, self.wh.path(PROGRESS))
        self._done.add(stage)


def source_state(spark: SparkSession, source_folder: str, *settings: object) -> str:
    """A name that changes with the captures, pages, small tables and ``settings`` that a run depends on."""
    small = [
        sorted(map(repr, tables.read_table(spark, source_folder, name).collect()))
        for name in (tables.MARKING_RULES, tables.METRIC_BASELINE, tables.COLUMN_NOTES)
    ]
    digest = hashlib.sha256(repr((small, settings)).encode()).hexdigest()[:16]
    loads = tables.read_bronze(spark, source_folder).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("tribunal_origem", "ingestion_timestamp", F.length("raw_payload")))
    )
    pages = tables.read_table(spark, source_folder, tables.SEARCH_PAGES).agg(F.count(F.lit(1)), F.max("page_id"))
    return "-".join(str(value) for value in (*loads.first(), *pages.first(), digest))


def check_mart(mart: DataFrame) -> None:
    """Raise when case numbers repeat, or a stay is negative or exceeds its bound."""
    grain = mart_ops.grain_report(mart).first()
    if grain["rows"] != grain["distinct_cases"] or grain["negative_stays"] or grain["stay_above_bound"]:
        raise quality.QualityGateError(f"mart grain: {grain.asDict()}")


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cases of ``after`` that are new or whose row differs, with the columns that do."""
    key = "numero_processo"
    old = before.select(key, F.struct(*before.columns).alias("old"))
    both = after.select(key, F.struct(*after.columns).alias("new")).join(old, key, "left")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(after.columns)]
    inserted = F.col("old").isNull()
    changes = both.withColumn("changed_columns", F.when(~inserted, F.array_compact(F.array(*differs))))
    return changes.where(inserted | (F.size("changed_columns") > 0)).select(
        key,
        F.when(inserted, "inserted").otherwise("updated").alias("change"),
        "changed_columns",
        F.col("old.cenario_desfecho").alias("outcome_before"),
        F.col("new.cenario_desfecho").alias("outcome_after"),
    )


def refresh(
    spark: SparkSession,
    source_folder: str,
    root: str,
    run_id: str | None = None,
    model: CaseModel = DEFAULT,
    regression_tolerance: float | None = None,
    stop_after: str | None = None,
    database: str = "casetrail",
    strict_bronze: bool = False,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild every table from the source folder's bronze, pages and rules.

    Returns the analytic mart as written. ``regression_tolerance`` turns the
    baseline comparison into a gate; captures that cannot be used go to
    ``bronze_quarentena``, and ``strict_bronze`` stops the run when NULL control
    columns or invalid documents are left among the others; ``run_time`` keys the regression history (default: the latest
    bronze load time); ``run_id`` names the progress log of a run (default: one for
    each state of the sources and settings, so that a change starts a new run), and
    ``stop_after`` names a stage after which the run stops (to exercise
    restarts).
    """
    notes: dict[str, dict[str, str]] = {}
    for note in tables.read_table(spark, source_folder, tables.COLUMN_NOTES).collect():
        notes.setdefault(note["table_name"], {})[note["column_name"]] = note["comment"]
    wh = Warehouse(spark, root, database, notes)
    progress = Progress(wh, run_id or source_state(spark, source_folder, model, regression_tolerance, strict_bronze, run_time))
    loaded_at = dt.datetime.now(dt.timezone.utc)

    def stage(name: str, build) -> DataFrame:
        if not progress.done(name):
            build()
            progress.mark(name)
        elif wh.exists(name):
            wh.register(name)
        if stop_after == name:
            raise StageStopped(name)
        return wh.read(name) if wh.exists(name) else None

    # Bronze: the source captures plus the backfill pages, page by page.
    def build_bronze() -> None:
        ingest.ingest_pages(
            spark, tables.read_bronze(spark, source_folder), tables.read_table(spark, source_folder, tables.SEARCH_PAGES), wh.path("bronze_capturas")
        )

    stage("bronze_capturas", build_bronze)
    cat.register_view(spark, database, "bronze_capturas", wh.path("bronze_capturas"), ingest.current_rows(spark, wh.path("bronze_capturas")))
    bronze = ingest.read_bronze_table(spark, wh.path("bronze_capturas"))
    stage("bronze_qa_validacao", lambda: wh.write("bronze_qa_validacao", quality.validate_bronze(bronze)))
    # Unusable captures are set apart with their reason, and the load goes on with the others.
    usable, unusable = captures.split_captures(bronze)
    stage("bronze_quarentena", lambda: wh.write("bronze_quarentena", unusable))
    if strict_bronze:
        quality.enforce(quality.validate_bronze(usable), ["null_metadata", "invalid_json"], "bronze")

    layers = Layers(usable, tables.read_rules(spark, source_folder), model)
    cases_full = stage("silver_processos", lambda: wh.write("silver_processos", layers.cases_full))
    layers.__dict__["cases_full"] = cases_full
    # The event log carries each case's filing date, so the fact needs no join with the cases.
    events = stage("silver_fato_movimento", lambda: wh.write("silver_fato_movimento", layers.events_with_filing))
    layers.__dict__["events_with_filing"] = events
    stage("silver_dim_orgao_julgador", lambda: wh.write("silver_dim_orgao_julgador", dims.court_caseload(layers.cases)))
    stage("silver_dim_assunto", lambda: wh.write("silver_dim_assunto", dims.subject_catalog(cases_full)))
    stage("silver_ponte_processo_assunto", lambda: wh.write("silver_ponte_processo_assunto", dims.subject_bridge(cases_full)))
    stage("silver_dim_processo", lambda: wh.write("silver_dim_processo", dims.case_profile(layers.cases)))
    rules = stage("silver_regras_marcacao", lambda: wh.write("silver_regras_marcacao", rule_ops.publish_rules(layers.rules)))
    layers.rules = rules
    classified = stage(
        "silver_eventos_classificados", lambda: wh.write("silver_eventos_classificados", rule_ops.classify_events(events, rules))
    )
    layers.__dict__["classified_with_filing"] = classified
    milestone_rows = stage("silver_marcos_processo", lambda: wh.write("silver_marcos_processo", rule_ops.milestones(classified)))
    layers.__dict__["milestones"] = milestone_rows
    stage(
        "silver_qa_execucao",
        lambda: wh.write(
            "silver_qa_execucao",
            quality.silver_metrics(bronze, layers.cases, events, classified, milestone_rows).withColumn("executado_em", F.lit(loaded_at)),
        ),
    )

    # Gold dimensions.
    stage("dim_tempo", lambda: wh.write("dim_tempo", dims.calendar(spark, model.calendar_start, model.calendar_end)))
    classes = stage("dim_classe_processual", lambda: wh.write("dim_classe_processual", layers.class_dimension))
    layers.__dict__["class_dimension"] = classes
    courts = stage("dim_orgao_julgador", lambda: wh.write("dim_orgao_julgador", layers.court_dimension))
    layers.__dict__["court_dimension"] = courts
    case_dim = stage("dim_processo", lambda: wh.write("dim_processo", layers.case_dimension))
    layers.__dict__["case_dimension"] = case_dim

    # Lifecycle fact, gated before it is written.
    def build_fact() -> None:
        fact = stored(layers.lifecycle_fact.withColumn("data_carga_gold", F.lit(loaded_at)))
        gate = life.temporal_gate(fact, model).first()
        if not gate["passed"]:
            raise quality.QualityGateError(f"temporal gate: {gate.asDict()}")
        wh.write("fato_tramitacao", fact)

    fact = stage("fato_tramitacao", build_fact)
    layers.__dict__["lifecycle"] = fact
    incidents = stage(
        "fato_incidentes", lambda: wh.write("fato_incidentes", layers.incidents.withColumn("data_carga_gold", F.lit(loaded_at)))
    )
    # Non-blocking: rows against distinct case numbers of the child-case fact.
    stage("fato_incidentes_grao", lambda: wh.write("fato_incidentes_grao", mart_ops.row_grain(incidents)))

    def regression_report(mart: DataFrame) -> DataFrame:
        return quality.regression_check(mart, tables.read_table(spark, source_folder, tables.METRIC_BASELINE), model)

    # The mart is checked before it replaces the published one.
    def build_mart() -> None:
        mart = stored(mart_ops.analytic_mart(fact, layers.cases, layers.canonical_courts, incidents, model))
        check_mart(mart)
        if regression_tolerance is not None:
            quality.regression_gate(regression_report(mart), regression_tolerance)
        wh.write("gold_base_analitica", mart)

    mart = stage("gold_base_analitica", build_mart)

    def build_qa() -> None:
        report = regression_report(mart)
        # The run time keys the append-only history: by default the latest load
        # time in bronze, so re-running over the same inputs adds no rows.
        when = run_time or bronze.agg(F.max("ingestion_timestamp")).first()[0]
        rows = report.withColumn("executado_em", F.lit(when).cast("timestamp"))
        wh.append_missing("gold_qa_execucao", rows, ["metrica", "executado_em"])

    stage("gold_qa_execucao", build_qa)
    # Comments live in the session's catalog, so a restarted run writes them again.
    cat.annotate_columns(spark, database, tables.read_table(spark, source_folder, tables.COLUMN_NOTES)).collect()
    wh.write("gold_data_dictionary", cat.data_dictionary(spark, database))
    return mart.select(*mart_ops.MART_COLUMNS)
