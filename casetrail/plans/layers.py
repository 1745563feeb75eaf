"""Lazy wiring of the layers from bronze to mart.

``Layers`` builds each stage's DataFrame once per instance from the bronze
captures and the rule table; nothing runs until a result is written or
collected. Stages that only need top-level case fields read the same parsed
cases: Spark prunes the JSON schema to the fields used and reuses the
deduplication shuffle across branches of one plan.

``Layers.shared`` keeps one materialised instance per session and source
folder: its heavy stages are written as Parquet under the session's shared
checkpoint folder the first time they are needed, so later jobs over the same, unchanged
source files start from the stored cases, events and mart instead of the raw
documents, the way questions read a published mart. The source files'
listing (path, size, modification time) decides whether stored stages are
still valid.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.operators import dimensions as dims
from casetrail.operators import lifecycle as life
from casetrail.operators import mart as mart_ops
from casetrail.operators import rules as rule_ops
from casetrail.operators import silver
from casetrail.session import stored
from casetrail.sources import tables

_SHARED: dict[tuple, tuple[tuple, "Layers"]] = {}


def source_fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, modification time) of every file under ``paths``.

    Only file metadata is listed; no content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
        .collect()
    )
    return tuple(sorted((r["path"], r["length"], str(r["modificationTime"])) for r in listing))


class Layers:
    def __init__(
        self, bronze: DataFrame, rules: DataFrame | None = None, model: CaseModel = DEFAULT, materialize: bool = False
    ):
        self.bronze = bronze
        self.rules = rules
        self.model = model
        self.materialize = materialize

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, model: CaseModel = DEFAULT, materialize: bool = False) -> "Layers":
        """Layers over the source tables of one folder."""
        rules_path = tables.table_path(folder, tables.MARKING_RULES)
        rules = tables.read_rules(spark, folder) if tables.table_exists(spark, rules_path) else None
        return cls(tables.read_bronze(spark, folder), rules, model, materialize)

    @classmethod
    def shared(cls, spark: SparkSession, folder: str, model: CaseModel = DEFAULT) -> "Layers":
        """The session's materialised layers for ``folder``, rebuilt when its
        bronze or rule files change."""
        paths = [tables.table_path(folder, tables.BRONZE)]
        rules_path = tables.table_path(folder, tables.MARKING_RULES)
        if tables.table_exists(spark, rules_path):
            paths.append(rules_path)
        fingerprint = source_fingerprint(spark, paths)
        key = (spark.sparkContext.applicationId, folder, repr(model))
        hit = _SHARED.get(key)
        if hit is not None and hit[0] == fingerprint:
            return hit[1]
        layers = cls.from_folder(spark, folder, model, materialize=True)
        _SHARED[key] = (fingerprint, layers)
        return layers

    @property
    def spark(self) -> SparkSession:
        return self.bronze.sparkSession

    VIEWS = {
        "silver_processos": "cases",
        "silver_fato_movimento": "events",
        "silver_eventos_classificados": "classified",
        "silver_marcos_processo": "milestones",
        "fato_tramitacao": "lifecycle",
        "fato_incidentes": "incidents",
        "gold_base_analitica": "mart",
    }

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish the layers as temporary views for Spark SQL.

        Views are lazy: a stage is computed only when a query reads it.
        Returns the view names.
        """
        names = []
        for view, attr in self.VIEWS.items():
            if attr in ("classified", "milestones") and self.rules is None:
                continue
            getattr(self, attr).createOrReplaceTempView(prefix + view)
            names.append(prefix + view)
        return names

    def _keep(self, df: DataFrame) -> DataFrame:
        return stored(df) if self.materialize else df

    # Silver --------------------------------------------------------------
    @cached_property
    def cases_full(self) -> DataFrame:
        """Cases with their subject and event arrays."""
        return self._keep(silver.silver_cases(self.bronze, self.model))

    @cached_property
    def cases(self) -> DataFrame:
        return self.cases_full.select(*silver.CASE_COLUMNS)

    @cached_property
    def events_with_filing(self) -> DataFrame:
        """Event log carrying each case's filing date for lifecycle windows.

        The filing date depends on the case alone, so it does not change the
        groups of the collapsed log.
        """
        return self._keep(silver.silver_events(self.cases_full, carry=["data_ajuizamento"]))

    @cached_property
    def events(self) -> DataFrame:
        return self.events_with_filing.select(*silver.EVENT_COLUMNS)

    @cached_property
    def classified_with_filing(self) -> DataFrame:
        """Classification is a narrow projection of the stored event log, so it
        is recomputed rather than stored as a second copy of the largest table."""
        return rule_ops.classify_events(self.events_with_filing, self._rules())

    @cached_property
    def classified(self) -> DataFrame:
        return self.classified_with_filing.select(*silver.EVENT_COLUMNS, "categoria_evento", "regra_aplicada")

    @cached_property
    def milestones(self) -> DataFrame:
        return rule_ops.milestones(self.classified)

    def _rules(self) -> DataFrame:
        if self.rules is None:
            raise ValueError("this stage needs the marking rule table")
        return self.rules

    # Dimensions ----------------------------------------------------------
    @cached_property
    def canonical_courts(self) -> DataFrame:
        return dims.canonical_courts(self.cases, self.model)

    @cached_property
    def class_dimension(self) -> DataFrame:
        return dims.class_dimension(self.cases)

    @cached_property
    def court_dimension(self) -> DataFrame:
        return dims.court_dimension(self.cases, self.model)

    @cached_property
    def case_dimension(self) -> DataFrame:
        return dims.case_dimension(self.cases, self.class_dimension, self.court_dimension, self.model)

    # Gold ----------------------------------------------------------------
    @cached_property
    def case_dates(self) -> DataFrame:
        return life.case_dates(self.classified_with_filing, self.model)

    @cached_property
    def lifecycle(self) -> DataFrame:
        """Lifecycle of every case, keyed by case number (no surrogate keys)."""
        return self._keep(life.lifecycle(life.case_base(self.cases), self.case_dates, self.model))

    @cached_property
    def lifecycle_fact(self) -> DataFrame:
        """The lifecycle with the case dimension's keys."""
        keys = self.case_dimension.select(
            "numero_processo", "sk_processo", "sk_classe", "sk_orgao_julgador", F.col("sk_tempo_ajuizamento").alias("sk_tempo"), "classe_nome"
        )
        return self.lifecycle.join(keys, "numero_processo", "left")

    @cached_property
    def incidents(self) -> DataFrame:
        return mart_ops.incident_fact(self.cases, self.model)

    @cached_property
    def mart(self) -> DataFrame:
        return self._keep(mart_ops.analytic_mart(self.lifecycle, self.cases, self.canonical_courts, self.incidents, self.model))
