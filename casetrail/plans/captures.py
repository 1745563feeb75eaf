"""What the raw captures say over time: versions of a case, unusable rows, quality per load day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.stats import count_where
from casetrail.operators import quality, rules, silver
from casetrail.session import stored
from casetrail.sources import tables

TRACKED = ["tribunal_origem", "grau_jurisdicao", "classe_codigo", "orgao_julgador_codigo", "data_ajuizamento", "events"]


def _preferred(captures: DataFrame, *groups) -> DataFrame:
    """The winning capture of every group, as ``w.o`` (its order) and ``w.tribunal_origem``."""
    return silver.in_even_parts(captures).groupBy(*groups).agg(F.max(F.struct(silver.capture_order().alias("o"), F.col("tribunal_origem"))).alias("w"))


def case_history(bronze: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Every version of a case and the period in which it was the current one.

    Of captures loaded at one time only the preferred one counts. A version starts whenever
    a tracked value differs from the capture before, so a return to old values is a new one.
    """
    keyed = silver.capture_keys(bronze).where(F.col("numero_processo").isNotNull())
    counted = _preferred(keyed, "numero_processo", "ingestion_timestamp").select(
        "numero_processo", "w.tribunal_origem", "ingestion_timestamp", "w.o.raw_payload"
    )
    typed = silver.cases_from_captures(counted, model).withColumn(
        "events", F.when(F.col("movimentos").isNull(), 0).otherwise(F.size("movimentos")).cast("bigint")
    )
    loads = Window.partitionBy("numero_processo").orderBy("ingestion_timestamp")
    before = F.lag(F.struct(*TRACKED)).over(loads)
    starts = typed.select("numero_processo", "ingestion_timestamp", *TRACKED, (~before.eqNullSafe(F.struct(*TRACKED))).alias("starts"))
    versions = starts.withColumn("version", F.sum(F.col("starts").cast("int")).over(loads).cast("int"))
    spans = versions.groupBy("numero_processo", "version", *TRACKED).agg(
        F.min(F.struct("ingestion_timestamp"))["ingestion_timestamp"].alias("valid_from"), F.count(F.lit(1)).alias("loads")
    )
    after = F.lead("valid_from").over(Window.partitionBy("numero_processo").orderBy("version"))
    return spans.select("numero_processo", "version", "valid_from", after.alias("valid_to"), "loads", *TRACKED)


def split_captures(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(usable, quarantined)`` captures; the latter carry the first ``reason`` that applies."""
    raw = F.col("raw_payload")
    reason = (
        F.when(raw.isNull(), "null_payload")
        .when(F.col("document.end").isNull(), "invalid_json")
        .when(~silver.opens_object(raw), "not_object")
        .when(F.col("document.value.numeroProcesso").isNull(), "no_case_number")
    )
    judged = silver.with_document(bronze).withColumn("reason", reason).drop("document")
    return judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")


def quality_history(bronze: DataFrame, rule_table: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """The silver layer's headline counts as they stood at the end of each load day.

    Each capture that was ever a case's winner is parsed once. Its counts are added on the
    day it won and taken off on the day it was replaced, so no day is computed from scratch.
    """
    keyed = silver.capture_keys(bronze.where(F.col("ingestion_timestamp").isNotNull())).withColumn(
        "load_date", F.to_date("ingestion_timestamp")
    )
    loaded = keyed.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"), count_where(F.col("numero_processo").isNull()).alias("null_number_captures")
    )
    days = Window.partitionBy("numero_processo").orderBy("load_date")
    earlier = F.max("w").over(days.rowsBetween(Window.unboundedPreceding, -1))
    winners = (
        _preferred(keyed.where(F.col("numero_processo").isNotNull()), "numero_processo", "load_date")
        .withColumn("earlier", earlier)
        .where(F.col("earlier").isNull() | (F.col("w") > F.col("earlier")))
        .withColumn("replaced", F.lead("load_date").over(days))
    )
    # Each winner passes through the silver layer as a case of its own.
    own = F.concat_ws("@", "numero_processo", "load_date")
    winners = stored(
        winners.select(own.alias("numero_processo"), "load_date", "replaced", "w.tribunal_origem", "w.o.ingestion_timestamp", "w.o.raw_payload")
    )
    cases = silver.cases_from_captures(winners.drop("load_date", "replaced"), model)
    category, dated = F.col("categoria_evento").isNotNull(), F.col("precisao_suficiente")
    events = rules.classify_events(silver.silver_events(cases), rule_table).groupBy("numero_processo").agg(
        F.count(F.lit(1)).alias("events"),
        count_where(dated).alias("dated_events"),
        count_where(category).alias("classified_events"),
        count_where(category & dated).alias("milestones"),
    )
    counts = (
        cases.select("numero_processo", F.lit(1).alias("cases"), F.col("data_ajuizamento").isNull().cast("int").alias("unparsed_filing_dates"))
        .join(events, "numero_processo")
        .join(winners.select("numero_processo", "load_date", "replaced"), "numero_processo")
    )
    per_case = ["cases", "unparsed_filing_dates", "events", "dated_events", "classified_events", "milestones"]
    lost = counts.where("replaced IS NOT NULL").select(F.col("replaced").alias("load_date"), *[(-F.col(c)).alias(c) for c in per_case])
    moves = counts.select("load_date", *per_case).unionByName(lost).unionByName(loaded, allowMissingColumns=True)
    daily = moves.groupBy("load_date").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in quality.SILVER_METRICS])
    # One row per load day from here on.
    values = F.array(*[F.struct(F.lit(m).alias("metrica"), F.col(m).alias("moved")) for m in quality.SILVER_METRICS])
    order = Window.partitionBy("metrica").orderBy("load_date")
    return (
        daily.select("load_date", F.inline(values))
        .withColumn("valor", F.sum("moved").over(order).cast("bigint"))
        .select("load_date", "metrica", "valor", (F.col("valor") - F.lag("valor").over(order)).alias("variacao"))
    )


def extend_history(history: DataFrame, path: str) -> None:
    """Append to the table at ``path`` the rows of those load days that it does not hold yet."""
    if tables.table_exists(history.sparkSession, path):
        held = history.sparkSession.read.parquet(path).select("load_date", "metrica")
        history = stored(history.join(held, ["load_date", "metrica"], "left_anti"))
    tables.append_table(history, path)
