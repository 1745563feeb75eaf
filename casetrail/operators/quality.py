"""Data-quality checks: each returns a DataFrame of metrics, and ``enforce``
raises when a blocking check fails, after the whole report is computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.stats import count_where, pct_disc, share
from casetrail.operators.silver import capture_keys, is_json_object

BRONZE_SCHEMA = [("raw_payload", "string"), ("tribunal_origem", "string"), ("ingestion_timestamp", "timestamp")]

CHECK_SCHEMA = "check string, value bigint, expected bigint"
GRANT_DAYS = "dias_distribuicao_processamento"


class QualityGateError(RuntimeError):
    """A blocking data-quality check failed."""


def _schema_matches(df: DataFrame, expected: list[tuple[str, str]]) -> bool:
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return actual == expected


def validate_bronze(bronze: DataFrame) -> DataFrame:
    """Schema, control-column NULLs and JSON validity of the bronze table."""
    spark = bronze.sparkSession
    schema_ok = 1 if _schema_matches(bronze, BRONZE_SCHEMA) else 0
    null_any = F.lit(False)
    for name, _ in BRONZE_SCHEMA:
        if name in bronze.columns:
            null_any = null_any | F.col(name).isNull()
    invalid = ~F.coalesce(is_json_object(F.col("raw_payload")), F.lit(False)) if "raw_payload" in bronze.columns else F.lit(True)
    counts = bronze.agg(
        count_where(null_any).alias("null_metadata"),
        count_where(invalid).alias("invalid_json"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    )
    fixed = spark.createDataFrame([("schema_ok", schema_ok, 1)], CHECK_SCHEMA)
    measured = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("null_metadata").alias("check"), F.col("null_metadata").alias("value"), F.lit(0).cast("bigint").alias("expected")),
                F.struct(F.lit("invalid_json").alias("check"), F.col("invalid_json").alias("value"), F.lit(0).cast("bigint").alias("expected")),
                F.struct(F.lit("total_rows").alias("check"), F.col("total_rows").alias("value"), F.lit(None).cast("bigint").alias("expected")),
            )
        ).alias("c")
    ).select("c.*")
    return fixed.unionByName(measured).withColumn(
        "passed", F.when(F.col("expected").isNotNull(), F.col("value") == F.col("expected"))
    )


def enforce(report: DataFrame, blocking: list[str], label: str) -> DataFrame:
    """Raise if any ``blocking`` check of a (check, value, expected, passed)
    report failed; otherwise return the report. The report is small."""
    failed = report.where(F.col("check").isin(*blocking) & ~F.coalesce(F.col("passed"), F.lit(True))).collect()
    if failed:
        detail = ", ".join(f"{r['check']}={r['value']}" for r in failed)
        raise QualityGateError(f"{label}: {detail}")
    return report


def ingestion_summary(bronze: DataFrame) -> DataFrame:
    """Rows and first and last load time per tribunal, largest first."""
    return (
        bronze.groupBy("tribunal_origem")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            F.min("ingestion_timestamp").alias("first_load"),
            F.max("ingestion_timestamp").alias("last_load"),
        )
        .orderBy(F.desc("total_rows"), "tribunal_origem")
    )


def ingestion_total(bronze: DataFrame) -> DataFrame:
    """Grand total of the ingestion summary: rows, tribunals and load span."""
    return bronze.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("tribunal_origem").cast("bigint").alias("tribunals"),
        F.min("ingestion_timestamp").alias("first_load"),
        F.max("ingestion_timestamp").alias("last_load"),
    )


SILVER_METRICS = [
    "bronze_rows",
    "null_number_captures",
    "cases",
    "unparsed_filing_dates",
    "events",
    "dated_events",
    "classified_events",
    "milestones",
]


def silver_metrics(
    bronze: DataFrame,
    cases: DataFrame,
    events: DataFrame,
    classified: DataFrame,
    milestone_rows: DataFrame,
    expected: dict[str, int] | None = None,
) -> DataFrame:
    """Headline counts of the silver layer beside optional expected values.

    Each input is reduced to one row of counts; the union holds eight rows.
    """
    spark = bronze.sparkSession
    parts = [
        capture_keys(bronze).agg(
            F.count(F.lit(1)).alias("bronze_rows"), count_where(F.col("numero_processo").isNull()).alias("null_number_captures")
        ),
        cases.agg(F.count(F.lit(1)).alias("cases"), count_where(F.col("data_ajuizamento").isNull()).alias("unparsed_filing_dates")),
        events.agg(F.count(F.lit(1)).alias("events"), count_where(F.col("precisao_suficiente")).alias("dated_events")),
        classified.agg(count_where(F.col("categoria_evento").isNotNull()).alias("classified_events")),
        milestone_rows.agg(F.count(F.lit(1)).alias("milestones")),
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)
    long = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metrica"), F.col(m).cast("bigint").alias("valor")) for m in SILVER_METRICS])
        ).alias("m")
    ).select("m.*")
    exp = spark.createDataFrame(
        [(m, None if expected is None else expected.get(m)) for m in SILVER_METRICS], "metrica string, esperado bigint"
    )
    return long.join(exp, "metrica", "left").select("metrica", "valor", "esperado")


def headline_metrics(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """The ten headline mart metrics as (metrica, valor) rows, one pass over the mart."""
    rj = (F.col("classe_codigo") == model.reorganisation_class) & F.coalesce(F.col("escopo_lei_atual"), F.lit(False))
    re_ = (F.col("classe_codigo") == model.out_of_court_class) & F.coalesce(F.col("escopo_lei_atual"), F.lit(False))
    wide = mart.agg(
        count_where(rj).alias("qtd_rj_lei_atual"),
        count_where(F.col("classe_codigo") == model.bankruptcy_class).alias("qtd_falencias"),
        count_where(re_).alias("qtd_re_lei_atual"),
        pct_disc(f"CASE WHEN classe_codigo = {model.reorganisation_class} AND escopo_lei_atual THEN {GRANT_DAYS} END", 0.5).alias(
            "mediana_dias_deferimento"
        ),
        count_where(rj & F.col("data_processamento_efetivo").isNotNull()).alias("qtd_rj_com_deferimento"),
        count_where(rj & F.col("data_decretao_falencia").isNotNull()).alias("qtd_convolacoes"),
        count_where(rj & F.col("data_primeira_tutela").isNotNull()).alias("qtd_rj_com_tutela"),
        count_where(rj & F.col("data_homologacao_plano").isNotNull()).alias("qtd_homologacoes_rj"),
        count_where(re_ & F.col("data_encerramento").isNotNull()).alias("qtd_re_encerradas"),
    ).withColumn("taxa_convolacao_pct", share(F.col("qtd_convolacoes"), F.col("qtd_rj_lei_atual")))
    names = [
        "qtd_rj_lei_atual",
        "qtd_falencias",
        "qtd_re_lei_atual",
        "mediana_dias_deferimento",
        "qtd_rj_com_deferimento",
        "qtd_convolacoes",
        "taxa_convolacao_pct",
        "qtd_rj_com_tutela",
        "qtd_homologacoes_rj",
        "qtd_re_encerradas",
    ]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metrica"), F.col(n).cast("double").alias("valor")) for n in names])).alias("m")
    ).select("m.*")


def regression_check(mart: DataFrame, baseline: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Every baseline metric beside its observed value and the deviation."""
    observed = headline_metrics(mart, model)
    joined = baseline.join(observed, "metrica", "left")
    return joined.select(
        "metrica",
        "valor",
        F.col("esperado").cast("double").alias("esperado"),
        "fonte_esperado",
        F.round(F.col("valor") - F.col("esperado"), 2).alias("desvio"),
    ).orderBy("metrica")


def regression_gate(report: DataFrame, tolerance: float) -> DataFrame:
    """Raise when any |desvio| exceeds ``tolerance`` or cannot be told; one row per metric."""
    bad = report.where(F.col("desvio").isNull() | (F.abs(F.col("desvio")) > tolerance)).select("metrica", "desvio").collect()
    if bad:
        raise QualityGateError("regression: " + ", ".join(f"{r['metrica']}={r['desvio']}" for r in bad))
    return report

