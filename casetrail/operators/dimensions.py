"""Dimensional model over the silver cases: calendar, classes, courts, cases,
subjects and court caseload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.accents import without_accents
from casetrail.functions.dates import date_key
from casetrail.functions.keys import dense_keys

CALENDAR_COLUMNS = ["sk_tempo", "data", "ano", "trimestre", "mes", "dia", "ano_mes", "semestre"]


def calendar(spark: SparkSession, start: dt.date = DEFAULT.calendar_start, end: dt.date = DEFAULT.calendar_end) -> DataFrame:
    """One row per day of [start, end] with a ``yyyymmdd`` key and date parts.

    Its size is fixed by the two dates, never by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("data")
    )
    return days.select(
        date_key(F.col("data")).alias("sk_tempo"),
        "data",
        F.year("data").alias("ano"),
        F.quarter("data").alias("trimestre"),
        F.month("data").alias("mes"),
        F.dayofmonth("data").alias("dia"),
        F.date_format("data", "yyyy-MM").alias("ano_mes"),
        F.when(F.month("data") <= 6, 1).otherwise(2).alias("semestre"),
    )


def calendar_key(day, model: CaseModel = DEFAULT):
    """Calendar key of a day, NULL outside the calendar; no join needed."""
    inside = (day >= F.lit(model.calendar_start)) & (day <= F.lit(model.calendar_end))
    return F.when(inside, date_key(day))


def class_dimension(cases: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs with dense keys in (code, name) order."""
    pairs = (
        cases.where(F.col("classe_codigo").isNotNull())
        .select(F.col("classe_codigo").cast("bigint").alias("classe_codigo"), "classe_nome")
        .distinct()
    )
    keyed = dense_keys(pairs, ["classe_codigo", "classe_nome"], "sk_classe", "int")
    return keyed.select("sk_classe", "classe_codigo", "classe_nome")


def court_caseload(cases: DataFrame) -> DataFrame:
    """Cases per exact (court code, spelling, tribunal, municipality)."""
    return cases.groupBy(
        "orgao_julgador_codigo",
        "orgao_julgador_nome",
        F.col("tribunal_origem").alias("tribunal_sigla"),
        "municipio_ibge_codigo",
    ).agg(F.count(F.lit(1)).alias("qtd_processos"))


def specialised_flag(name, model: CaseModel = DEFAULT):
    """True when the lower-cased name contains a specialisation marker; NULL name gives NULL."""
    low = without_accents(F.lower(name)) if model.ignore_accents else F.lower(name)
    hit = None
    for pattern in model.specialised_patterns:
        term = low.contains(pattern)
        hit = term if hit is None else (hit | term)
    return F.when(name.isNotNull(), hit)


def spelling_counts(cases: DataFrame) -> DataFrame:
    """Cases per (court code, tribunal, exact non-NULL spelling)."""
    return (
        cases.where(F.col("orgao_julgador_codigo").isNotNull() & F.col("orgao_julgador_nome").isNotNull())
        .groupBy("orgao_julgador_codigo", "tribunal_origem", "orgao_julgador_nome")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def canonical_courts(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """One row per (court code, tribunal): commonest spelling by cases (ties to
    the smallest text), smallest municipality, spelling count and flag.

    Two aggregation levels, both combined map-side, so a busy court costs one
    partial row per partition.
    """
    named = cases.where(F.col("orgao_julgador_codigo").isNotNull())
    per_spelling = named.groupBy("orgao_julgador_codigo", "tribunal_origem", "orgao_julgador_nome").agg(
        F.count(F.lit(1)).alias("n"), F.min("municipio_ibge_codigo").alias("municipio")
    )
    rank = F.struct((-F.col("n")).alias("neg_n"), F.col("orgao_julgador_nome").alias("nome"))
    per_court = per_spelling.groupBy("orgao_julgador_codigo", "tribunal_origem").agg(
        F.min(F.when(F.col("orgao_julgador_nome").isNotNull(), rank)).alias("best"),
        F.min("municipio").alias("municipio_ibge_codigo"),
        F.count("orgao_julgador_nome").cast("int").alias("qtd_variantes_nome"),
    )
    name = F.col("best.nome")
    return per_court.select(
        F.col("orgao_julgador_codigo").cast("bigint").alias("orgao_julgador_codigo"),
        name.alias("orgao_julgador_nome"),
        F.col("tribunal_origem").alias("tribunal_sigla"),
        "municipio_ibge_codigo",
        "qtd_variantes_nome",
        specialised_flag(name, model).alias("eh_especializada"),
    )


def court_dimension(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    keyed = dense_keys(canonical_courts(cases, model), ["orgao_julgador_codigo", "tribunal_sigla"], "sk_orgao_julgador", "int")
    return keyed.select(
        "sk_orgao_julgador",
        "orgao_julgador_codigo",
        "orgao_julgador_nome",
        "tribunal_sigla",
        "municipio_ibge_codigo",
        "qtd_variantes_nome",
        "eh_especializada",
    )


def case_dimension(
    cases: DataFrame, classes: DataFrame, courts: DataFrame, model: CaseModel = DEFAULT
) -> DataFrame:
    """Cases with dense keys and resolved class, court and filing-day keys.

    Misses leave a key NULL and never drop a case. The class and court
    dimensions hold one row per distinct class spelling and per court, so the
    joins stay small next to the case table; adaptive execution broadcasts
    them when their measured size allows.
    """
    lowest_class = classes.groupBy("classe_codigo").agg(F.min("sk_classe").alias("sk_classe"))
    court_keys = courts.select(
        F.col("orgao_julgador_codigo").alias("_court"), F.col("tribunal_sigla").alias("_trib"), "sk_orgao_julgador"
    )
    base = cases.select(
        "numero_processo",
        F.col("tribunal_origem").alias("tribunal_sigla"),
        "grau_jurisdicao",
        F.col("classe_codigo").cast("bigint").alias("classe_codigo"),
        "classe_nome",
        "data_ajuizamento",
        "regime_legal",
        "escopo_lei_atual",
        F.col("orgao_julgador_codigo").cast("bigint").alias("_court_code"),
    )
    joined = base.join(lowest_class, "classe_codigo", "left").join(
        court_keys,
        (F.col("_court_code") == F.col("_court")) & (F.col("tribunal_sigla") == F.col("_trib")),
        "left",
    )
    keyed = dense_keys(joined, ["numero_processo"], "sk_processo", "bigint")
    return keyed.select(
        "sk_processo",
        "numero_processo",
        "tribunal_sigla",
        "grau_jurisdicao",
        "classe_codigo",
        "classe_nome",
        "data_ajuizamento",
        "regime_legal",
        "escopo_lei_atual",
        "sk_classe",
        "sk_orgao_julgador",
        calendar_key(F.col("data_ajuizamento"), model).alias("sk_tempo_ajuizamento"),
    )


def subject_bridge(cases: DataFrame) -> DataFrame:
    """Distinct case-subject pairs; a subjectless case gives one NULL row."""
    return cases.select("numero_processo", F.explode_outer("assuntos").alias("a")).select(
        "numero_processo",
        F.col("a.codigo").alias("assunto_codigo"),
        F.col("a.nome").alias("assunto_nome"),
    ).distinct()


def subject_catalog(cases: DataFrame) -> DataFrame:
    """Distinct cases per (subject code, name); subjectless cases form a NULL group."""
    return subject_bridge(cases).groupBy("assunto_codigo", "assunto_nome").agg(
        F.count(F.lit(1)).alias("qtd_processos")
    )


def case_profile(cases: DataFrame) -> DataFrame:
    return cases.select("numero_processo", "tribunal_origem", "grau_jurisdicao", "sistema_processual", "formato_processo")


def collection_scope(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Cases filed on or after the floor date with an insolvency subject."""
    subjects = F.array(*[F.lit(s) for s in model.collection_subjects])
    in_scope = (F.col("data_ajuizamento") >= F.lit(model.collection_since)) & F.exists(
        "assuntos", lambda a: F.array_contains(subjects, a["codigo"])
    )
    return cases.where(F.coalesce(in_scope, F.lit(False))).select(
        "numero_processo", "data_ajuizamento", "classe_codigo", "tribunal_origem"
    )
