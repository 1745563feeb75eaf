"""Operational and analytical reports beyond the core questions.

Each report is a DataFrame over the layers (cases, events, milestones,
lifecycle, mart). They aggregate before they join, and none pairs up rows
inside a group: co-occurrence is built from per-case arrays, recapture
differences from multiset counts, and order statistics from running sums over
sorted distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.keys import link_origin, link_root
from casetrail.functions.stats import count_where, median1, only_when, share
from casetrail.operators import dimensions as dims
from casetrail.operators import silver
from casetrail.plans.questions import GRANT_DAYS, TOTAL_DAYS, cohort, n_rows, regime_label


def _keys(df: DataFrame) -> DataFrame:
    n = F.col("numero_processo")
    return df.withColumn("raiz", link_root(n)).withColumn("origem", link_origin(n))


def _insolvency(mart: DataFrame, model: CaseModel) -> DataFrame:
    return mart.where(F.col("classe_codigo").isin(*model.insolvency_classes))


def _with_tribunal(mart: DataFrame, cases: DataFrame) -> DataFrame:
    return mart.join(cases.select("numero_processo", F.col("tribunal_origem").alias("tribunal_sigla")), "numero_processo", "left")


def filing_trend_monthly(mart: DataFrame, calendar: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Filings per month and class, with later grants and decrees.

    The calendar has one row per day between two fixed dates, so its size is
    bounded by construction and it is broadcast.
    """
    days = F.broadcast(calendar.select(F.col("data").alias("data_ajuizamento"), "ano_mes"))
    joined = _insolvency(mart, model).join(days, "data_ajuizamento")
    return (
        joined.groupBy("ano_mes", "classe_codigo")
        .agg(
            n_rows().alias("filed"),
            count_where(F.col("data_processamento_efetivo").isNotNull()).alias("granted"),
            count_where(F.col("data_decretao_falencia").isNotNull()).alias("decreed"),
        )
        .orderBy("ano_mes", "classe_codigo")
    )


def grant_source_breakdown(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Which rule dated the grant, with counts, negatives and timing per source."""
    granted = cohort(mart, model).where(F.col("fonte_deferimento").isNotNull())
    per_source = granted.groupBy("fonte_deferimento").agg(
        n_rows().alias("n"),
        count_where(F.col(GRANT_DAYS) < 0).alias("negatives"),
        median1(GRANT_DAYS).alias("median_days"),
        F.round(F.expr(f"percentile_disc(0.9) WITHIN GROUP (ORDER BY {GRANT_DAYS})").cast("double"), 1).alias("p90_days"),
    )
    total = granted.agg(n_rows().alias("_all"))
    return (
        per_source.crossJoin(total)
        .select("fonte_deferimento", "n", "negatives", "median_days", "p90_days", share(F.col("n"), F.col("_all")).alias("pct_of_granted"))
        .orderBy(F.desc("n"), "fonte_deferimento")
    )


def milestone_order_anomalies(fact: DataFrame) -> DataFrame:
    """Cases whose lifecycle dates are out of legal order, one row per case with any flag."""
    f = F.col("data_inicio_processo")
    grant = F.col("data_deferimento_rj")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    flagged = fact.select(
        "numero_processo",
        "classe_codigo",
        flag(grant < f).alias("grant_before_filing"),
        flag(F.col("data_decretacao_falencia") < grant).alias("decree_before_grant"),
        flag(F.col("data_homologacao_prj") < grant).alias("confirmation_before_grant"),
        flag(F.col("data_primeira_tutela") < f).alias("relief_before_filing"),
        flag(F.col("evento_fim") < f).alias("end_before_filing"),
    )
    return flagged.where(
        F.col("grant_before_filing")
        | F.col("decree_before_grant")
        | F.col("confirmation_before_grant")
        | F.col("relief_before_filing")
        | F.col("end_before_filing")
    )


def event_code_profile(events: DataFrame) -> DataFrame:
    """Per event code: occurrences, cases, dated share, name variants and date range."""
    coded = events.where(F.col("movimento_codigo").isNotNull())
    agg = coded.groupBy("movimento_codigo").agg(
        F.sum("qtd_ocorrencias").cast("bigint").alias("occurrences"),
        F.count_distinct("numero_processo").cast("bigint").alias("cases"),
        F.sum(F.when(F.col("precisao_suficiente"), F.col("qtd_ocorrencias")).otherwise(0)).alias("_dated"),
        F.count_distinct("movimento_nome").cast("bigint").alias("n_names"),
        F.min("data_movimento").alias("first_date"),
        F.max("data_movimento").alias("last_date"),
    )
    return agg.select(
        "movimento_codigo",
        "occurrences",
        "cases",
        share(F.col("_dated"), F.col("occurrences")).alias("pct_dated"),
        "n_names",
        "first_date",
        "last_date",
    ).orderBy(F.desc("occurrences"), "movimento_codigo")


def event_code_labels(events: DataFrame, codes: tuple[int, ...] = DEFAULT.label_codes) -> DataFrame:
    """Distinct names seen for each listed code, or a not-found marker."""
    spark = events.sparkSession
    wanted = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes)], "movimento_codigo int, _pos int")
    names = (
        events.where(F.col("movimento_codigo").isin(*codes) & F.col("movimento_nome").isNotNull())
        .select("movimento_codigo", "movimento_nome")
        .distinct()
        .groupBy("movimento_codigo")
        .agg(F.sort_array(F.collect_list("movimento_nome")).alias("_names"))
    )
    joined = wanted.join(names, "movimento_codigo", "left")
    marker = F.concat(F.lit("(não encontrado: código "), F.col("movimento_codigo").cast("string"), F.lit(")"))
    return joined.select(
        "movimento_codigo",
        F.when(F.size("_names") > 0, F.array_join("_names", ", ")).otherwise(marker).alias("labels"),
        F.coalesce(F.size("_names"), F.lit(0)).cast("bigint").alias("n_names"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


EVENT_TRIPLE = "array<struct<codigo:string,nome:string,dataHora:string>>"
CAPTURE_FIELDS = "struct<classe:struct<codigo:int>,orgaoJulgador:struct<codigo:int>>"


def recapture_changes(bronze: DataFrame) -> DataFrame:
    """What changed between each case's winning capture and the one before it.

    Identical copies collapse into one row with a count first; the winner is a
    max aggregate and the runner-up a second max over what remains, so no
    window ever holds all captures of one case.
    """
    valid = silver.capture_keys(bronze).where(F.col("numero_processo").isNotNull())
    order = F.struct("ingestion_timestamp", "doc_id", "raw_payload")
    copies = valid.groupBy("numero_processo", "ingestion_timestamp", "doc_id", "raw_payload").agg(n_rows().alias("copies"))
    top = copies.groupBy("numero_processo").agg(
        F.max(F.struct(order.alias("o"), F.col("copies"))).alias("top"),
        F.sum("copies").alias("captures"),
    ).where(F.col("captures") >= 2)
    rest = copies.join(top.select("numero_processo", F.col("top.o").alias("_top_o")), "numero_processo").where(
        F.struct("ingestion_timestamp", "doc_id", "raw_payload") < F.col("_top_o")
    )
    runner = rest.groupBy("numero_processo").agg(F.max(order).alias("_second"))
    pair = top.join(runner, "numero_processo", "left").select(
        "numero_processo",
        F.col("top.o").alias("latest"),
        F.when(F.col("top.copies") >= 2, F.col("top.o")).otherwise(F.col("_second")).alias("previous"),
    )

    def events_of(side: str, tag: str) -> DataFrame:
        ev = F.from_json(F.col(f"{side}.raw_payload"), f"struct<movimentos:{EVENT_TRIPLE}>")
        return pair.select("numero_processo", F.explode(ev["movimentos"]).alias("e")).select(
            "numero_processo",
            F.col("e.codigo").alias("c"),
            F.col("e.nome").alias("n"),
            F.col("e.dataHora").alias("d"),
            F.lit(tag).alias("side"),
        )

    diffs = (
        events_of("latest", "L")
        .unionByName(events_of("previous", "P"))
        .groupBy("numero_processo", "c", "n", "d")
        .agg(F.count_if(F.col("side") == "L").alias("l"), F.count_if(F.col("side") == "P").alias("p"))
        .groupBy("numero_processo")
        .agg(
            F.sum(F.greatest(F.col("l") - F.col("p"), F.lit(0))).cast("bigint").alias("events_added"),
            F.sum(F.greatest(F.col("p") - F.col("l"), F.lit(0))).cast("bigint").alias("events_removed"),
        )
    )
    lat = F.from_json(F.col("latest.raw_payload"), CAPTURE_FIELDS)
    prev = F.from_json(F.col("previous.raw_payload"), CAPTURE_FIELDS)
    flags = pair.select(
        "numero_processo",
        (F.col("latest.ingestion_timestamp") == F.col("previous.ingestion_timestamp")).alias("same_load"),
        (~lat["classe"]["codigo"].eqNullSafe(prev["classe"]["codigo"])).alias("class_changed"),
        (~lat["orgaoJulgador"]["codigo"].eqNullSafe(prev["orgaoJulgador"]["codigo"])).alias("court_changed"),
        (F.col("latest.raw_payload") == F.col("previous.raw_payload")).alias("identical"),
    )
    return flags.join(diffs, "numero_processo", "left").select(
        "numero_processo",
        F.coalesce("events_added", F.lit(0)).cast("bigint").alias("events_added"),
        F.coalesce("events_removed", F.lit(0)).cast("bigint").alias("events_removed"),
        "same_load",
        "class_changed",
        "court_changed",
        "identical",
    )


def case_timeline(milestone_rows: DataFrame) -> DataFrame:
    """Each case's distinct (date, category) milestones as one sorted array."""
    points = milestone_rows.select(
        "numero_processo", F.struct("data_movimento", "categoria_evento").alias("p")
    ).distinct()
    grouped = points.groupBy("numero_processo").agg(F.sort_array(F.collect_list("p")).alias("timeline"))
    return grouped.select(
        "numero_processo",
        "timeline",
        F.size("timeline").cast("int").alias("n_milestones"),
        F.element_at("timeline", 1)["data_movimento"].alias("first_date"),
        F.element_at("timeline", -1)["data_movimento"].alias("last_date"),
    )


def subject_cooccurrence(bridge: DataFrame) -> DataFrame:
    """Cases per pair of distinct subject codes found together in a case.

    Each case's distinct codes become one sorted array and its pairs are
    generated inside that row; pair counts are then combined map-side.
    """
    per_case = (
        bridge.where(F.col("assunto_codigo").isNotNull())
        .groupBy("numero_processo")
        .agg(F.array_sort(F.collect_set("assunto_codigo")).alias("codes"))
        .where(F.size("codes") >= 2)
    )
    pairs = per_case.select(
        F.explode(
            F.flatten(
                F.transform(
                    "codes",
                    lambda a, i: F.transform(
                        F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))
                    ),
                )
            )
        ).alias("pair")
    )
    return (
        pairs.groupBy(F.col("pair.code_a").alias("code_a"), F.col("pair.code_b").alias("code_b"))
        .agg(n_rows().alias("cases"))
        .orderBy(F.desc("cases"), "code_a", "code_b")
    )


def court_name_variants(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Every spelling of each court with its case count and whether it is the canonical one."""
    spellings = dims.spelling_counts(cases)
    canon = dims.canonical_courts(cases, model).select(
        F.col("orgao_julgador_codigo").alias("_code"), F.col("tribunal_sigla").alias("_trib"), F.col("orgao_julgador_nome").alias("_canon")
    )
    joined = spellings.join(
        canon,
        (F.col("orgao_julgador_codigo").cast("bigint") == F.col("_code")) & (F.col("tribunal_origem") == F.col("_trib")),
        "left",
    )
    return joined.select(
        "orgao_julgador_codigo",
        F.col("tribunal_origem").alias("tribunal_sigla"),
        "orgao_julgador_nome",
        F.col("cases").cast("bigint").alias("cases"),
        F.coalesce(F.col("orgao_julgador_nome") == F.col("_canon"), F.lit(False)).alias("is_canonical"),
    )


def regime_comparison(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Cases, endings, decrees and median total duration per insolvency class and governing law."""
    return (
        _insolvency(mart, model)
        .withColumn("regime", regime_label(model))
        .groupBy("classe_codigo", "regime")
        .agg(
            n_rows().alias("cases"),
            F.count(TOTAL_DAYS).cast("bigint").alias("ended"),
            count_where(F.col("data_decretao_falencia").isNotNull()).alias("decreed"),
            median1(TOTAL_DAYS).alias("median_total"),
        )
        .orderBy("classe_codigo", "regime")
    )


def grant_survival_curve(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Product-limit (Kaplan-Meier) curve of days to grant.

    Ungranted cases are censored at the as-of date. Works on one row per
    distinct day: at-risk counts are suffix sums and the survival a running
    product, both windows over distinct days only.
    """
    d = F.col(GRANT_DAYS)
    subjects = cohort(mart, model).where(F.col("data_ajuizamento").isNotNull() & ~F.coalesce(d < 0, F.lit(False)))
    timed = subjects.select(
        F.when(d.isNotNull(), d).otherwise(F.datediff(F.lit(model.as_of), F.col("data_ajuizamento"))).alias("t"),
        d.isNotNull().alias("event"),
    ).where(F.col("t") >= 0)
    per_day = timed.groupBy("t").agg(count_where(F.col("event")).alias("events"), n_rows().alias("_n"))
    suffix = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    risk = per_day.withColumn("at_risk", F.sum("_n").over(suffix).cast("bigint")).where(F.col("events") > 0)
    running = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return risk.select(
        F.col("t").cast("int").alias("day"),
        "at_risk",
        "events",
        F.product(1.0 - F.col("events") / F.col("at_risk")).over(running).alias("survival"),
    ).orderBy("day")


def case_family_rollup(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Linked child cases of every reorganisation, bankruptcy and out-of-court case, by kind."""
    cls = F.col("classe_codigo")
    children = (
        _keys(mart.where(cls.isin(*model.child_classes)))
        .groupBy("raiz", "origem")
        .agg(
            count_where(cls == model.claim_class).alias("claims"),
            count_where(cls == model.objection_class).alias("objections"),
            count_where(cls == model.legacy_claim_class).alias("legacy_claims"),
            count_where(cls.isin(*model.relief_classes)).alias("relief"),
            count_where(cls == model.appeal_class).alias("appeals"),
        )
    )
    parents = _keys(_insolvency(mart, model)).select("numero_processo", "classe_codigo", "raiz", "origem")
    joined = parents.join(children, ["raiz", "origem"], "left")
    counts = ["claims", "objections", "legacy_claims", "relief", "appeals"]
    return joined.select(
        "numero_processo", "classe_codigo", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def appeal_rate_by_tribunal(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per tribunal, current-law reorganisations drawing interlocutory appeals."""
    appeals = _keys(mart.where(F.col("classe_codigo") == model.appeal_class)).groupBy("raiz", "origem").agg(
        n_rows().alias("_appeals")
    )
    rj = _keys(_with_tribunal(cohort(mart, model), cases)).join(appeals, ["raiz", "origem"], "left")
    agg = rj.groupBy("tribunal_sigla").agg(
        n_rows().alias("cases"),
        count_where(F.col("_appeals") > 0).alias("with_appeal"),
        F.coalesce(F.sum("_appeals"), F.lit(0)).cast("bigint").alias("appeal_pairs"),
    )
    return agg.select(
        "tribunal_sigla", "cases", "with_appeal", share(F.col("with_appeal"), F.col("cases")).alias("pct_with_appeal"), "appeal_pairs"
    ).orderBy("tribunal_sigla")


def open_case_aging(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Age buckets of open insolvency cases at the as-of date, per class."""
    age = F.datediff(F.lit(model.as_of), F.col("data_ajuizamento"))
    bucket = F.when(age < 365, "<1y").when(age <= 729, "1-2y").when(age <= 1825, "2-5y").otherwise("5y+")
    open_cases = _insolvency(mart, model).where(
        (F.col("cenario_desfecho") == model.open_outcome) & F.col("data_ajuizamento").isNotNull()
    )
    return (
        open_cases.withColumn("bucket", bucket)
        .groupBy("classe_codigo", "bucket")
        .agg(n_rows().alias("cases"), F.min("data_ajuizamento").alias("oldest_filing"))
        .orderBy("classe_codigo", "bucket")
    )


def event_gap_stats(events: DataFrame) -> DataFrame:
    """Activity span and longest silence per case over distinct dated days."""
    days = events.where(F.col("precisao_suficiente")).select("numero_processo", "data_movimento").distinct()
    w = Window.partitionBy("numero_processo").orderBy("data_movimento")
    gaps = days.withColumn("_gap", F.datediff("data_movimento", F.lag("data_movimento").over(w)))
    agg = gaps.groupBy("numero_processo").agg(
        n_rows().alias("n_dates"),
        F.min("data_movimento").alias("first_date"),
        F.max("data_movimento").alias("last_date"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return agg.select(
        "numero_processo",
        "n_dates",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
        "max_gap_days",
    )


def dormant_cases(mart: DataFrame, events: DataFrame, model: CaseModel = DEFAULT, threshold_days: int = 730) -> DataFrame:
    """Open insolvency cases without dated docket activity for longer than the threshold."""
    last = events.where(F.col("precisao_suficiente")).groupBy("numero_processo").agg(
        F.max("data_movimento").alias("last_event_date")
    )
    open_cases = _insolvency(mart, model).where(F.col("cenario_desfecho") == model.open_outcome)
    joined = open_cases.select("numero_processo", "classe_codigo").join(last, "numero_processo", "left")
    idle = F.datediff(F.lit(model.as_of), F.col("last_event_date"))
    return joined.select("numero_processo", "classe_codigo", "last_event_date", idle.alias("days_idle")).where(
        F.col("last_event_date").isNull() | (F.col("days_idle") > threshold_days)
    )


def date_precision_profile(cases_full: DataFrame) -> DataFrame:
    """Mix of event date precisions per tribunal, real events only."""
    with_events = cases_full.where(F.size("movimentos") > 0)
    events = silver.silver_events(with_events)
    per = events.groupBy("tribunal_origem", "precisao_data").agg(F.sum("qtd_ocorrencias").cast("bigint").alias("occurrences"))
    totals = per.groupBy("tribunal_origem").agg(F.sum("occurrences").alias("_all"))
    return (
        per.join(totals, "tribunal_origem")
        .select("tribunal_origem", "precisao_data", "occurrences", share(F.col("occurrences"), F.col("_all")).alias("pct"))
        .orderBy("tribunal_origem", "precisao_data")
    )


def tribunal_freshness(bronze: DataFrame, cases: DataFrame, events: DataFrame) -> DataFrame:
    """Per tribunal: cases, last load, newest filing and newest dated event."""
    loads = bronze.groupBy("tribunal_origem").agg(F.max("ingestion_timestamp").alias("last_load"))
    filings = cases.groupBy("tribunal_origem").agg(n_rows().alias("cases"), F.max("data_ajuizamento").alias("latest_filing"))
    dated = events.where(F.col("precisao_suficiente")).groupBy("tribunal_origem").agg(
        F.max("data_movimento").alias("latest_event")
    )
    return (
        filings.join(loads, "tribunal_origem", "left")
        .join(dated, "tribunal_origem", "left")
        .select("tribunal_origem", "cases", "last_load", "latest_filing", "latest_event")
        .orderBy("tribunal_origem")
    )


def stay_exceedance_by_tribunal(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per tribunal share of measurable stays above the limit."""
    stay = F.col("dias_stay_period")
    measurable = _with_tribunal(cohort(mart, model), cases).where(stay >= 0)
    agg = measurable.groupBy("tribunal_sigla").agg(
        n_rows().alias("with_stay"),
        count_where(stay > model.stay_limit_days).alias("over_180"),
        median1("dias_stay_period").alias("median_stay"),
    )
    return agg.select(
        "tribunal_sigla", "with_stay", "over_180", share(F.col("over_180"), F.col("with_stay")).alias("pct_over_180"), "median_stay"
    ).orderBy("tribunal_sigla")


def duplicate_capture_report(bronze: DataFrame) -> DataFrame:
    """Repeats, invalid documents and re-captured cases per tribunal."""
    keyed = silver.capture_keys(bronze).withColumn("_valid", silver.is_json_object(F.col("raw_payload")))
    per_row = keyed.groupBy("tribunal_origem").agg(
        n_rows().alias("rows"),
        count_where(~F.col("_valid")).alias("invalid_rows"),
        count_where(F.col("_valid") & F.col("numero_processo").isNull()).alias("null_number_rows"),
    )
    distinct_rows = bronze.distinct().groupBy("tribunal_origem").agg(n_rows().alias("_distinct"))
    valid = keyed.where(F.col("_valid") & F.col("numero_processo").isNotNull())
    per_load = valid.groupBy("tribunal_origem", "numero_processo", "ingestion_timestamp").agg(n_rows().alias("_n"))
    per_case = per_load.groupBy("tribunal_origem", "numero_processo").agg(
        F.sum("_n").alias("_rows"), F.max(F.struct("ingestion_timestamp", "_n")).alias("_last")
    )
    cases = per_case.groupBy("tribunal_origem").agg(
        n_rows().alias("distinct_cases"),
        count_where(F.col("_rows") >= 2).alias("recaptured_cases"),
        count_where(F.col("_last._n") >= 2).alias("tied_cases"),
    )
    joined = per_row.join(distinct_rows, "tribunal_origem", "left").join(cases, "tribunal_origem", "left")
    return joined.select(
        "tribunal_origem",
        "rows",
        (F.col("rows") - F.coalesce("_distinct", F.lit(0))).cast("bigint").alias("repeated_rows"),
        "invalid_rows",
        "null_number_rows",
        F.coalesce("distinct_cases", F.lit(0)).cast("bigint").alias("distinct_cases"),
        F.coalesce("recaptured_cases", F.lit(0)).cast("bigint").alias("recaptured_cases"),
        F.coalesce("tied_cases", F.lit(0)).cast("bigint").alias("tied_cases"),
    ).orderBy("tribunal_origem")


def tribunal_scorecard(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per tribunal scorecard of current-law reorganisations."""
    rj = _with_tribunal(cohort(mart, model), cases)
    agg = rj.groupBy("tribunal_sigla").agg(
        n_rows().alias("cases"),
        count_where(F.col("data_processamento_efetivo").isNotNull()).alias("with_grant"),
        median1(only_when(f"{GRANT_DAYS} >= 0", GRANT_DAYS)).alias("median_grant"),
        count_where(F.col("data_decretao_falencia").isNotNull()).alias("converted"),
        median1(TOTAL_DAYS).alias("median_total"),
    )
    return agg.select(
        "tribunal_sigla",
        "cases",
        "with_grant",
        "median_grant",
        "converted",
        share(F.col("converted"), F.col("cases")).alias("pct_converted"),
        "median_total",
    ).orderBy(F.desc("cases"), "tribunal_sigla")


def court_scorecard(mart: DataFrame, cases: DataFrame, courts: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per canonical court: reorganisations, bankruptcies, grants, decrees, claims."""
    court_of = cases.select(
        "numero_processo",
        F.col("orgao_julgador_codigo").cast("bigint").alias("orgao_julgador_codigo"),
        F.col("tribunal_origem").alias("tribunal_sigla"),
    )
    cls = F.col("classe_codigo")
    court_cols = courts.select(
        "sk_orgao_julgador", "orgao_julgador_codigo", "orgao_julgador_nome", "tribunal_sigla", "eh_especializada"
    )
    rows = (
        mart.where(cls.isin(model.reorganisation_class, model.bankruptcy_class))
        .drop("eh_especializada")
        .join(court_of, "numero_processo")
        .join(court_cols, ["orgao_julgador_codigo", "tribunal_sigla"])
    )
    in_cohort = (cls == model.reorganisation_class) & F.coalesce(F.col("escopo_lei_atual"), F.lit(False))
    agg = rows.groupBy("sk_orgao_julgador", "orgao_julgador_nome", "tribunal_sigla", "eh_especializada").agg(
        count_where(in_cohort).alias("rj_cases"),
        count_where(cls == model.bankruptcy_class).alias("bankruptcy_cases"),
        count_where(in_cohort & F.col("data_processamento_efetivo").isNotNull()).alias("rj_granted"),
        median1(
            only_when(
                f"classe_codigo = {model.reorganisation_class} AND escopo_lei_atual AND {GRANT_DAYS} >= 0", GRANT_DAYS
            )
        ).alias("median_grant"),
        count_where(F.col("data_decretao_falencia").isNotNull()).alias("decrees"),
        F.coalesce(F.sum("qtd_habilitacoes"), F.lit(0)).cast("bigint").alias("claims"),
    )
    return agg.orderBy("sk_orgao_julgador")


def tribunal_coverage(bronze: DataFrame, cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collection coverage per tribunal: every catalog tribunal and every
    tribunal seen in bronze, with rows, cases and load span. A tribunal that
    should be collected but has no rows shows up with zero counts."""
    loads = bronze.groupBy("tribunal_origem").agg(
        n_rows().alias("bronze_rows"),
        F.min("ingestion_timestamp").alias("first_load"),
        F.max("ingestion_timestamp").alias("last_load"),
    )
    per_case = cases.groupBy("tribunal_origem").agg(n_rows().alias("cases"))
    seen = loads.join(per_case, "tribunal_origem", "left")
    cat = catalog.select(F.col("sigla").alias("tribunal_origem"), "nome", "regiao", "ativo_na_coleta", F.lit(True).alias("_cat"))
    joined = cat.join(seen, "tribunal_origem", "full")
    return joined.select(
        "tribunal_origem",
        "nome",
        "regiao",
        "ativo_na_coleta",
        F.coalesce("_cat", F.lit(False)).alias("in_catalog"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        "first_load",
        "last_load",
        (F.coalesce(F.col("ativo_na_coleta"), F.lit(False)) & F.col("bronze_rows").isNull()).alias("missing_collection"),
    ).orderBy("tribunal_origem")


def case_number_tribunal_check(cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cases whose number's tribunal digits (15-16) disagree with the catalog
    code of the tribunal that served them, or name no catalog tribunal."""
    codes = catalog.select(F.col("sigla").alias("tribunal_origem"), F.col("codigo_tr").alias("expected_code"))
    digits = F.substring("numero_processo", 15, 2)
    checked = cases.select("numero_processo", "tribunal_origem", "classe_codigo", digits.alias("number_code")).join(
        codes, "tribunal_origem", "left"
    )
    return checked.where(
        F.col("expected_code").isNull()
        | F.coalesce(F.col("number_code").try_cast("int") != F.col("expected_code"), F.lit(True))
    ).select("numero_processo", "tribunal_origem", "classe_codigo", "number_code", F.col("expected_code").cast("int").alias("expected_code"))


def plan_confirmation_time(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Days from the grant to plan confirmation of current-law judicial
    reorganisations, per tribunal: confirmed cases, confirmations dated
    before the grant, and mean, median and p90 of the non-negative lags."""
    lag = F.datediff("data_homologacao_plano", "data_processamento_efetivo")
    confirmed = _with_tribunal(cohort(mart, model), cases).where(
        F.col("data_homologacao_plano").isNotNull() & F.col("data_processamento_efetivo").isNotNull()
    ).withColumn("lag", lag)
    return (
        confirmed.groupBy("tribunal_sigla")
        .agg(
            n_rows().alias("confirmed"),
            count_where(F.col("lag") < 0).alias("negatives"),
            median1(only_when("lag >= 0", "lag")).alias("median_days"),
            F.round(F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY CASE WHEN lag >= 0 THEN lag END)").cast("double"), 1).alias(
                "p90_days"
            ),
            F.round(F.avg(F.when(F.col("lag") >= 0, F.col("lag"))), 1).alias("mean_days"),
        )
        .orderBy("tribunal_sigla")
    )


def court_monthly_workload(mart: DataFrame, cases: DataFrame, courts: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per canonical court and month, insolvency cases filed, granted,
    decreed and closed in that month. Each case contributes one dated row
    per milestone, so the counts come from one grouped aggregate."""
    court_of = cases.select(
        "numero_processo",
        F.col("orgao_julgador_codigo").cast("bigint").alias("orgao_julgador_codigo"),
        F.col("tribunal_origem").alias("tribunal_sigla"),
    )
    keyed = (
        _insolvency(mart, model)
        .join(court_of, "numero_processo")
        .join(courts.select("sk_orgao_julgador", "orgao_julgador_codigo", "tribunal_sigla"), ["orgao_julgador_codigo", "tribunal_sigla"])
    )
    dated = keyed.select(
        "sk_orgao_julgador",
        F.explode(
            F.array(
                F.struct(F.lit("filed").alias("kind"), F.col("data_ajuizamento").alias("d")),
                F.struct(F.lit("granted").alias("kind"), F.col("data_processamento_efetivo").alias("d")),
                F.struct(F.lit("decreed").alias("kind"), F.col("data_decretao_falencia").alias("d")),
                F.struct(F.lit("closed").alias("kind"), F.col("data_encerramento").alias("d")),
            )
        ).alias("m"),
    ).where(F.col("m.d").isNotNull())
    kinds = ["filed", "granted", "decreed", "closed"]
    return (
        dated.groupBy("sk_orgao_julgador", F.date_format("m.d", "yyyy-MM").alias("ano_mes"))
        .agg(*[count_where(F.col("m.kind") == k).alias(k) for k in kinds])
        .orderBy("sk_orgao_julgador", "ano_mes")
    )
