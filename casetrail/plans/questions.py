"""The analytical questions, each a DataFrame over the analytic mart.

Unless stated otherwise the cohort is current-law judicial reorganisations.
Means and percentiles round half away from zero to one decimal, percentiles are
exact and discrete (see ``casetrail.functions.stats``), shares are
100 x part / whole and NULL on an empty whole. Every question is a global or
grouped aggregate: partial aggregates are built per partition and merged in
one small exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.keys import link_origin, link_root
from casetrail.functions.pairs import pairs_in_windows, pairs_on_key, rank_probability
from casetrail.functions.stats import count_where, mean1, median1, only_when, pct1, ratio, share

GRANT_DAYS = "dias_distribuicao_processamento"
TOTAL_DAYS = "dias_duracao_processo_total"


def cohort(mart: DataFrame, model: CaseModel = DEFAULT, cls: int | None = None) -> DataFrame:
    """Mart rows of one class (judicial reorganisation by default) under the current law."""
    cls = model.reorganisation_class if cls is None else cls
    return mart.where((F.col("classe_codigo") == cls) & F.col("escopo_lei_atual"))


def regime_label(model: CaseModel = DEFAULT) -> Column:
    """Governing-law label of a mart row: current law when in scope, legacy otherwise (NULL scope included)."""
    return F.when(F.col("escopo_lei_atual"), F.lit(model.current_law_label)).otherwise(F.lit(model.legacy_law_label))


def n_rows() -> Column:
    """Row count as a bigint."""
    return F.count(F.lit(1)).cast("bigint")


def _with_keys(df: DataFrame) -> DataFrame:
    n = F.col("numero_processo")
    return df.withColumn("raiz", link_root(n)).withColumn("origem", link_origin(n))


# Time to grant ------------------------------------------------------------
def time_to_grant(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Days from filing to the reorganisation grant: coverage, negatives excluded, and summary statistics."""
    d = F.col(GRANT_DAYS)
    ok = f"{GRANT_DAYS} >= 0"
    return cohort(mart, model).agg(
        n_rows().alias("cohort_cases"),
        F.count(d).cast("bigint").alias("with_grant"),
        count_where(d < 0).alias("negative_excluded"),
        count_where(d >= 0).alias("n"),
        F.min(F.when(d >= 0, d)).cast("double").alias("min_days"),
        mean1(F.when(d >= 0, d)).alias("mean_days"),
        median1(only_when(ok, GRANT_DAYS)).alias("median_days"),
        pct1(only_when(ok, GRANT_DAYS), 0.9).alias("p90_days"),
    )


def grant_window_sensitivity(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Weight of the proxy window's edge days in time to grant, and the statistics without them."""
    lo, hi = model.proxy_window_days
    d = F.col(GRANT_DAYS)
    inner = f"{GRANT_DAYS} NOT IN ({lo}, {hi})"
    agg = cohort(mart, model).where(d.isNotNull()).agg(
        n_rows().alias("total_with_grant"),
        count_where(d == lo).alias("at_15"),
        count_where(d == hi).alias("at_180"),
        mean1(F.when(~d.isin(lo, hi), d)).alias("mean_without_edges"),
        median1(only_when(inner, GRANT_DAYS)).alias("median_without_edges"),
    )
    return agg.select(
        "total_with_grant",
        "at_15",
        "at_180",
        share(F.col("at_15"), F.col("total_with_grant")).alias("pct_at_15"),
        share(F.col("at_180"), F.col("total_with_grant")).alias("pct_at_180"),
        "mean_without_edges",
        "median_without_edges",
    )


# Stay period --------------------------------------------------------------
def stay_duration(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Stay length from grant to the earlier of confirmation and bankruptcy, and the share over the limit."""
    stay = F.col("dias_stay_period")
    granted = cohort(mart, model).where(F.col("data_processamento_efetivo").isNotNull())
    measurable = "dias_stay_period >= 0"
    agg = granted.agg(
        n_rows().alias("with_grant"),
        count_where(stay >= 0).alias("with_stay_end"),
        count_where((stay >= 0) & (F.col("ind_stay_period_excedido_180d") == 1)).alias("_over"),
        mean1(F.when(stay >= 0, stay)).alias("mean_days"),
        median1(only_when(measurable, "dias_stay_period")).alias("median_days"),
        pct1(only_when(measurable, "dias_stay_period"), 0.9).alias("p90_days"),
    )
    return agg.select(
        "with_grant",
        "with_stay_end",
        share(F.col("_over"), F.col("with_stay_end")).alias("pct_over_180"),
        "mean_days",
        "median_days",
        "p90_days",
    )


def stay_upper_bound(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Upper bound of the stay, from grant to case end."""
    b = F.col("dias_stay_limite_superior")
    base = cohort(mart, model).where(b.isNotNull())
    agg = base.agg(
        n_rows().alias("n"),
        mean1(b).alias("mean_days"),
        median1("dias_stay_limite_superior").alias("median_days"),
        pct1("dias_stay_limite_superior", 0.9).alias("p90_days"),
        count_where(b > model.stay_limit_days).alias("_over"),
    )
    return agg.select("n", "mean_days", "median_days", "p90_days", share(F.col("_over"), F.col("n")).alias("pct_over_180"))


# Bankruptcy ---------------------------------------------------------------
def bankruptcy_coverage(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Bankruptcy cases of both regimes with a decree and with a measurable bankruptcy duration."""
    decree = F.col("data_decretao_falencia").isNotNull()
    dur = F.col("dias_duracao_falencia")
    return mart.where(F.col("classe_codigo") == model.bankruptcy_class).agg(
        n_rows().alias("total"),
        count_where(decree).alias("with_decree"),
        count_where(decree & (dur >= 0)).alias("measurable"),
    )


def bankruptcy_by_regime(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Bankruptcy duration from decree to closure or extinction, per governing law."""
    dur = F.col("dias_duracao_falencia")
    base = mart.where(
        (F.col("classe_codigo") == model.bankruptcy_class)
        & F.col("data_decretao_falencia").isNotNull()
        & (dur >= 0)
    ).withColumn("regime", regime_label(model))
    return (
        base.groupBy("regime")
        .agg(
            n_rows().alias("n"),
            mean1(dur).alias("mean_days"),
            median1("dias_duracao_falencia").alias("median_days"),
            pct1("dias_duracao_falencia", 0.25).alias("p25_days"),
            pct1("dias_duracao_falencia", 0.9).alias("p90_days"),
        )
        .orderBy(F.desc("n"), "regime")
    )


# Court comparison ---------------------------------------------------------
def compare_courts(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Specialised versus generic courts: grant coverage, time to grant and total duration."""
    d = F.col(GRANT_DAYS)
    t = F.col(TOTAL_DAYS)
    ok = f"{GRANT_DAYS} >= 0"
    agg = cohort(mart, model).groupBy("eh_especializada").agg(
        n_rows().alias("total"),
        F.count(d).cast("bigint").alias("with_grant"),
        pct1(only_when(ok, GRANT_DAYS), 0.25).alias("p25_grant"),
        median1(only_when(ok, GRANT_DAYS)).alias("median_grant"),
        pct1(only_when(ok, GRANT_DAYS), 0.9).alias("p90_grant"),
        mean1(F.when(d >= 0, d)).alias("mean_grant"),
        F.count(t).cast("bigint").alias("n_total"),
        median1(TOTAL_DAYS).alias("median_total"),
        pct1(TOTAL_DAYS, 0.9).alias("p90_total"),
        mean1(t).alias("mean_total"),
    )
    return agg.select(
        "eh_especializada",
        "total",
        "with_grant",
        share(F.col("with_grant"), F.col("total")).alias("pct_with_grant"),
        "p25_grant",
        "median_grant",
        "p90_grant",
        "mean_grant",
        "n_total",
        "median_total",
        "p90_total",
        "mean_total",
    ).orderBy(F.col("eh_especializada").desc_nulls_last())


def court_rank_effect(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Mann-Whitney effect of specialised versus generic courts, per metric."""
    base = cohort(mart, model).where(F.col("eh_especializada").isNotNull())
    spark = mart.sparkSession
    metrics = spark.createDataFrame([(GRANT_DAYS, 0), (TOTAL_DAYS, 1)], "metric string, _pos int")
    long = base.select(
        "eh_especializada",
        F.explode(
            F.array(
                F.struct(F.lit(GRANT_DAYS).alias("metric"), F.col(GRANT_DAYS).alias("v")),
                F.struct(F.lit(TOTAL_DAYS).alias("metric"), F.col(TOTAL_DAYS).alias("v")),
            )
        ).alias("m"),
    ).select("eh_especializada", "m.metric", "m.v").where(F.col("v") >= 0)
    stats = rank_probability(long, "eh_especializada", "v", by=["metric"])
    pairs = (F.col("n_a") * F.col("n_b")).cast("bigint")
    p = F.round(F.try_divide(F.col("wins"), pairs.cast("double")), 3)
    out = metrics.join(stats, "metric", "left").select(
        "metric",
        "_pos",
        F.coalesce(pairs, F.lit(0).cast("bigint")).alias("pairs"),
        p.alias("p_specialised_lower"),
    )
    return out.select(
        "metric",
        "pairs",
        "p_specialised_lower",
        F.round(F.abs(F.col("p_specialised_lower") - 0.5), 3).alias("effect"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def duration_by_outcome(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Total duration and stay length per outcome."""
    t = F.col(TOTAL_DAYS)
    return (
        cohort(mart, model)
        .where(t >= 0)
        .groupBy("cenario_desfecho")
        .agg(
            n_rows().alias("n"),
            median1(TOTAL_DAYS).alias("median_total"),
            median1("dias_stay_period").alias("median_stay"),
        )
        .orderBy(F.desc("n"), "cenario_desfecho")
    )


# Conversion ---------------------------------------------------------------
def conversion_rate(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Conversion of reorganisations into bankruptcy: gross and conditional rates and time to decree."""
    granted = F.col("data_processamento_efetivo").isNotNull()
    converted = F.col("data_decretao_falencia").isNotNull()
    conv_days = only_when("data_decretao_falencia IS NOT NULL", "dias_ate_convolucao")
    agg = cohort(mart, model).agg(
        n_rows().alias("total"),
        count_where(granted).alias("granted"),
        count_where(converted).alias("converted"),
        count_where(converted & granted).alias("_conv_granted"),
        count_where(converted & ~granted).alias("_conv_no_grant"),
        median1(conv_days).alias("median_days_to_decree"),
        mean1(F.when(converted, F.col("dias_ate_convolucao"))).alias("mean_days_to_decree"),
    )
    return agg.select(
        "total",
        "granted",
        "converted",
        share(F.col("converted"), F.col("total"), 2).alias("gross_rate_pct"),
        share(F.col("_conv_granted"), F.col("granted"), 2).alias("conditional_rate_pct"),
        "median_days_to_decree",
        "mean_days_to_decree",
        share(F.col("_conv_no_grant"), F.col("converted")).alias("pct_converted_without_grant"),
    )


# Out-of-court reorganisations ---------------------------------------------
def outcome_board(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Outcomes of current-law out-of-court reorganisations and the age of the open ones."""
    decree = F.col("data_decretao_falencia").isNotNull()
    closed = F.col("data_encerramento").isNotNull()
    is_open = ~decree & ~closed
    age = f"CASE WHEN data_decretao_falencia IS NULL AND data_encerramento IS NULL THEN datediff(DATE'{model.as_of.isoformat()}', data_ajuizamento) END"
    agg = cohort(mart, model, model.out_of_court_class).agg(
        n_rows().alias("total"),
        count_where(F.col("data_homologacao_plano").isNotNull()).alias("confirmed"),
        count_where(decree).alias("converted"),
        count_where(~decree & closed).alias("closed_without_decree"),
        count_where(is_open).alias("open"),
        median1(age).alias("median_open_age_days"),
    )
    total = F.col("total")
    return agg.select(
        "total",
        "confirmed",
        "converted",
        "closed_without_decree",
        "open",
        share(F.col("converted"), total).alias("pct_converted"),
        share(F.col("closed_without_decree"), total).alias("pct_closed"),
        share(F.col("open"), total).alias("pct_open"),
        "median_open_age_days",
    )


def outcome_objections(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per outcome of out-of-court reorganisations: count, median duration and claim objections."""
    return (
        cohort(mart, model, model.out_of_court_class)
        .groupBy("cenario_desfecho")
        .agg(
            n_rows().alias("n"),
            median1(TOTAL_DAYS).alias("median_total"),
            mean1(F.col("qtd_impugnacoes")).alias("mean_objections"),
            count_where(F.col("qtd_impugnacoes") > 0).alias("with_objections"),
        )
        .orderBy(F.desc("n"), "cenario_desfecho")
    )


def stay_coherence(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Out-of-court reorganisations with a stay end, which should not exist."""
    return cohort(mart, model, model.out_of_court_class).agg(
        n_rows().alias("total"),
        count_where(F.col("data_fim_stay").isNotNull()).alias("with_stay_end"),
    )


# Claims and objections ----------------------------------------------------
def _children_per_key(mart: DataFrame, classes: tuple[int, ...]) -> DataFrame:
    return (
        _with_keys(mart.where(F.col("classe_codigo").isin(*classes)))
        .groupBy("raiz", "origem")
        .agg(F.count(F.lit(1)).alias("direct"))
    )


def incident_incidence(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Claims and objections per reorganisation, through the mart counters and counted directly."""
    classes = (model.claim_class, model.objection_class, model.legacy_claim_class)
    direct = _children_per_key(mart, classes)
    rj = _with_keys(cohort(mart, model)).join(direct, ["raiz", "origem"], "left").withColumn(
        "direct", F.coalesce(F.col("direct"), F.lit(0)).cast("bigint")
    )
    agg = rj.agg(
        n_rows().alias("total"),
        F.sum("qtd_habilitacoes").cast("bigint").alias("claims_by_counter"),
        F.sum("qtd_impugnacoes").cast("bigint").alias("objections_by_counter"),
        F.sum("direct").cast("bigint").alias("incidents_direct"),
        median1("direct").alias("median_direct"),
        pct1("direct", 0.9).alias("p90_direct"),
        count_where(F.col("direct") > 0).alias("_with"),
        F.max("direct").cast("bigint").alias("max_direct"),
    )
    return agg.select(
        "total",
        "claims_by_counter",
        "objections_by_counter",
        "incidents_direct",
        ratio(F.col("incidents_direct"), F.col("total"), 2).alias("mean_direct"),
        "median_direct",
        "p90_direct",
        share(F.col("_with"), F.col("total")).alias("pct_with_incident"),
        "max_direct",
    )


def incident_contrast(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Time to grant and total duration of reorganisations with versus without linked claims."""
    classes = (model.claim_class, model.objection_class, model.legacy_claim_class)
    keys = _children_per_key(mart, classes).select("raiz", "origem", F.lit(True).alias("_has"))
    rj = _with_keys(cohort(mart, model)).join(keys, ["raiz", "origem"], "left")
    grupo = F.when(F.col("_has"), F.lit("com incidente")).otherwise(F.lit("sem incidente"))
    return (
        rj.withColumn("grupo", grupo)
        .groupBy("grupo")
        .agg(
            n_rows().alias("cases"),
            F.count(GRANT_DAYS).cast("bigint").alias("with_grant"),
            median1(GRANT_DAYS).alias("median_grant"),
            F.count(TOTAL_DAYS).cast("bigint").alias("with_end"),
            median1(TOTAL_DAYS).alias("median_total"),
        )
        .orderBy("grupo")
    )


# Urgent relief ------------------------------------------------------------
def relief_in_case(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Urgent relief inside reorganisation cases: incidence, timing and relief without a dated grant."""
    relief = F.col("data_primeira_tutela")
    lag = "datediff(data_primeira_tutela, data_ajuizamento)"
    agg = cohort(mart, model).agg(
        n_rows().alias("total"),
        count_where(relief.isNotNull()).alias("with_relief"),
        count_where(relief == F.col("data_ajuizamento")).alias("relief_on_filing_day"),
        median1(lag).alias("median_lag_days"),
        count_where(relief.isNotNull() & F.col("data_processamento_efetivo").isNull()).alias("relief_without_grant"),
    )
    return agg.select(
        "total",
        "with_relief",
        share(F.col("with_relief"), F.col("total")).alias("pct_with_relief"),
        "relief_on_filing_day",
        "median_lag_days",
        "relief_without_grant",
    )


def relief_standalone(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Stand-alone relief cases linked to reorganisations, and how many were filed first."""
    keys = ["raiz", "origem"]
    relief = _with_keys(mart.where(F.col("classe_codigo").isin(*model.relief_classes))).select(
        *keys, F.col("data_ajuizamento").alias("relief_date")
    )
    parents = _with_keys(cohort(mart, model)).select(*keys, F.col("data_ajuizamento").alias("parent_date"))
    total = relief.agg(n_rows().alias("total_relief"))
    linked = pairs_on_key(relief, parents, keys).withColumnRenamed("pairs", "linked_pairs")
    first = pairs_in_windows(relief, "relief_date", parents, keys, lo=None, hi="parent_date").withColumnRenamed(
        "pairs", "filed_first"
    )
    return total.crossJoin(linked).crossJoin(first)


# Interlocutory appeals ----------------------------------------------------
def appeal_windows(mart: DataFrame, model: CaseModel = DEFAULT, days: int = 90) -> DataFrame:
    """Appeals linked to reorganisations, in a window around the grant or after filing when ungranted."""
    keys = ["raiz", "origem"]
    rj = _with_keys(cohort(mart, model)).select(
        *keys,
        F.col("data_ajuizamento").alias("parent_date"),
        F.col("data_processamento_efetivo").alias("grant_date"),
        F.date_add(F.col("data_processamento_efetivo"), days).alias("grant_limit"),
    )
    appeals = _with_keys(mart.where(F.col("classe_codigo") == model.appeal_class)).select(
        *keys, F.col("data_ajuizamento").alias("appeal_date")
    )
    sizes = rj.agg(
        n_rows().alias("total_rj"),
        count_where(F.col("grant_date").isNotNull()).alias("rj_with_grant"),
        count_where(F.col("grant_date").isNull()).alias("rj_without_grant"),
    )
    total_appeals = appeals.agg(n_rows().alias("total_appeals"))
    linked = pairs_on_key(appeals, rj, keys).withColumnRenamed("pairs", "linked_pairs")
    win_a = pairs_in_windows(
        appeals, "appeal_date", rj.where(F.col("grant_date").isNotNull()), keys, lo="parent_date", hi="grant_limit"
    ).withColumnRenamed("pairs", "window_a")
    win_b = pairs_in_windows(
        appeals, "appeal_date", rj.where(F.col("grant_date").isNull()), keys, lo="parent_date", hi=None, lo_inclusive=False
    ).withColumnRenamed("pairs", "window_b")
    return sizes.crossJoin(total_appeals).crossJoin(linked).crossJoin(win_a).crossJoin(win_b)


def link_diagnostics(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Appeals matching a reorganisation on root alone or origin alone, and distinct origins per side."""
    appeals = _with_keys(mart.where(F.col("classe_codigo") == model.appeal_class))
    rj = _with_keys(cohort(mart, model))
    roots = rj.select(F.col("raiz").alias("_r")).distinct()
    origins = rj.select(F.col("origem").alias("_o")).distinct()
    marked = (
        appeals.join(roots.withColumn("_root_hit", F.lit(True)), F.col("raiz") == F.col("_r"), "left")
        .join(origins.withColumn("_origin_hit", F.lit(True)), F.col("origem") == F.col("_o"), "left")
    )
    side = marked.agg(
        n_rows().alias("total_appeals"),
        count_where(F.col("_root_hit")).alias("same_root"),
        count_where(F.col("_origin_hit")).alias("same_origin"),
        F.count_distinct("origem").cast("bigint").alias("distinct_origins_appeals"),
    )
    rj_side = rj.agg(F.count_distinct("origem").cast("bigint").alias("distinct_origins_rj"))
    return side.crossJoin(rj_side)
