"""Reviews of the settings that the mart rests on: its link key, its proxy for grants, its milestones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.keys import link_key
from casetrail.functions.stats import count_where, pct_disc, share
from casetrail.operators.mart import incident_counts

# Root, court segment, tribunal and originating unit of a case number.
SAME_TRIBUNAL = ((1, 7), (14, 20))

FILING = "ajuizamento"


def link_key_review(mart: DataFrame, incidents: DataFrame, positions: tuple[tuple[int, int], ...], model: CaseModel = DEFAULT) -> DataFrame:
    """Mart cases whose claim counts differ if claims are linked by other positions of the case number.

    ``mart`` is built with ``model``; set its ``link_positions`` to build one with the key under review.
    """
    other = incident_counts(incidents, replace(model, link_positions=positions))
    after = lambda name: F.coalesce(F.col(f"other.{name}"), F.lit(0)).cast("bigint")
    both = mart.withColumn("chave", link_key(F.col("numero_processo"), positions)).alias("mart").join(other.alias("other"), "chave", "left")
    return both.select(
        "numero_processo",
        "classe_codigo",
        F.col("mart.qtd_habilitacoes").alias("habilitacoes_before"),
        after("qtd_habilitacoes").alias("habilitacoes_after"),
        F.col("mart.qtd_impugnacoes").alias("impugnacoes_before"),
        after("qtd_impugnacoes").alias("impugnacoes_after"),
    ).where("habilitacoes_before != habilitacoes_after OR impugnacoes_before != impugnacoes_after")


def grant_proxy_check(mart: DataFrame, case_dates: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per source of recorded grants, how the proxy date compares with the grant's own.

    Covers current-law reorganisations. Errors are the days by which the proxy is late.
    """
    low, high = model.proxy_window_days
    recorded = mart.where(
        (F.col("classe_codigo") == model.reorganisation_class)
        & F.col("escopo_lei_atual")
        & F.col("fonte_deferimento").isin(*model.grant_sources[:2])
    )
    granted = F.col("data_processamento_efetivo")
    compared = recorded.join(case_dates.select("numero_processo", "proxy_grant"), "numero_processo", "left").select(
        "fonte_deferimento",
        F.datediff(granted, "data_ajuizamento").alias("days"),
        F.datediff("proxy_grant", granted).alias("error"),
    )
    error = F.col("error")
    return compared.groupBy("fonte_deferimento").agg(
        F.count(F.lit(1)).alias("cases"),
        count_where(~F.col("days").between(low, high)).alias("outside_window"),
        F.count("error").alias("with_proxy"),
        count_where(error < 0).alias("too_early"),
        count_where(error == 0).alias("same_day"),
        count_where(error > 0).alias("too_late"),
        *[pct_disc("error", q).cast("int").alias(f"{name}_error") for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9))],
    )


def milestone_transitions(cases: DataFrame, milestones: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """How many insolvency cases go from one milestone to the next, and how long that takes.

    A case's steps are its filing and the first day of each milestone category. Steps of one
    day stand side by side: each leads to every step of the next later day. ``pct_of_from``
    relates to all cases of the class with the first step, whether anything follows or not.
    """
    held = cases.where(F.col("classe_codigo").isin(*model.insolvency_classes)).select("numero_processo", "classe_codigo", "data_ajuizamento")
    first = milestones.groupBy("numero_processo", F.col("categoria_evento").alias("step")).agg(F.min("data_movimento").alias("day"))
    filed = held.where("data_ajuizamento IS NOT NULL").select("numero_processo", F.lit(FILING).alias("step"), F.col("data_ajuizamento").alias("day"))
    steps = first.unionByName(filed).join(held.select("numero_processo", "classe_codigo"), "numero_processo")
    later = Window.partitionBy("numero_processo").orderBy(F.unix_date("day")).rangeBetween(1, Window.unboundedFollowing)
    steps = steps.withColumn("next_day", F.min("day").over(later))
    totals = steps.groupBy("classe_codigo", F.col("step").alias("from_step")).agg(F.count(F.lit(1)).alias("all_cases"))
    following = steps.select("numero_processo", F.col("step").alias("to_step"), F.col("day").alias("next_day"))
    moves = steps.withColumnRenamed("step", "from_step").join(following, ["numero_processo", "next_day"]).select(
        "classe_codigo", "from_step", "to_step", F.datediff("next_day", "day").alias("days")
    )
    counted = moves.groupBy("classe_codigo", "from_step", "to_step").agg(
        F.count(F.lit(1)).alias("cases"),
        pct_disc("days", 0.5).cast("int").alias("median_days"),
        pct_disc("days", 0.9).cast("int").alias("p90_days"),
    )
    return counted.join(totals, ["classe_codigo", "from_step"]).select(
        "classe_codigo", "from_step", "to_step", "cases", share(F.col("cases"), F.col("all_cases")).alias("pct_of_from"), "median_days", "p90_days"
    )
