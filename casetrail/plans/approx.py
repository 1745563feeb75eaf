"""Approximate monitoring queries for very large inputs.

Each runs as one aggregation whose per-partition state is a fixed-size
sketch (quantile summaries, HyperLogLog++) or, for event codes, a per-code
counter that the map-side combine keeps as small as the code vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.operators import silver
from casetrail.plans.questions import GRANT_DAYS, TOTAL_DAYS, cohort

# Quantile summaries with relative rank error 1 / accuracy; 1e-4 of n is well
# inside the 1% the dashboards need.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 5% is five standard deviations.
DISTINCT_RSD = 0.01


def approx_duration_percentiles(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    base = cohort(mart, model).where(F.col("eh_especializada").isNotNull())
    long = base.select(
        "eh_especializada",
        F.explode(
            F.array(
                F.struct(F.lit(GRANT_DAYS).alias("metric"), F.col(GRANT_DAYS).alias("v")),
                F.struct(F.lit(TOTAL_DAYS).alias("metric"), F.col(TOTAL_DAYS).alias("v")),
            )
        ).alias("m"),
    ).select("eh_especializada", "m.metric", F.when(F.col("m.v") >= 0, F.col("m.v")).alias("v"))
    agg = long.groupBy("eh_especializada", "metric").agg(
        F.count("v").cast("bigint").alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "eh_especializada",
        "metric",
        "n",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p90"),
    ).orderBy(F.desc("eh_especializada"), "metric")


def approx_distinct_cases(bronze: DataFrame) -> DataFrame:
    valid = silver.capture_keys(bronze).where(F.col("numero_processo").isNotNull())
    return (
        valid.groupBy("tribunal_origem")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct("numero_processo", DISTINCT_RSD).cast("bigint").alias("approx_cases"),
        )
        .orderBy("tribunal_origem")
    )


def approx_top_event_codes(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent event codes by occurrences.

    Event codes come from a bounded procedural vocabulary, so the per-code
    sums are combined inside each partition before one small exchange: a
    single pass whose estimates carry no error at all. Only the top k rows
    leave the aggregation (the limit is the report).
    """
    per_code = (
        events.where(F.col("movimento_codigo").isNotNull())
        .groupBy("movimento_codigo")
        .agg(F.sum("qtd_ocorrencias").cast("bigint").alias("est_occurrences"))
    )
    top = per_code.orderBy(F.desc("est_occurrences"), "movimento_codigo").limit(k)
    w = Window.orderBy(F.desc("est_occurrences"), "movimento_codigo")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movimento_codigo", "est_occurrences").orderBy("rank")
