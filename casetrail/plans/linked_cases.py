"""Child cases and the insolvency cases they belong to, matched by parts of the case number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.keys import link_key, link_origin, link_root
from casetrail.functions.stats import round1


def case_links(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Every child case with the number of its possible parents, and the parent if there is one only.

    ``model.link_positions`` sets the parts of the case number that must agree. Parents are
    reduced to one row per key before the join, however many share it.
    """
    key = link_key(F.col("numero_processo"), model.link_positions).alias("key")
    parent = F.struct("numero_processo", "tribunal_origem", "data_ajuizamento")
    parents = (
        cases.where(F.col("classe_codigo").isin(*model.insolvency_classes))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("parents"), F.min(parent).alias("parent"))
        .withColumn("parent", F.when(F.col("parents") == 1, F.col("parent")))
    )
    children = cases.where(F.col("classe_codigo").isin(*model.child_classes))
    return children.select("numero_processo", "classe_codigo", "tribunal_origem", "data_ajuizamento", key).join(parents, "key", "left").select(
        "numero_processo",
        "classe_codigo",
        F.coalesce("parents", F.lit(0)).cast("bigint").alias("parents"),
        F.col("parent.numero_processo").alias("parent_number"),
        F.when(F.col("parent").isNotNull(), F.col("tribunal_origem").eqNullSafe(F.col("parent.tribunal_origem"))).alias("same_tribunal"),
        F.datediff("data_ajuizamento", "parent.data_ajuizamento").alias("days_after_parent"),
    )


def claim_filing_lag(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Days from a reorganisation's filing to its linked claims and objections, per tribunal and class.

    Both sides are counted per key and filing day first, so a key shared by many cases
    gives one row per pair of days instead of one per pair of cases.
    """
    number, filed = F.col("numero_processo"), F.col("data_ajuizamento")
    key = [link_root(number).alias("root"), link_origin(number).alias("origin")]
    parents = (
        cases.where((F.col("classe_codigo") == model.reorganisation_class) & F.col("escopo_lei_atual"))
        .groupBy(*key, "tribunal_origem", filed.alias("parent_filed")).agg(F.count(F.lit(1)).alias("n_parents"))
    )
    claims = (model.claim_class, model.legacy_claim_class, model.objection_class)
    children = (
        cases.where(F.col("classe_codigo").isin(*claims) & filed.isNotNull())
        .groupBy(*key, "classe_codigo", filed.alias("child_filed")).agg(F.count(F.lit(1)).alias("n_children"))
    )
    group = ["tribunal_origem", "classe_codigo"]
    lags = (
        children.join(parents, ["root", "origin"])
        .groupBy(*group, F.datediff("child_filed", "parent_filed").alias("lag"))
        .agg(F.sum(F.col("n_parents") * F.col("n_children")).alias("n"))
        .withColumn("kept", F.when(F.col("lag") >= 0, F.col("n")).otherwise(0))
    )
    whole = Window.partitionBy(*group)
    ranked = lags.withColumn("up_to", F.sum("kept").over(whole.orderBy("lag"))).withColumn("total", F.sum("kept").over(whole))

    def percentile(percent: int, name: str) -> Column:
        reached = (F.col("kept") > 0) & (F.col("up_to") * 100 >= F.col("total") * percent)
        return F.min(F.when(reached, F.col("lag"))).cast("double").alias(name)

    return ranked.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("pairs"),
        F.sum(F.col("n") - F.col("kept")).cast("bigint").alias("before_filing"),
        round1(F.try_divide(F.sum(F.col("lag") * F.col("kept")), F.sum("kept"))).alias("mean_days"),
        percentile(25, "p25_days"),
        percentile(50, "median_days"),
        percentile(90, "p90_days"),
    )
