"""Declarative event classification.

A rule is a Spark SQL boolean over one event row. Rules are tried by
ascending priority and the first true one gives the event its category and
rule id. The rule table is configuration: it is validated, then compiled into
a single CASE expression that runs inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_COLUMNS = ["regra_id", "prioridade", "categoria_evento", "descricao", "condicao_sql"]

# The event columns a rule condition may read.
RULE_INPUT = T.StructType(
    [
        T.StructField("classe_codigo_mov", T.IntegerType()),
        T.StructField("movimento_codigo", T.IntegerType()),
        T.StructField("movimento_nome", T.StringType()),
        T.StructField("complementos_txt", T.StringType()),
    ]
)

MILESTONE_COLUMNS = [
    "numero_processo",
    "classe_codigo_mov",
    "categoria_evento",
    "regra_aplicada",
    "data_movimento",
    "movimento_codigo",
    "movimento_nome",
    "complementos_txt",
]


class RuleError(ValueError):
    """The rule table cannot be published."""


def load_rules(rules: DataFrame) -> list[dict]:
    """The rule rows in priority order; they are configuration, written by hand."""
    rows = rules.select(*RULE_COLUMNS).orderBy("prioridade", "regra_id").collect()
    return [r.asDict() for r in rows]


def check_rules(spark: SparkSession, rows: list[dict]) -> None:
    """Raise unless ids and priorities are unique and every condition is a
    valid boolean expression over the event columns."""
    problems = []
    ids = [r["regra_id"] for r in rows]
    prios = [r["prioridade"] for r in rows]
    for label, values in (("regra_id", ids), ("prioridade", prios)):
        repeated = sorted({str(v) for v in values if values.count(v) > 1})
        if repeated:
            problems.append(f"repeated {label}: {', '.join(repeated)}")
        if any(v is None for v in values):
            problems.append(f"NULL {label}")
    probe = spark.createDataFrame([], RULE_INPUT)
    for r in rows:
        cond = r["condicao_sql"]
        try:
            dtype = probe.select(F.expr(cond).alias("c")).schema["c"].dataType
            if isinstance(dtype, T.BooleanType):
                probe.where(F.expr(cond)).schema  # a filter admits neither aggregates nor windows
        except (AnalysisException, ParseException, TypeError) as exc:
            problems.append(f"{r['regra_id']}: invalid condition ({exc.__class__.__name__})")
            continue
        if not isinstance(dtype, T.BooleanType):
            problems.append(f"{r['regra_id']}: condition is {dtype.simpleString()}, not boolean")
    if problems:
        raise RuleError("; ".join(problems))


def publish_rules(rules: DataFrame) -> DataFrame:
    """Validated rule table with its explicit priority, ready to write."""
    rows = load_rules(rules)
    check_rules(rules.sparkSession, rows)
    return rules.select(
        F.col("regra_id").cast("string"),
        F.col("prioridade").cast("int"),
        F.col("categoria_evento").cast("string"),
        F.col("descricao").cast("string"),
        F.col("condicao_sql").cast("string"),
    )


def first_match(rows: list[dict]) -> Column:
    """CASE expression giving ``struct(categoria, regra)`` of the first true rule."""
    chain = None
    for r in rows:
        hit = F.struct(F.lit(r["categoria_evento"]).alias("categoria"), F.lit(r["regra_id"]).alias("regra"))
        cond = F.expr(r["condicao_sql"])
        chain = F.when(cond, hit) if chain is None else chain.when(cond, hit)
    if chain is None:
        return F.lit(None).cast("struct<categoria:string,regra:string>")
    return chain


def classify_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Every event row with the category and rule id of its first matching rule.

    A condition that is NULL on a row counts as false; unmatched rows stay with
    NULLs. The classification is a narrow projection: no shuffle.
    """
    rows = load_rules(rules)
    check_rules(events.sparkSession, rows)
    hit = first_match(rows)
    return (
        events.withColumn("_hit", hit)
        .withColumn("categoria_evento", F.col("_hit.categoria"))
        .withColumn("regra_aplicada", F.col("_hit.regra"))
        .drop("_hit")
    )


def milestones(classified: DataFrame) -> DataFrame:
    """Classified events with a category and a day-precise date (a multiset)."""
    return classified.where(F.col("categoria_evento").isNotNull() & F.col("precisao_suficiente")).select(
        "numero_processo",
        F.col("classe_codigo_mov").cast("bigint"),
        "categoria_evento",
        "regra_aplicada",
        "data_movimento",
        F.col("movimento_codigo").cast("bigint"),
        "movimento_nome",
        "complementos_txt",
    )


def rule_coverage(milestone_rows: DataFrame) -> DataFrame:
    """Milestones per (category, rule), largest first."""
    return (
        milestone_rows.groupBy("categoria_evento", "regra_aplicada")
        .agg(F.count(F.lit(1)).alias("qtd_marcos"))
        .orderBy(F.desc("qtd_marcos"), "categoria_evento", "regra_aplicada")
    )
