"""Learned models over the mart and the event log, trained with Spark MLlib.

* Conversion risk: a logistic regression on facts known around the grant
  (days to grant, grant source, court type, relief before the grant, linked
  claims, filing year, tribunal), trained on granted reorganisations whose
  outcome is known and used to score every granted case, open ones included.
* Event categories: a multinomial logistic regression over TF-IDF weighted
  word counts of the event name and its complements, trained on rule-matched
  events and used to suggest a category for each distinct unmatched text.

Both train distributed (MLlib estimators over DataFrames); rows never leave
the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.plans.questions import GRANT_DAYS, cohort

RISK_NUMERIC = ["grant_days", "specialised", "specialised_known", "relief_first", "claims", "objections", "filing_year"]
RISK_CATEGORICAL = ["fonte_deferimento", "tribunal_sigla"]


def risk_features(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Granted current-law reorganisations with their early facts and outcome."""
    granted = cohort(mart, model).where(F.col("data_processamento_efetivo").isNotNull())
    tribunal = cases.select("numero_processo", F.col("tribunal_origem").alias("tribunal_sigla"))
    return granted.join(tribunal, "numero_processo", "left").select(
        "numero_processo",
        "cenario_desfecho",
        F.coalesce("fonte_deferimento", F.lit("?")).alias("fonte_deferimento"),
        F.coalesce("tribunal_sigla", F.lit("?")).alias("tribunal_sigla"),
        F.greatest(F.coalesce(F.col(GRANT_DAYS), F.lit(0)), F.lit(0)).cast("double").alias("grant_days"),
        F.coalesce(F.col("eh_especializada").cast("double"), F.lit(0.0)).alias("specialised"),
        F.col("eh_especializada").isNotNull().cast("double").alias("specialised_known"),
        F.coalesce(F.col("tutela_antes_processamento").cast("double"), F.lit(0.0)).alias("relief_first"),
        F.col("qtd_habilitacoes").cast("double").alias("claims"),
        F.col("qtd_impugnacoes").cast("double").alias("objections"),
        F.coalesce(F.year("data_ajuizamento"), F.lit(0)).cast("double").alias("filing_year"),
        F.col("data_decretao_falencia").isNotNull().cast("double").alias("label"),
        (F.col("cenario_desfecho") == model.open_outcome).alias("is_open"),
    )


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in RISK_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in RISK_CATEGORICAL], outputCols=[f"{c}_vec" for c in RISK_CATEGORICAL])
    assembler = VectorAssembler(inputCols=RISK_NUMERIC + [f"{c}_vec" for c in RISK_CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=50, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def conversion_risk(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Risk of conversion for every granted reorganisation.

    Trained on the cases whose outcome is known (not open). When those hold a
    single outcome the score falls back to the smoothed base rate.
    """
    data = risk_features(mart, cases, model)
    train = data.where(~F.col("is_open"))
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(stats["n"] or 0), float(stats["pos"] or 0.0)
    if n == 0 or pos in (0.0, float(n)):
        scored = data.withColumn("risk_score", F.lit((pos + 1.0) / (n + 2.0)))
        method = "base_rate"
    else:
        fitted = risk_pipeline().fit(train)
        scored = fitted.transform(data).withColumn("risk_score", vector_to_array("probability")[1])
        method = "logistic_regression"
    return scored.select(
        "numero_processo",
        "tribunal_sigla",
        "fonte_deferimento",
        F.col("grant_days").cast("int").alias("dias_distribuicao_processamento"),
        "cenario_desfecho",
        F.col("is_open").alias("em_aberto"),
        F.col("label").cast("int").alias("convertido"),
        F.round("risk_score", 4).alias("risk_score"),
        F.lit(method).alias("method"),
    )


TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def event_texts(classified: DataFrame) -> DataFrame:
    """Distinct event texts (name and complements) with their category and weight."""
    text = F.lower(F.concat_ws(" ", F.coalesce("movimento_nome", F.lit("")), F.coalesce("complementos_txt", F.lit(""))))
    return classified.groupBy("movimento_nome", "complementos_txt", "categoria_evento").agg(
        F.sum("qtd_ocorrencias").cast("bigint").alias("occurrences")
    ).withColumn("text", text)


def category_pipeline() -> Pipeline:
    """Word counts of name and complements, TF-IDF weighted, into a
    regularised multinomial logistic regression. Texts without informative
    words get probabilities near the category shares, so they are not
    suggested with confidence."""
    indexer = StringIndexer(inputCol="categoria_evento", outputCol="label", stringOrderType="alphabetAsc")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, minTokenLength=2)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 15)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="occurrences", family="multinomial", regParam=0.01, maxIter=40
    )
    return Pipeline(stages=[indexer, tokens, tf, idf, lr])


def fit_categories(texts: DataFrame):
    """Fit on matched texts; returns the model and its label order."""
    matched = texts.where(F.col("categoria_evento").isNotNull()).withColumn("occurrences", F.col("occurrences").cast("double"))
    fitted = category_pipeline().fit(matched)
    return fitted, list(fitted.stages[0].labels)


def predict_categories(fitted, labels: list[str], texts: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(x) for x in labels])
    out = fitted.stages[1:]
    df = texts
    for stage in out:
        df = stage.transform(df)
    return df.withColumn("suggested_category", F.element_at(names, F.col("prediction").cast("int") + 1)).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def suggest_categories(classified: DataFrame, min_confidence: float = 0.9) -> DataFrame:
    """A suggested category for every distinct unmatched event text."""
    texts = event_texts(classified)
    fitted, labels = fit_categories(texts)
    unmatched = texts.where(F.col("categoria_evento").isNull()).drop("categoria_evento")
    scored = predict_categories(fitted, labels, unmatched)
    return scored.select(
        "movimento_nome",
        "complementos_txt",
        "occurrences",
        "suggested_category",
        F.round("confidence", 4).alias("confidence"),
        (F.col("confidence") >= min_confidence).alias("confident"),
    )


def _held_out(col: str, share: float) -> F.Column:
    """Deterministic split: a row is held out when the hash of ``col`` falls in
    the first ``share`` of the hash range."""
    return (F.abs(F.xxhash64(col)) % 1000) < int(share * 1000)


def evaluate_conversion_risk(mart: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT, share: float = 0.3) -> DataFrame:
    """Held-out quality of the conversion-risk model: fit on part of the cases
    with a known outcome, score the rest, report the area under the ROC curve
    (NULL when the held-out part lacks either outcome)."""
    known = risk_features(mart, cases, model).where(~F.col("is_open"))
    test_rows = _held_out("numero_processo", share)
    train, test = known.where(~test_rows), known.where(test_rows)
    counts = known.groupBy(test_rows.alias("held_out")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()
    stats = {r["held_out"]: (int(r["n"]), float(r["pos"] or 0.0)) for r in counts}
    n_train, pos_train = stats.get(False, (0, 0.0))
    n_test, pos_test = stats.get(True, (0, 0.0))
    auc = None
    if 0 < pos_train < n_train and 0 < pos_test < n_test:
        scored = risk_pipeline().fit(train).transform(test)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return known.sparkSession.createDataFrame(
        [(n_train, n_test, int(pos_test), auc)], "n_train bigint, n_test bigint, positives_test bigint, auc double"
    )


def evaluate_categories(classified: DataFrame, share: float = 0.2) -> DataFrame:
    """Held-out accuracy of the event-category model over rule-matched texts,
    weighted by occurrences."""
    texts = event_texts(classified).where(F.col("categoria_evento").isNotNull())
    test_rows = _held_out("text", share)
    fitted, labels = fit_categories(texts.where(~test_rows))
    scored = predict_categories(fitted, labels, texts.where(test_rows))
    right = F.col("suggested_category") == F.col("categoria_evento")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("texts"),
        F.round(F.avg(right.cast("double")), 4).alias("accuracy"),
        F.round(F.sum(F.when(right, F.col("occurrences")).otherwise(0)) / F.sum("occurrences"), 4).alias("weighted_accuracy"),
    )
