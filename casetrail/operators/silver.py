"""Silver layer: raw capture documents to typed cases and a collapsed event log.

The raw documents are parsed with an explicit schema; unknown fields are
ignored and a field whose JSON type does not match (a quoted number in an
integer field) becomes NULL without losing the rest of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.dates import date_precision, day_date, normalize_date
from casetrail.session import small_side, stored

CODE_NAME = T.StructType([T.StructField("codigo", T.IntegerType()), T.StructField("nome", T.StringType())])

COMPLEMENT = T.StructType(
    [
        T.StructField("codigo", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("descricao", T.StringType()),
    ]
)

EVENT = T.StructType(
    [
        T.StructField("codigo", T.IntegerType()),
        T.StructField("nome", T.StringType()),
        T.StructField("dataHora", T.StringType()),
        T.StructField("complementosTabelados", T.ArrayType(COMPLEMENT)),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("numeroProcesso", T.StringType()),
        T.StructField("dataAjuizamento", T.StringType()),
        T.StructField("grau", T.StringType()),
        T.StructField("classe", CODE_NAME),
        T.StructField("sistema", CODE_NAME),
        T.StructField("formato", CODE_NAME),
        T.StructField(
            "orgaoJulgador",
            T.StructType(
                [
                    T.StructField("codigo", T.IntegerType()),
                    T.StructField("nome", T.StringType()),
                    T.StructField("codigoMunicipioIBGE", T.LongType()),
                ]
            ),
        ),
        T.StructField("assuntos", T.ArrayType(CODE_NAME)),
        T.StructField("movimentos", T.ArrayType(EVENT)),
    ]
)

# Only the fields that decide which capture of a case wins.
CAPTURE_KEY = T.StructType([T.StructField("id", T.StringType()), T.StructField("numeroProcesso", T.StringType())])

CASE_COLUMNS = [
    "numero_processo",
    "tribunal_origem",
    "grau_jurisdicao",
    "classe_codigo",
    "classe_nome",
    "sistema_processual",
    "formato_processo",
    "data_ajuizamento",
    "orgao_julgador_codigo",
    "orgao_julgador_nome",
    "municipio_ibge_codigo",
    "escopo_lei_atual",
    "regime_legal",
]

EVENT_KEY = [
    "numero_processo",
    "tribunal_origem",
    "classe_codigo_mov",
    "movimento_codigo",
    "movimento_nome",
    "precisao_data",
    "data_movimento",
    "precisao_suficiente",
    "sem_codigo",
    "complementos_txt",
]
EVENT_COLUMNS = EVENT_KEY + ["qtd_ocorrencias"]


def _enclosed(raw: Column, value: str) -> Column:
    """``raw`` parsed as the field ``value`` of an object whose ``end`` is NULL unless ``raw`` is one whole JSON value."""
    return F.from_json(F.concat(F.lit('{"value":'), raw, F.lit(',"end":1}')), f"{value}end int")


def is_one_json_value(raw: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing but white space around it."""
    return _enclosed(raw, "")["end"].isNotNull()


def opens_object(raw: Column) -> Column:
    """True when the text starts like a JSON object."""
    return raw.rlike(r"^\s*\{")


def is_json_object(raw: Column) -> Column:
    """True when the text is one JSON object (not an array, scalar or fragment)."""
    return is_one_json_value(raw) & opens_object(raw)


def with_document(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``document``: its ``value`` holds the payload's id and case number, and its ``end`` is
    NULL unless the payload is one whole JSON value.

    The column comes from a generator, as Spark would parse the payload again for every use of an expression.
    """
    return bronze.select("*", F.explode(F.array(_enclosed(F.col("raw_payload"), f"value {CAPTURE_KEY.simpleString()}, "))).alias("document"))


def capture_keys(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their case number and document id.

    A payload that is not a JSON object parses to all-NULL fields, so its case
    number is NULL just like a missing one.
    """
    key = F.when(F.col("document.end").isNotNull(), F.col("document.value"))
    return with_document(bronze.select("raw_payload", "tribunal_origem", "ingestion_timestamp")).select(
        "raw_payload",
        "tribunal_origem",
        "ingestion_timestamp",
        key["numeroProcesso"].alias("numero_processo"),
        key["id"].alias("doc_id"),
    )


def capture_order(ts: str = "ingestion_timestamp", doc_id: str = "doc_id", raw: str = "raw_payload") -> Column:
    """Ordering of the captures of one case; the largest wins.

    Latest load first, then document id, then payload text, all descending. A
    NULL id ranks below any id. The order is total on distinct rows, so the
    winner does not depend on partitioning or load order.
    """
    return F.struct(F.col(ts), F.col(doc_id), F.col(raw))


def in_even_parts(captures: DataFrame) -> DataFrame:
    """``captures`` dealt over partitions of the advised size.

    A compressed input split can hold several times its size in documents. Sorting those for an
    aggregate or a partitioned write would spill them; rows of an even partition fit in memory.
    """
    return captures.hint("rebalance", "raw_payload")


def latest_captures(bronze: DataFrame) -> DataFrame:
    """One winning capture per case number.

    An aggregate instead of a ``row_number`` window: the max is combined inside
    each input partition before the shuffle, so a case captured very many
    times (or a hot tribunal) never lands whole in one task.
    """
    keyed = capture_keys(bronze).where(F.col("numero_processo").isNotNull())
    winner = in_even_parts(keyed).groupBy("numero_processo").agg(
        F.max(F.struct(capture_order().alias("o"), F.col("tribunal_origem"))).alias("w")
    )
    return winner.select(
        "numero_processo",
        F.col("w.tribunal_origem").alias("tribunal_origem"),
        F.col("w.o.ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("w.o.raw_payload").alias("raw_payload"),
    )


def regime_columns(filing: Column, model: CaseModel = DEFAULT) -> list[Column]:
    scope = filing >= F.lit(model.law_cutoff)
    regime = F.when(scope, F.lit(model.current_law_label)).otherwise(F.lit(model.legacy_law_label))
    return [scope.alias("escopo_lei_atual"), regime.alias("regime_legal")]


def cases_from_captures(winners: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Type the winning documents into case rows, keeping both arrays and the
    winning capture itself (payload and load time), which later merges
    compare new captures against."""
    doc = F.from_json("raw_payload", PAYLOAD)
    parsed = winners.select(
        "numero_processo", "tribunal_origem", "ingestion_timestamp", "raw_payload", doc.alias("d")
    )
    filing = normalize_date(F.col("d.dataAjuizamento"))
    return parsed.select(
        "numero_processo",
        "tribunal_origem",
        F.col("d.grau").alias("grau_jurisdicao"),
        F.col("d.classe.codigo").alias("classe_codigo"),
        F.col("d.classe.nome").alias("classe_nome"),
        F.col("d.sistema.nome").alias("sistema_processual"),
        F.col("d.formato.nome").alias("formato_processo"),
        filing.alias("data_ajuizamento"),
        F.col("d.orgaoJulgador.codigo").alias("orgao_julgador_codigo"),
        F.col("d.orgaoJulgador.nome").alias("orgao_julgador_nome"),
        F.col("d.orgaoJulgador.codigoMunicipioIBGE").alias("municipio_ibge_codigo"),
        *regime_columns(filing, model),
        F.col("d.assuntos").alias("assuntos"),
        F.col("d.movimentos").alias("movimentos"),
        "ingestion_timestamp",
        "raw_payload",
    )


def case_captures(cases_full: DataFrame) -> DataFrame:
    """The winning capture behind each stored case, as a bronze row."""
    return cases_full.select("raw_payload", "tribunal_origem", "ingestion_timestamp")


def _recomputed(before: DataFrame, source: DataFrame, model: CaseModel) -> DataFrame:
    """Cases from the winners among the captures behind ``before`` and those of ``source``."""
    candidates = case_captures(before).unionByName(source.select("raw_payload", "tribunal_origem", "ingestion_timestamp"))
    return cases_from_captures(latest_captures(candidates), model)


def _named_by(target_full: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The case numbers in ``source``, and the stored cases that have them.

    Joins with the numbers never sort the stored cases, which hold whole documents.
    """
    numbers = capture_keys(source).where(F.col("numero_processo").isNotNull()).select("numero_processo").distinct()
    touched = small_side(stored(numbers).hint("shuffle_hash"))
    return touched, target_full.join(touched, "numero_processo", "left_semi")


def changed_cases(target_full: DataFrame, source: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Only the cases that ``source`` adds to a stored case table or wins there, as they are now."""
    _touched, before = _named_by(target_full, source)
    capture = F.struct("ingestion_timestamp", "raw_payload", "tribunal_origem")
    old = before.select("numero_processo", capture.alias("_old"))
    now = _recomputed(before, source, model)
    return now.join(old, "numero_processo", "left").where(~capture.eqNullSafe(F.col("_old"))).drop("_old")


def upsert_cases(target_full: DataFrame, source: DataFrame, model: CaseModel = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Merge new captures into a stored case table (with its arrays and
    winning capture). A source capture replaces a case only when it wins under
    the capture order; new cases are inserted; nothing is removed.

    Returns the merged table and a one-row (inserted, updated) report. Only
    cases named by the source are recomputed; re-applying a merge is a no-op.
    """
    touched, before = _named_by(target_full, source)
    recomputed = _recomputed(before, source, model)
    merged = target_full.join(touched, "numero_processo", "left_anti").unionByName(recomputed)
    old = before.select("numero_processo", F.struct("ingestion_timestamp", "raw_payload").alias("_old"))
    report = (
        recomputed.select("numero_processo", F.struct("ingestion_timestamp", "raw_payload").alias("_new"))
        .join(old, "numero_processo", "left")
        .agg(
            F.count_if(F.col("_old").isNull()).cast("bigint").alias("inserted"),
            F.count_if(F.col("_old").isNotNull() & (F.col("_old") != F.col("_new"))).cast("bigint").alias("updated"),
        )
    )
    return merged, report


def silver_cases(bronze: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Parse, deduplicate and type raw captures into one row per case.

    The result keeps the subject and event arrays; ``CASE_COLUMNS`` is the
    published flat projection.
    """
    return cases_from_captures(latest_captures(bronze), model)


def complements_text(complements: Column) -> Column:
    """``name: description`` per complement joined by `` | ``; '' for none."""
    parts = F.transform(
        complements,
        lambda c: F.concat(F.coalesce(c["nome"], F.lit("")), F.lit(": "), F.coalesce(c["descricao"], F.lit(""))),
    )
    return F.coalesce(F.array_join(parts, " | "), F.lit(""))


def exploded_events(cases: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event; an eventless case keeps one row of NULL event fields."""
    keep = keep or []
    exploded = cases.select(
        "numero_processo",
        "tribunal_origem",
        F.col("classe_codigo").alias("classe_codigo_mov"),
        *keep,
        F.explode_outer("movimentos").alias("m"),
    )
    precision = date_precision(F.col("m.dataHora"))
    day = day_date(F.col("m.dataHora"), precision)
    return exploded.select(
        "numero_processo",
        "tribunal_origem",
        "classe_codigo_mov",
        *keep,
        F.col("m.codigo").alias("movimento_codigo"),
        F.col("m.nome").alias("movimento_nome"),
        precision.alias("precisao_data"),
        day.alias("data_movimento"),
        (precision.isin("dia", "dia_hora") & day.isNotNull()).alias("precisao_suficiente"),
        F.col("m.codigo").isNull().alias("sem_codigo"),
        complements_text(F.col("m.complementosTabelados")).alias("complementos_txt"),
    )


def collapse_events(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Merge identical event rows and count them.

    ``carry`` names columns that depend on the case alone (such as the filing
    date); they ride along in the grouping key without changing the groups.
    """
    carry = carry or []
    return events.groupBy(*EVENT_KEY, *carry).agg(F.count(F.lit(1)).alias("qtd_ocorrencias"))


def silver_events(cases: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Typed, collapsed event log of the cases.

    Cases meet by number while their events are still arrays. The events of a case then lie in
    one partition already, so single events, nearly all distinct, are neither sent nor combined before.
    """
    return collapse_events(exploded_events(cases.repartition("numero_processo"), carry), carry)
