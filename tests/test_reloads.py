"""Loads that grow, stop half-way or come as folders, and rules that are no filters."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from conftest import LOAD, bronze_of, case_doc, data_folder, number

from casetrail.operators import quality
from casetrail.operators.rules import RuleError, load_rules, publish_rules
from casetrail.plans import jobs
from casetrail.sources import ingest, tables


def test_base_copy_follows_a_grown_or_half_copied_source(spark, tmp_path):
    pages = tables.read_table(spark, data_folder("sf0.001"), tables.SEARCH_PAGES).limit(0)
    first = bronze_of(spark, [case_doc(number(1))])
    more = first.unionByName(bronze_of(spark, [case_doc(number(2)), case_doc(number(3))], "TJ02", LOAD + dt.timedelta(days=1)))
    target = str(tmp_path / "bronze")
    for source, rows in ((first, 1), (more, 3), (more, 3)):
        ingest.ingest_pages(spark, source, pages, target)
        assert ingest.read_bronze_table(spark, target).count() == rows
    shutil.rmtree(tmp_path / "bronze" / "tribunal_origem=TJ02")
    ingest.ingest_pages(spark, more, pages, target)
    assert ingest.read_bronze_table(spark, target).count() == 3


def test_rows_that_leave_the_source_leave_the_table(spark, tmp_path):
    pages = tables.read_table(spark, data_folder("sf0.001"), tables.SEARCH_PAGES)
    landed = ingest.landed_pages(pages).count()
    kept = bronze_of(spark, [case_doc(number(1))])
    both = kept.unionByName(bronze_of(spark, [case_doc(number(2))], "TJ02"))
    target = str(tmp_path / "bronze")
    for source, rows in ((both, 2), (kept, 1), (both, 2), (both, 2)):
        ingest.ingest_pages(spark, source, pages, target)
        assert ingest.read_bronze_table(spark, target).count() == landed + rows
    assert ingest.current_base(spark, target) == "base_000003"


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    docs = [case_doc(number(i)) for i in range(1, 5)]
    bronze_of(spark, docs).repartition(2).write.parquet(str(tmp_path / "bronze_captures.parquet"))
    assert jobs.stream_latest_case_state(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("condition", ["max(movimento_codigo) > 3", "row_number() OVER (ORDER BY movimento_codigo) = 1"])
def test_rules_must_be_filters(spark, rules, condition):
    row = ("R1", 1, "category", "text", condition)
    with pytest.raises(RuleError):
        publish_rules(spark.createDataFrame([row], "regra_id string, prioridade int, categoria_evento string, descricao string, condicao_sql string"))


def test_any_number_of_rules_loads(spark):
    rows = [(f"R{i}", i, "category", "text", "true") for i in range(501)]
    assert len(load_rules(spark.createDataFrame(rows, "regra_id string, prioridade int, categoria_evento string, descricao string, condicao_sql string"))) == 501


def test_unknown_metric_fails_the_gate(spark):
    report = spark.createDataFrame([("a", 0.0), ("b", None)], "metrica string, desvio double")
    with pytest.raises(quality.QualityGateError, match="b"):
        quality.regression_gate(report, 1.0)
