"""Published tables: versions, declared columns, and refreshes that notice every change."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from casetrail.operators import schemas
from casetrail.plans import jobs, refresh
from casetrail.plans.layers import Layers
from casetrail.sources import ingest, tables
from tests.conftest import data_folder


def scratch():
    return tempfile.mkdtemp(prefix="casetrail-published-")


def rows_of(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_a_stopped_write_leaves_the_old_table(spark):
    path = os.path.join(scratch(), "t")
    assert tables.published_path(spark, path) is None
    first = tables.publish_table(spark.range(3), path)
    failing = spark.range(9, numPartitions=3).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.publish_table(failing, path)
    assert tables.published_path(spark, path) == first
    held = spark.read.parquet(first)
    grown = tables.publish_table(held.unionByName(spark.range(10, 12)), path)  # reads the version it follows
    assert tables.published_path(spark, path) == grown
    assert sorted(r[0] for r in spark.read.parquet(grown).collect()) == [0, 1, 2, 10, 11]


def test_declared_form_keeps_types_comments_and_further_columns(spark):
    rows = spark.createDataFrame([(7, "x", 1, 108)], "classe_codigo int, classe_nome string, sk_classe int, extra int")
    formed = schemas.in_declared_form(rows, "dim_classe_processual", {"sk_classe": "It's the key"})
    path = os.path.join(scratch(), "t")
    stored = spark.read.parquet(tables.publish_table(formed, path)).schema
    assert [(f.name, f.dataType.simpleString()) for f in stored] == [
        ("sk_classe", "int"), ("classe_codigo", "bigint"), ("classe_nome", "string"), ("extra", "int"),
    ]
    assert stored["sk_classe"].metadata["comment"] == "It's the key" and "comment" not in stored["extra"].metadata
    with pytest.raises(ValueError, match="sk_classe"):
        schemas.in_declared_form(rows.drop("sk_classe"), "dim_classe_processual")


def test_every_mismatch_is_reported(spark):
    wrong = spark.createDataFrame([], "sk_classe bigint, classe_nome string").schema
    wrong["classe_nome"].metadata = {"comment": " "}
    report = schemas.contract_report(spark, {"dim_classe_processual": wrong}, {"build": "dim_classe_processual", "other": "fato_incidentes"})
    found = {(r["job"], r["column_name"]): (r["stored_type"], r["ok"]) for r in report.collect()}
    assert found["build", "sk_classe"] == ("bigint", False)
    assert found["build", "classe_codigo"] == (None, False)
    assert found["build", "classe_nome"] == ("string", False)
    assert found["other", "raiz"] == (None, False) and len(found) == 10


def test_published_tables_keep_their_contracts(spark):
    folder = data_folder("sf0.001")
    report = jobs.check_table_contracts(spark, folder).collect()
    assert [r for r in report if not r["ok"]] == []
    assert {r["job"] for r in report} == set(jobs.CONTRACTS)
    notes = {(r["table_name"], r["column_name"]): r["comment"] for r in tables.read_table(spark, folder, tables.COLUMN_NOTES).collect()}
    for row in report:
        note = notes.get((jobs.CONTRACTS[row["job"]], row["column_name"]))
        assert note is None or row["comment"] == note


def test_one_warehouse_follows_changed_and_returning_sources(spark):
    source, root = os.path.join(scratch(), "source"), scratch()
    shutil.copytree(data_folder("sf0.001"), source, copy_function=shutil.copyfile)
    os.chmod(source, 0o755)
    rules = tables.read_rules(spark, source).toPandas()
    expected = {}
    for state in ("all rules", "one rule less", "all rules"):
        kept = rules if state == "all rules" else rules[rules["categoria_evento"] != rules["categoria_evento"].iloc[0]]
        kept.to_parquet(tables.table_path(source, tables.MARKING_RULES))
        mart = refresh.refresh(spark, source, root, database="casetrail_follow")
        events = refresh.Warehouse(spark, root, "casetrail_follow").read("silver_eventos_classificados")
        bronze = tables.read_bronze(spark, source)
        pages = ingest.landed_pages(tables.read_table(spark, source, tables.SEARCH_PAGES)).select(bronze.columns)
        clean = Layers(bronze.unionByName(pages), tables.read_rules(spark, source))
        if state not in expected:
            expected[state] = rows_of(clean.mart), sorted(map(str, clean.classified.groupBy("regra_aplicada").count().collect()))
        assert rows_of(mart) == expected[state][0]
        assert sorted(map(str, events.groupBy("regra_aplicada").count().collect())) == expected[state][1]
    assert expected["all rules"][1] != expected["one rule less"][1]
