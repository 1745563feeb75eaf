"""Jobs that write tables: restarts, re-runs, catalog comments and streams."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from casetrail.operators import catalog, silver
from casetrail.plans import jobs, refresh
from casetrail.plans.layers import Layers
from casetrail.sources import ingest, search_pages, tables
from casetrail.streaming import state


def rows_of(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(r) for r in df.collect()), key=repr)


def scratch():
    return tempfile.mkdtemp(prefix="casetrail-test-")


def test_ingest_restart_and_rerun(spark):
    folder = data_folder("sf0.01")
    bronze = tables.read_bronze(spark, folder)
    pages = tables.read_table(spark, folder, tables.SEARCH_PAGES)
    full = os.path.join(scratch(), "bronze")
    ingest.ingest_pages(spark, bronze, pages, full)
    want = rows_of(ingest.read_bronze_table(spark, full))

    stopped = os.path.join(scratch(), "bronze")
    ingest.ingest_pages(spark, bronze, pages, stopped, stop_after=3)
    assert len(rows_of(ingest.read_bronze_table(spark, stopped))) < len(want)
    ingest.ingest_pages(spark, bronze, pages, stopped)
    assert rows_of(ingest.read_bronze_table(spark, stopped)) == want
    ingest.ingest_pages(spark, bronze, pages, stopped)
    assert rows_of(ingest.read_bronze_table(spark, stopped)) == want
    assert len(want) == bronze.count() + search_pages.land_pages(search_pages.loadable_pages(pages)).count()


def test_upsert_is_idempotent(spark):
    folder = data_folder("sf0.01")
    path = os.path.join(scratch(), "cases")
    tables.replace_table(Layers.from_folder(spark, folder).cases_full, path)
    source = search_pages.land_pages(tables.read_table(spark, folder, tables.SEARCH_PAGES))
    merged, report = silver.upsert_cases(spark.read.parquet(path), source)
    first = report.first()
    assert first["inserted"] + first["updated"] > 0
    from casetrail.session import cut_lineage

    tables.replace_table(cut_lineage(merged), path)
    once = rows_of(spark.read.parquet(path), silver.CASE_COLUMNS)
    merged2, report2 = silver.upsert_cases(spark.read.parquet(path), source)
    assert report2.first()["inserted"] == 0 and report2.first()["updated"] == 0
    tables.replace_table(cut_lineage(merged2), path)
    assert rows_of(spark.read.parquet(path), silver.CASE_COLUMNS) == once


def test_refresh_restart_and_catalog(spark):
    folder = data_folder("sf0.001")
    root = scratch()
    with pytest.raises(refresh.StageStopped):
        refresh.refresh(spark, folder, root, run_id="r1", stop_after="dim_processo", database="casetrail_t1")
    mart = refresh.refresh(spark, folder, root, run_id="r1", database="casetrail_t1")
    fresh = refresh.refresh(spark, folder, scratch(), run_id="r2", database="casetrail_t2")
    assert rows_of(mart) == rows_of(fresh)
    wh = refresh.Warehouse(spark, root, "casetrail_t1")
    dictionary = wh.read("gold_data_dictionary")
    assert "gold_qa_execucao" in {r["table_name"] for r in dictionary.collect()}
    notes = {(r["table_name"], r["column_name"]): r["comment"] for r in tables.read_table(spark, folder, tables.COLUMN_NOTES).collect()}
    status = {(r["table_name"], r["column_name"]): r["status"] for r in catalog.annotate_columns(spark, "casetrail_t1", tables.read_table(spark, folder, tables.COLUMN_NOTES)).collect()}
    assert "missing_column" in status.values()
    stored = {(r["table_name"], r["column_name"]): r["comment"] for r in catalog.data_dictionary(spark, "casetrail_t1").collect()}
    for key, st in status.items():
        if st == "applied":
            assert stored[key] == notes[key]
    quoted = [k for k, c in notes.items() if "'" in c]
    assert quoted and all(stored.get(k) == notes[k] for k in quoted if status[k] == "applied")
    qa_before = wh.read("gold_qa_execucao").count()
    refresh.refresh(spark, folder, root, run_id="r1", database="casetrail_t1")
    assert wh.read("gold_qa_execucao").count() == qa_before


def test_regression_gate_blocks(spark):
    from casetrail.operators import quality

    folder = data_folder("sf0.001")
    mart = Layers.from_folder(spark, folder).mart
    report = quality.regression_check(mart, tables.read_table(spark, folder, tables.METRIC_BASELINE))
    with pytest.raises(quality.QualityGateError):
        quality.regression_gate(report, 0.5)


def _split_bronze(spark, folder, parts):
    """The bronze table cut into shuffled files, to arrive in any order."""
    table = pq.read_table(os.path.join(folder, "bronze_captures.parquet"))
    idx = list(range(table.num_rows))
    random.Random(7).shuffle(idx)
    out = scratch()
    chunk = max(1, len(idx) // parts)
    for i in range(0, len(idx), chunk):
        pq.write_table(table.take(idx[i : i + chunk]), os.path.join(out, f"part-{i:06d}.parquet"))
    return out


def test_stream_in_any_order_equals_batch(spark, rules):
    folder = data_folder("sf0.01")
    src = _split_bronze(spark, folder, 6)
    root = scratch()
    sink = state.run_case_state(spark, src, root, rules, files_per_batch=2)
    layers = Layers.from_folder(spark, folder)
    assert rows_of(sink.cases.read(), silver.CASE_COLUMNS) == rows_of(layers.cases)
    assert rows_of(sink.events.read(), silver.EVENT_COLUMNS) == rows_of(layers.events)
    sink2 = state.run_case_state(spark, src, root, rules, files_per_batch=2)
    assert rows_of(sink2.cases.read(), silver.CASE_COLUMNS) == rows_of(layers.cases)
    counts = state.run_hourly_counts(spark, src, scratch(), files_per_batch=1)
    assert counts.agg(F.sum("rows")).first()[0] == layers.bronze.count()


def test_unusable_captures_are_set_apart_before_the_strict_gate(spark):
    root, folder = scratch(), data_folder("odd")
    with pytest.raises(refresh.StageStopped):  # past the gate
        refresh.refresh(spark, folder, root, database="casetrail_t3", strict_bronze=True, stop_after="silver_processos")
    warehouse = refresh.Warehouse(spark, root, "casetrail_t3")
    report = {r["check"]: r["value"] for r in warehouse.read("bronze_qa_validacao").collect()}
    apart = {r["reason"]: r["count"] for r in warehouse.read("bronze_quarentena").groupBy("reason").count().collect()}
    assert report["invalid_json"] == sum(n for reason, n in apart.items() if reason != "no_case_number") > 0
    bronze = ingest.read_bronze_table(spark, warehouse.path("bronze_capturas"))
    assert rows_of(warehouse.read("silver_processos"), silver.CASE_COLUMNS) == rows_of(silver.silver_cases(bronze), silver.CASE_COLUMNS)


def test_strict_bronze_stops_at_a_missing_load_time(spark):
    from casetrail.operators import quality

    folder = scratch()
    for name in (tables.SEARCH_PAGES, tables.MARKING_RULES, tables.METRIC_BASELINE, tables.COLUMN_NOTES):
        tables.read_table(spark, data_folder("sf0.001"), name).write.parquet(tables.table_path(folder, name))
    row = ('{"numeroProcesso": "1"}', "TJ01", None)  # made up for the test
    spark.createDataFrame([row], "raw_payload string, tribunal_origem string, ingestion_timestamp timestamp").write.parquet(tables.table_path(folder, tables.BRONZE))
    with pytest.raises(quality.QualityGateError, match="null_metadata"):
        refresh.refresh(spark, folder, scratch(), database="casetrail_t4", strict_bronze=True)


def test_a_second_stream_job_reads_new_captures_only(spark, monkeypatch):
    folder = scratch()
    captures = tables.read_bronze(spark, data_folder("sf0.001"))
    path = tables.table_path(folder, tables.BRONZE)
    batches = []
    sink = state.CaseStateSink.__call__
    monkeypatch.setattr(state.CaseStateSink, "__call__", lambda self, batch, n: (batches.append(n), sink(self, batch, n))[1])
    for part in (0, 1, None):
        if part is not None:
            captures.where(F.pmod(F.xxhash64("raw_payload"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(path)
        found = rows_of(jobs.stream_latest_case_state(spark, folder))
        assert found == rows_of(silver.silver_cases(spark.read.parquet(path)), silver.CASE_COLUMNS)
        assert jobs.stream_ingest_hourly_counts(spark, folder).agg(F.sum("rows")).first()[0] == spark.read.parquet(path).count()
    assert batches == sorted(set(batches)) and len(batches) >= 2


def test_land_and_append_reports_skipped_pages(spark):
    import datetime as dt

    folder = data_folder("sf0.01")
    pages = tables.read_table(spark, folder, tables.SEARCH_PAGES)
    target = os.path.join(scratch(), "bronze")
    report = ingest.land_and_append(pages, target, dt.datetime(2026, 9, 7)).first()
    assert report["pages"] == pages.count()
    assert report["loadable"] + report["unparseable"] + report["error_or_no_hits"] + report["empty"] == report["pages"]
    assert spark.read.parquet(target).count() == search_pages.land_pages(pages).count()


def test_stream_resumes_after_stop_with_new_files(spark, rules):
    import shutil

    folder = data_folder("odd")
    parts = _split_bronze(spark, folder, 6)
    files = sorted(os.listdir(parts))
    src = scratch()
    for name in files[: len(files) // 2]:
        shutil.copy(os.path.join(parts, name), os.path.join(src, name))
    root = scratch()
    state.run_case_state(spark, src, root, rules, files_per_batch=1)
    for name in files[len(files) // 2 :]:
        shutil.copy(os.path.join(parts, name), os.path.join(src, name))
    sink = state.run_case_state(spark, src, root, rules, files_per_batch=1)
    layers = Layers.from_folder(spark, folder)
    assert rows_of(sink.cases.read(), silver.CASE_COLUMNS) == rows_of(layers.cases)
    assert rows_of(sink.events.read(), silver.EVENT_COLUMNS) == rows_of(layers.events)
    firsts = rows_of(sink.read_first_milestones(), ["numero_processo", *state.FIRST_MILESTONES])
    expected = rows_of(state.first_milestones(layers.milestones), ["numero_processo", *state.FIRST_MILESTONES])
    assert firsts == expected
