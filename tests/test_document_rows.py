"""Rows that hold whole documents are not sorted in large input splits, sent once per event, or parsed once per use."""

from __future__ import annotations

import contextlib
import io
import json

from conftest import LOAD, bronze_of, case_doc, day, event, number

from casetrail.operators import silver
from casetrail.plans import captures
from casetrail.session import stored
from casetrail.sources import ingest


def plan_of(df) -> list[str]:
    """Operators of the plan, the last one first."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue().splitlines()


def first_with(plan: list[str], word: str) -> int:
    return next(i for i, line in enumerate(plan) if word in line)


def test_captures_are_dealt_evenly_before_they_are_sorted(spark):
    bronze = stored(bronze_of(spark, [case_doc(number(i % 7), doc_id=f"D{i:02d}") for i in range(20)]))
    winners = silver.latest_captures(bronze)
    plan = plan_of(winners)
    sorts = [i for i, line in enumerate(plan) if " Sort " in line]
    assert sorts and max(sorts) < first_with(plan, "REBALANCE_PARTITIONS")
    assert {r["numero_processo"] for r in winners.collect()} == {number(i) for i in range(7)}


def test_cases_meet_before_their_events_are_exploded(spark):
    moves = [event(1, "a", day("2010-03-04", i % 3)) for i in range(9)]
    cases = stored(silver.silver_cases(bronze_of(spark, [case_doc(number(i), events=moves) for i in range(5)])))
    events = silver.silver_events(cases)
    plan = plan_of(events)
    assert [i for i, line in enumerate(plan) if "Exchange" in line] > [first_with(plan, "Generate")]
    assert sorted(r["qtd_ocorrencias"] for r in events.collect()) == [3] * 15


def test_a_merge_does_not_sort_the_stored_cases(spark):
    stored_cases = stored(silver.silver_cases(bronze_of(spark, [case_doc(number(i)) for i in range(5)])))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged, _ = silver.upsert_cases(stored_cases, bronze_of(spark, [case_doc(number(9)), case_doc(number(1), doc_id="Z")]))
        assert not any("SortMergeJoin" in line for line in plan_of(merged))
        assert merged.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_base_copy_keeps_the_rows_of_a_tribunal_together(spark, tmp_path):
    bronze = bronze_of(spark, [case_doc(number(i)) for i in range(40)]).repartition(8)
    pages = spark.createDataFrame([], "page_id long, tribunal string, page_no int, fetched_at timestamp, body string")
    target = tmp_path / "bronze"
    assert ingest.ingest_pages(spark, bronze, pages, str(target)).count() == 40
    assert len(list(target.glob("tribunal_origem=TJ01/lote=base_*/*.parquet"))) == 1


def test_a_capture_is_parsed_once_to_find_its_case(spark):
    bronze = stored(bronze_of(spark, [case_doc(number(1)), "{broken"]))
    usable, rest = captures.split_captures(bronze)
    for rows in (silver.capture_keys(bronze).where("numero_processo IS NOT NULL"), usable, rest):
        assert sum(line.count("from_json(") for line in plan_of(rows)) == 1
        assert rows.count() == 1


def test_pages_are_written_together_but_stay_apart_in_the_table(spark, tmp_path, monkeypatch):
    hits = json.dumps({"hits": {"hits": [{"_source": case_doc(number(1))}, {"_source": case_doc(number(2))}]}})
    pages = spark.createDataFrame(
        [(i, "tj01", i, LOAD, hits) for i in range(1, 7)], "page_id long, tribunal string, page_no int, fetched_at timestamp, body string"
    )
    writes, write = [], ingest._write_batches
    monkeypatch.setattr(ingest, "_write_batches", lambda rows, target: (writes.append(target), write(rows, target)))
    target = tmp_path / "bronze"
    assert ingest.ingest_pages(spark, bronze_of(spark, [case_doc(number(3))]), pages, str(target), stop_after=2).count() == 5
    assert ingest.ingest_pages(spark, bronze_of(spark, [case_doc(number(3))]), pages, str(target)).count() == 13
    assert len(writes) == 3  # the source's captures, two pages, the other four
    assert len(list(target.glob("tribunal_origem=TJ01/lote=p_*"))) == 6
