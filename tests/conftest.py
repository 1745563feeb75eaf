from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from casetrail.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

BRONZE_DDL = "raw_payload string, tribunal_origem string, ingestion_timestamp timestamp"
LOAD = dt.datetime(2026, 9, 1, 6, 0, 0)


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casetrail-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rules(spark):
    return spark.read.parquet(os.path.join(data_folder("sf0.01"), "marking_rules.parquet"))


def event(code, name, when, complements=None):
    return {"codigo": code, "nome": name, "dataHora": when, "complementosTabelados": complements}


def case_doc(number, cls=129, filed="2010-03-04", events=None, court=(1, "1a Vara Empresarial"), doc_id=None, subjects=None):
    """A made-up case document shaped like the captures (invented for tests)."""
    return {
        "id": doc_id or f"T_{number}",
        "numeroProcesso": number,
        "dataAjuizamento": filed,
        "grau": "G1",
        "classe": {"codigo": cls, "nome": f"classe {cls}"},
        "sistema": {"codigo": 1, "nome": "Sistema"},
        "formato": {"codigo": 1, "nome": "Eletronico"},
        "orgaoJulgador": {"codigo": court[0], "nome": court[1], "codigoMunicipioIBGE": 1},
        "assuntos": subjects if subjects is not None else [{"codigo": 4992, "nome": "Recuperacao"}],
        "movimentos": events or [],
    }


def bronze_of(spark, docs, tribunal="TJ01", load=LOAD):
    """Bronze rows from documents (dicts are serialised, strings kept as given)."""
    rows = []
    for d in docs:
        if isinstance(d, tuple):
            payload, when = d
        else:
            payload, when = d, load
        text = payload if (payload is None or isinstance(payload, str)) else json.dumps(payload, ensure_ascii=False)
        rows.append((text, tribunal, when))
    return spark.createDataFrame(rows, BRONZE_DDL)


def day(base: str, offset: int) -> str:
    return (dt.date.fromisoformat(base) + dt.timedelta(days=offset)).isoformat() + "T10:00:00.000Z"


def number(root: int, origin: str = "4180", year: str = "2010") -> str:
    """A 20-digit case number: root (7), check (2), year (4), segment, tribunal (2), origin (4)."""
    return f"{root:07d}00{year}801{origin}"
