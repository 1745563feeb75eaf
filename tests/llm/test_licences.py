"""Licences of whole texts, headers and notices; the files are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from casetrail.llm import licences

PROSE = "The quick report counts boats in the harbour and the birds above them.\n" * 30


def scanned(spark, texts):
    files = spark.createDataFrame([(p, t, "x", "y", 1) for p, t in texts.items()], "path string, text string, own string, nearest string, row int")
    found = licences.scan_licences(files)
    assert found.columns == ["path", "own", "nearest", "row", "licence", "score", "licence_from"]
    return {r["path"]: r for r in found.collect()}


def full_texts():
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (resources.files("casetrail.llm") / "licence_texts").iterdir()}


def test_every_licence_text_gives_its_own_licence(spark):
    texts = full_texts()
    files = {f"{name}/LICENSE": re.sub(r"(?i)copyright \(c\).*", "Copyright (c) 2031 Ada Example", text) for name, text in texts.items()}
    files |= {f"{name}/code.py": PROSE for name in texts}
    files |= {f"as-comment/{name}.py": "\n".join(f"# {line}" for line in text.splitlines()) + "\n\nimport os\n\n" + PROSE for name, text in texts.items()}
    found = scanned(spark, files)
    assert {p: r["licence"] for p, r in found.items() if not p.startswith("as-")} == {p: p.split("/")[0] for p in files if not p.startswith("as-")}
    assert {p: r["licence"] for p, r in found.items() if p.startswith("as-")} == {f"as-comment/{name}.py": name for name in texts}


def test_headers_and_notices_name_their_version(spark):
    files = {f"{n}.c": f"/*\n{text}\n*/\n\nint main;\n{PROSE}" for n, (_, text, _) in enumerate(licences.HEADERS)}
    expected = {f"{n}.c": name for n, (name, _, _) in enumerate(licences.HEADERS)}
    lines = {
        "This file is licensed under the GNU General Public License v2": "GPL-2.0",
        "Released under the GPL": None,
        "Licensed under the GNU General Public License.": "GPL-1.0-or-later",
        "Licensed under the Example License, Version 2.0": None,
        "Copyright 2031 Ada Example": None,
        "": None,
    }
    files |= {f"line{n}": f"{PROSE}{line}\n{PROSE}" for n, line in enumerate(lines)} | {"null": None}
    expected |= {f"line{n}": name for n, name in enumerate(lines.values())} | {"null": None}
    assert {p: r["licence"] for p, r in scanned(spark, files).items()} == expected


def test_scores_equal_plain_cosines(spark):
    """Every part against every template, in plain Python."""
    lines = ["Released under the MIT License", "Licensed under the Apache License, Version 2.0.", "We like the MIT license a lot", "Copyright"]
    templates = licences.known_templates()
    terms = lambda text: Counter(re.findall(r"[^\W\d_]+|\d+", text.lower()))
    vectors = [terms(text) for text in lines + [t[1] for t in templates]]
    seen = Counter(term for v in vectors for term in v)
    weigh = lambda v: {t: n * (1 + math.log(len(vectors) / seen[t])) for t, n in v.items()}
    cosine = lambda a, b: sum(w * b.get(t, 0) for t, w in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values())
    expected = {}
    for n, line in enumerate(lines):
        words = terms(line)
        fits = [(cosine(weigh(words), weigh(terms(text))), name) for name, text, needs in templates if all(w in words for w in needs.split())]
        expected[str(n)] = max((f for f in fits if f[0] >= licences.LEAST_LINE), default=(None, None))
    for path, row in scanned(spark, {str(n): line for n, line in enumerate(lines)}).items():
        score, name = expected[path]
        assert row["licence"] == name and (score is None or math.isclose(row["score"], score))


def test_empty_table(spark):
    assert scanned(spark, {"a": None})["a"]["licence"] is None
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).isEmpty()
