"""Licences of files from their notices and licence texts, or inherited from the nearest folder.

Whole files, blocks of lines and single lines that speak of a licence are compared with full
licence texts, standard headers and short notices by the cosine of their sparse TF-IDF vectors.
Files without a licence of their own take that of the nearest folder above them that holds a
licence file. ``licence_texts`` holds the full texts as published, named by SPDX identifier.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm.sizes import small_side
from casetrail.session import stored

# Least cosine of a single line, and of a block of lines or a whole file.
LEAST_LINE = 0.6
LEAST_BLOCK = 0.8

# Usual notices by SPDX identifier, each with the words that a text must have to match it.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("MIT", "Released under the MIT License", "mit"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "bsd 3"),
    ("ISC", "Released under the ISC License", "isc"),
    ("GPL-1.0-or-later", "Licensed under the GNU General Public License", "gnu general public"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2", "gnu general public 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3", "gnu general public 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1", "gnu lesser 2 1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3", "gnu lesser 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3", "gnu affero 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0", "mozilla 2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "cc by 4"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0", "cc 0"),
]

# Standard headers of source files; the GNU licences share one wording.
GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}General "
    "Public License as published by the Free Software Foundation; either version {version} of the License, or (at your "
    "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}General "
    "Public License for more details. You should have received a copy of the GNU {name}General Public License along with "
    "this program. If not, see <https://www.gnu.org/licenses/>."
)
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format(name="", version="2"), "gnu general public 2"),
    ("GPL-3.0", GNU_HEADER.format(name="", version="3"), "gnu general public 3"),
    ("LGPL-2.1", GNU_HEADER.format(name="Lesser ", version="2.1"), "gnu lesser 2 1"),
    ("LGPL-3.0", GNU_HEADER.format(name="Lesser ", version="3"), "gnu lesser 3"),
    ("AGPL-3.0", GNU_HEADER.format(name="Affero ", version="3"), "gnu affero 3"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
        "apache 2",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "mozilla 2",
    ),
]

SPEAKS_OF_LICENCE = r"(?i)licen[cs]|copyright|public domain|redistribution|permission is hereby|permission to use"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([-._].*)?$"


def known_templates() -> list[tuple[str, str, str]]:
    """``(identifier, text, words it needs)`` of every full text, header and notice."""
    folder = resources.files(__package__) / "licence_texts"
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8"), "") for f in folder.iterdir() if f.name.endswith(".txt")]
    return sorted(texts) + HEADERS + NOTICES


def _terms(text: Column) -> Column:
    """Runs of letters and runs of digits, so that ``GPLv2`` and ``2.0`` give their version apart."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|\p{N}+)"), F.lit(1))


def _counts(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(key, F.explode(_terms(F.col("part"))).alias("term")).groupBy(key, "term").count()


def _vectors(counts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors as rows of ``key``, ``term`` and ``weight``."""
    weighed = counts.join(idf, "term").select(key, "term", (F.col("count") * F.col("idf")).alias("weight"))
    norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighed.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def _matches(spark: SparkSession, parts: DataFrame, templates: list[tuple[str, str, str]]) -> DataFrame:
    """The best template of each distinct part (``digest``, ``part``) as ``match``, a score and an identifier."""
    known = spark.createDataFrame([(n, *t) for n, t in enumerate(templates)], "template int, licence string, part string, needs string")
    asked, held = stored(_counts(parts, "digest")), stored(_counts(known, "template"))
    total = parts.count() + len(templates)
    idf = stored(
        asked.select("term").unionByName(held.select("term")).groupBy("term").agg((1 + F.log(F.lit(total) / F.count(F.lit(1)))).alias("idf"))
    )
    needs = known.select("template", "licence", F.filter(F.split("needs", " "), lambda word: word != "").alias("needs"))
    weights = _vectors(held, "template", idf).join(needs, "template").select(
        "template", "licence", "term", F.col("weight").alias("known"), F.size("needs").alias("needed"),
        F.array_contains("needs", F.col("term")).cast("int").alias("naming"),
    )
    return (
        _vectors(asked, "digest", idf).join(small_side(stored(weights)), "term")
        .groupBy("digest", "template", "licence", "needed")
        .agg(F.sum(F.col("weight") * F.col("known")).alias("score"), F.sum("naming").alias("named"))
        .where((F.col("score") >= LEAST_LINE) & (F.col("named") == F.col("needed")))
        .groupBy("digest").agg(F.max(F.struct("score", "licence")).alias("match"))
    )


def scan_licences(files: DataFrame, templates: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``files`` (``path``, ``text``) with ``licence``, ``score`` and ``licence_from``.

    ``licence_from`` is the file's own path if its text matches a template (default:
    ``known_templates``), else the nearest folder at or above the file's whose licence file
    matches one, else NULL, as are the other two. A match of the whole text goes before one of
    a block of lines, and that before one of a single line; then the best score wins, ties by
    the alphabetically last name. NULL texts have no lines and NULL paths inherit nothing. Every
    row is returned once with its other columns; ``text`` is left out and columns named like a
    result are replaced.
    """
    results = ("licence", "score", "licence_from")
    kept = [c for c in files.columns if c not in (*results, "text")]
    speaks = lambda part: part.rlike(SPEAKS_OF_LICENCE)
    rows = files.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("given"), "path", "text")
    rows = stored(rows.withColumn("text", F.when(speaks(F.col("text")), F.col("text"))))

    as_parts = lambda kind, texts: F.transform(F.filter(texts, speaks), lambda t: F.struct(F.lit(kind).alias("kind"), F.trim(t).alias("part")))
    lines, blocks = F.split("text", r"\r?\n"), F.split("text", r"\r?\n[ \t]*\r?\n")
    inner = F.filter(blocks, lambda block: block != F.col("text"))  # a text of one block is judged once
    spoken = rows.where("text IS NOT NULL").select(
        "row", F.inline(F.array_distinct(F.concat(as_parts(0, lines), as_parts(1, inner), as_parts(2, F.array("text")))))
    )
    spoken = stored(spoken.withColumn("digest", F.unhex(F.sha2("part", 256))))
    parts = spoken.groupBy("digest").agg(F.any_value("part").alias("part"))
    matched = stored(_matches(files.sparkSession, stored(parts), known_templates() if templates is None else templates))
    own = (
        spoken.select("row", "kind", "digest").join(small_side(matched), "digest")
        .where((F.col("kind") == 0) | (F.col("match.score") >= LEAST_BLOCK))
        .groupBy("row").agg(F.max(F.struct("kind", "match"))["match"].alias("own"))
    )
    folder = F.regexp_replace(F.regexp_replace("path", r"[^/]*$", ""), r"/$", "")
    judged = stored(rows.select("row", "given", "path", folder.alias("folder")).join(own, "row", "left"))

    holders = stored(
        judged.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE) & F.col("own").isNotNull())
        .groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("match"))
    )
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        judged.select("folder").where(F.col("folder").isNotNull()).distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(small_side(holders), "above")
        .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "match")).alias("nearest"))
    )
    found = F.coalesce("own", "nearest.match")
    return judged.join(inherited, "folder", "left").select(
        "given.*",
        found["licence"].alias("licence"),
        found["score"].alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("licence_from"),
    )
