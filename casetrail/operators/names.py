"""Court name spelling clusters.

Spellings of one court (code and tribunal) are folded (case, accents, the
ordinal mark and blanks) and linked when the folded forms are equal or one
edit apart; clusters are the connected components of those links.

Candidate links never come from comparing all spellings of a court: every
folded form is expanded into its one-character deletions, and two forms one
edit apart always share such a variant (an insertion or deletion shares the
shorter form itself, a substitution shares the form with that position
deleted). Candidates meeting on a variant are confirmed with ``levenshtein``.
The smallest folded form of a component becomes its label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.functions.components import connected_components
from casetrail.operators.dimensions import spelling_counts

# Accented letters and ordinal marks of Portuguese court names and their base
# letters, position by position (applied after lower-casing).
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñýÿªº"
PLAIN = "aaaaaeeeeiiiiooooouuuucnyyao"

COURT = ["orgao_julgador_codigo", "tribunal_origem"]


def fold_name(name: Column) -> Column:
    """Lower-case, strip accents and ordinal marks, collapse blank runs, trim."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"\s+", " "))


def _deletion_variants(folded: Column) -> Column:
    """The form itself plus every form with one character deleted."""
    n = F.length(folded)
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(folded, 1, i - 1), F.substring(folded, i + 1, 1 << 30)),
    )
    return F.array_distinct(F.concat(F.array(folded), F.when(n > 0, dels).otherwise(F.array())))


def connected_labels(nodes: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Smallest node id reachable from each node within its ``keys`` group.

    ``nodes`` has ``keys`` + ``node``; ``edges`` has ``keys`` + ``a``, ``b``
    (undirected). Chains may have any length.
    """
    ends = edges.select(F.struct(*keys, F.col("a").alias("node")).alias("a"), F.struct(*keys, F.col("b").alias("node")).alias("b"))
    found = connected_components(ends, "a", "b").select("node.*", F.col("component.node").alias("label"))
    return nodes.select(*keys, "node").join(found, [*keys, "node"], "left").select(
        *keys, "node", F.coalesce("label", "node").alias("label")
    )


def name_clusters(cases: DataFrame) -> DataFrame:
    """One row per (court code, tribunal, exact spelling) with its cluster."""
    spellings = spelling_counts(cases).withColumn("folded", fold_name(F.col("orgao_julgador_nome")))
    nodes = spellings.select(*COURT, F.col("folded").alias("node")).distinct()
    variants = nodes.select(*COURT, "node", F.explode(_deletion_variants(F.col("node"))).alias("v"))
    left = variants.select(*COURT, F.col("node").alias("a"), "v")
    right = variants.select(*COURT, F.col("node").alias("b"), "v")
    candidates = left.join(right, [*COURT, "v"]).where(F.col("a") < F.col("b")).select(*COURT, "a", "b").distinct()
    # With a threshold, levenshtein gives -1 as soon as the distance exceeds it.
    edges = candidates.where(F.levenshtein("a", "b", 1) >= 0)
    labels = connected_labels(nodes, edges, COURT)
    clustered = spellings.join(labels.withColumnRenamed("node", "folded"), [*COURT, "folded"])
    rep = clustered.groupBy(*COURT, "label").agg(
        F.min(F.struct((-F.col("cases")).alias("neg"), F.col("orgao_julgador_nome").alias("nome")))["nome"].alias("representative")
    )
    return clustered.join(rep, [*COURT, "label"]).select(
        "orgao_julgador_codigo",
        "tribunal_origem",
        "orgao_julgador_nome",
        F.col("cases").cast("bigint").alias("cases"),
        F.col("label").alias("cluster_key"),
        "representative",
    )
