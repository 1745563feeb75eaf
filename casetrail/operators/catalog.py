"""Table catalog: register written tables, comment their columns and build
the data dictionary from the catalog's own metadata."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

GOLD_TABLES = [
    "dim_tempo",
    "dim_classe_processual",
    "dim_orgao_julgador",
    "dim_processo",
    "fato_tramitacao",
    "fato_incidentes",
    "gold_base_analitica",
    "gold_qa_execucao",
]


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_string(location)}")


def register_table(spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Register the files at ``path`` as an external table; data is untouched.

    Types and column comments are those that the files hold. An earlier registration is replaced.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt, schema=spark.read.format(fmt).load(path).schema)


def register_view(spark: SparkSession, database: str, name: str, path: str, condition: str) -> None:
    """Publish the rows at ``path`` that meet ``condition`` under a name in the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}` WHERE {condition}")


def annotate_columns(spark: SparkSession, database: str, notes: DataFrame) -> DataFrame:
    """Apply each (table, column, comment) note; a failure is reported, not raised.

    The notes table is a small list of metadata edits. Columns are listed
    once per table before and once after its edits, which are applied one
    statement at a time through the catalog.
    """
    rows = notes.select("table_name", "column_name", "comment").collect()
    results: dict[int, str] = {}
    by_table: dict[str, list[int]] = {}
    for i, row in enumerate(rows):
        by_table.setdefault(row["table_name"], []).append(i)
    for table, idxs in by_table.items():
        if not spark.catalog.tableExists(f"{database}.{table}"):
            results.update({i: "missing_table" for i in idxs})
            continue
        names = {c.name for c in spark.catalog.listColumns(f"{database}.{table}")}
        for i in idxs:
            column, comment = rows[i]["column_name"], rows[i]["comment"]
            if column not in names:
                results[i] = "missing_column"
                continue
            try:
                spark.sql(f"ALTER TABLE `{database}`.`{table}` ALTER COLUMN `{column}` COMMENT {sql_string(comment)}")
            except AnalysisException:
                results[i] = "failed"
        stored = {c.name: c.description for c in spark.catalog.listColumns(f"{database}.{table}")}
        for i in idxs:
            if i not in results:
                results[i] = "applied" if stored.get(rows[i]["column_name"]) == rows[i]["comment"] else "failed"
    out = [(r["table_name"], r["column_name"], results[i]) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "table_name string, column_name string, status string")


def data_dictionary(spark: SparkSession, database: str, tables: list[str] = GOLD_TABLES) -> DataFrame:
    """(table, column, type, comment) for each listed table as stored, in
    table order then column ``position`` from 1. Missing tables are skipped."""
    rows = []
    for table in sorted(tables):
        if not spark.catalog.tableExists(f"{database}.{table}"):
            continue
        schema = spark.table(f"`{database}`.`{table}`").schema
        comments = {c.name: c.description for c in spark.catalog.listColumns(f"{database}.{table}")}
        for pos, field in enumerate(schema.fields):
            rows.append((table, field.name, field.dataType.simpleString(), comments.get(field.name), pos + 1))
    df = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, comment string, position int")
    return df.orderBy("table_name", "position")
