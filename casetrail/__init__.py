"""casetrail: case-lifecycle analytics on Spark.

Raw, nested court case captures go in; typed cases, a classified event log, a
star schema and a one-row-per-case analytic mart come out, with cohort
statistics, rank comparisons, parent-child linkage and data-quality gates on
top. Every job is a DataFrame transformation that Spark plans and distributes.
"""

from casetrail.config import DEFAULT, CaseModel

__all__ = ["CaseModel", "DEFAULT"]
