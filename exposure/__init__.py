"""Insurance exposure reporting on Spark.

Builds the finance rate sheet -- every in-force policy's insured locations
with building details, limits, deductibles, peril limits, premium and
terrorism cover at a month-start valuation date -- together with the
building blocks, audits and reports around it, as lazy Spark DataFrames.
"""

__all__ = ["jobs"]
