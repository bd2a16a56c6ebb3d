"""What premium an account's exposure usually brings.

Premium is taken to grow by some power of an account's sites, contents, limit and days in
force.  The powers are learned from the whole book by least squares: Spark adds up the
products of these measures over all accounts, and the driver solves a handful of equations.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.functions.columns import date_lit, policy_key
from exposure.plans.rate_sheet import rate_sheet
from exposure.rules import DEFAULT_RULES, Rules
from exposure.session import work_folder
from exposure.sources.tables import Sources

MEASURES = ("locations", "contents", "policy_limit", "days_in_force")
# Holds the powers near 0 where few accounts speak for them.
STEADYING = 1.0
# Natural logarithms of the least and greatest amounts that a premium can have.
LOG_RANGE = (-9.0, 58.0)


def priced_accounts(sheet: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per policy number of a sheet: its premium and, as logarithms, what the premium may follow."""
    per_location = sheet.groupBy(policy_key().alias("policy_key"), "location_id").agg(
        F.max("gross_policy_premium").alias("gross_premium"),
        F.max("contents").alias("contents"),
        F.max("policy_limit").alias("policy_limit"),
        F.min("effective_date").alias("effective_date"),
    )
    accounts = per_location.groupBy("policy_key").agg(
        F.max("gross_premium").alias("gross_premium"),
        F.count("location_id").alias("locations"),
        F.sum("contents").alias("contents"),
        F.max("policy_limit").alias("policy_limit"),
        F.date_diff(date_lit(as_of), F.min("effective_date")).alias("days_in_force"),
    )
    known = [F.greatest(F.coalesce(F.col(m).cast("double"), F.lit(0.0)), F.lit(0.0)) for m in MEASURES]
    return accounts.select("policy_key", "gross_premium", *[F.log1p(amount).alias(m) for m, amount in zip(MEASURES, known)])


def expected_premium(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every policy number on the sheet with its gross premium and the premium that all others let one expect.

    An account's own premium is taken out of what was learned before its expectation is
    worked out.  Accounts without a premium above 0 get an expectation but teach nothing.
    With fewer than two accounts to learn from, there are no rows.
    """
    spark, folder = src.spark, f"{work_folder(src.spark)}/expected_premium/{uuid.uuid4().hex}"
    accounts = priced_accounts(rate_sheet(src, as_of, rules, ordered=False), as_of)
    accounts.write.parquet(folder)
    accounts = spark.read.schema(accounts.schema).parquet(folder)

    traits = [F.lit(1.0), *map(F.col, MEASURES)]
    level, size = F.ln(F.col("gross_premium").cast("double")), len(traits)
    pairs = [F.sum(a * b) for a in traits for b in [*traits, level]]
    sums = np.array([value or 0.0 for value in accounts.where("gross_premium > 0").agg(*pairs).first()]).reshape(size, size + 1)
    inverse = np.linalg.pinv(sums[:, :size] + STEADYING * np.diag([0.0] + [1.0] * len(MEASURES)))

    def weighted(weights: np.ndarray) -> Column:
        return reduce(add, [F.lit(float(w)) * trait for w, trait in zip(weights, traits)])

    fitted = weighted(inverse @ sums[:, size])
    # The share of an account's own premium in the fitted one.
    own = reduce(add, [trait * weighted(row) for trait, row in zip(traits, inverse)])
    without_own = F.when(F.col("gross_premium") > 0, (fitted - own * level) / (1 - own)).otherwise(fitted)
    expected = F.exp(F.greatest(F.least(F.round(without_own, 9), F.lit(LOG_RANGE[1])), F.lit(LOG_RANGE[0])))
    enough = F.lit(bool(sums[0, 0] >= 2))
    return accounts.where(enough).select("policy_key", "gross_premium", expected.alias("expected_premium"))
