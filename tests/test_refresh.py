"""A refreshed sheet equals a new one, whatever changed in the tables.  All edits are made up."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from exposure.plans.rate_sheet import rate_sheet
from exposure.plans.refresh import changed_numbers, number_digests, refresh_sheet
from exposure.sources.schemas import ALL_TABLES
from exposure.sources.tables import read_sources

AS_OF = dt.date(2026, 1, 1)


def edited(src, seed, folder):
    """The tables, written anew with rows dropped, repeated, handed to another row's owner and given another row's values."""
    for n, name in enumerate(ALL_TABLES):
        table = src.table(name)
        draw = F.pmod(F.xxhash64(F.lit(seed * 100 + n), *table.columns), F.lit(40))
        kept = table.where(draw != 0)
        repeated = table.where(draw == 1) if name not in ("policies", "risk_locations", "coverage_parts", "lookup_codes") else table.limit(0)
        column = table.columns[(seed + n) % len(table.columns)] if name != "lookup_codes" else "description"
        other = table.where(F.col(column).isNotNull()).agg(F.min(column)).first()[0]
        value = F.when(draw == 2, F.lit(other)).otherwise(F.col(column)).cast(table.schema[column].dataType)
        changed = kept.withColumn(column, value)
        if column == table.columns[0] and name in ("policies", "risk_locations", "coverage_parts"):
            changed = kept
        changed.union(repeated).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return read_sources(src.spark, folder)


def test_refreshing_equals_a_new_sheet_after_edits_of_every_table(spark, data_root, tmp_path):
    src, root = read_sources(spark, os.path.join(data_root, "odd")), str(tmp_path / "sheet")
    refresh_sheet(src, AS_OF, root)
    src = edited(src, 1, str(tmp_path / "edited"))
    want = rate_sheet(src, AS_OF).collect()
    found = refresh_sheet(src, AS_OF, root).collect()
    assert Counter(found) == Counter(want) and want
    order = [(r.policy_number, r.location_number, r.location_id) for r in want]
    assert [(r.policy_number, r.location_number, r.location_id) for r in found] == order
    assert Counter(refresh_sheet(src, AS_OF, root).collect()) == Counter(want)


def test_only_affected_numbers_have_another_digest(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    before = number_digests(src, AS_OF)

    def changed(**tables):
        return {r.changed_key for r in changed_numbers(before, number_digests(src.with_tables(**tables), AS_OF)).collect()}

    site = rate_sheet(src, AS_OF).where("location_id is not null").first()
    key = site.policy_number.rstrip(" ").lower()
    own = F.col("location_id") == site.location_id
    assert changed() == set()
    assert changed(buildings=src.buildings.union(src.buildings.where(own))) == {key}
    assert changed(risk_locations=src.risk_locations.where(~own)) == {key}
    # A street that becomes the suite leaves the same values in the row.
    moved = src.addresses.withColumns({"street": F.lit(None).cast("string"), "suite": F.col("street")})
    at = F.col("parent_id") == site.location_id
    plain = src.addresses.withColumn("suite", F.when(at, F.lit(None)).otherwise(F.col("suite")))
    base = number_digests(src.with_tables(addresses=plain), AS_OF)
    swapped = plain.where(~at).union(moved.where(at))
    assert {r.changed_key for r in changed_numbers(base, number_digests(src.with_tables(addresses=swapped), AS_OF)).collect()} == {key}
    # Entries booked after the valuation date are not on the sheet.
    later = src.premium_ledger.withColumn("booked_at", F.lit(dt.datetime(2026, 5, 1)).cast("timestamp_ntz"))
    assert changed(premium_ledger=src.premium_ledger.union(later)) == set()
