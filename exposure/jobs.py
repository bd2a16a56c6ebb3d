"""Runnable jobs: each takes a Spark session and the folder holding the source
extracts (``<folder>/<table>.parquet``) and returns a lazy DataFrame.

Valuation dates default to the first day of the current month, resolved once
per job in the session's time zone, which is how finance runs the sheet.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from exposure.functions.columns import resolve_as_of
from exposure.operators import addresses, coverage, locations, policies, premium, quality
from exposure.plans import rate_sheet as sheet
from exposure.plans import accounts, clients, history, month_end, peaks, pricing, refresh, reports, summaries
from exposure.rules import DEFAULT_RULES, Rules
from exposure.session import work_folder
from exposure.sources import ingest, sinks, storage
from exposure.sources.tables import read_sources
from exposure.streaming import upsert

AsOf = dt.date | str | None


def _open(spark: SparkSession, folder: str):
    return read_sources(spark, folder)


def output_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Where a writing job keeps its output for the extracts in ``folder``.

    Under the session's shared work folder, one sub-folder per job and input
    folder, so reruns on the same inputs resume and replace their own output.
    """
    tag = hashlib.sha1(storage.qualified(spark, folder).encode("utf-8")).hexdigest()[:12]
    return f"{work_folder(spark)}/{job}/{tag}"


# --- the sheet --------------------------------------------------------------


def rate_sheet(spark: SparkSession, folder: str, as_of: AsOf = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The finance rate sheet at a month-start valuation date."""
    return sheet.rate_sheet(_open(spark, folder), resolve_as_of(spark, as_of), rules)


def write_rate_sheet(spark: SparkSession, folder: str, target: str, as_of: AsOf = None) -> str:
    """Compute the sheet and write it as the ``as_of`` partition of ``target`` (folder or table)."""
    date = resolve_as_of(spark, as_of)
    return sinks.deliver_sheet(sheet.rate_sheet(_open(spark, folder), date), date, target)


def in_force_location_premium(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Insured locations at the valuation date with term and gross and net premium."""
    return sheet.in_force_location_premium(_open(spark, folder), resolve_as_of(spark, as_of))


# --- location blocks --------------------------------------------------------


def active_locations(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Locations still on their policy at the valuation date."""
    return locations.active_locations(_open(spark, folder), resolve_as_of(spark, as_of))


def location_spine(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Every policy with its active locations, addresses and buildings."""
    return locations.location_spine(_open(spark, folder), resolve_as_of(spark, as_of))


def location_street_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One street line per address row."""
    return locations.location_street_lines(_open(spark, folder))


def building_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and construction labels of every building row."""
    return locations.building_classes(_open(spark, folder))


def location_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute rows resolved to location, policy and attribute name."""
    return locations.location_attribute_values(_open(spark, folder))


def populated_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute rows that carry a value."""
    return locations.populated_attribute_values(_open(spark, folder))


def location_peril_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, contents and EQ and WS limits from its attributes."""
    return locations.location_peril_attributes(_open(spark, folder))


def location_flood_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Per gated location, its greatest populated flood limit."""
    return locations.location_flood_limits(_open(spark, folder))


def flood_limit_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, the rounded sum of its policy's flood limits."""
    return locations.flood_limit_total(_open(spark, folder))


def flood_gate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy, whether its locations may carry a flood limit."""
    return locations.flood_gate_policies(_open(spark, folder))


# --- coverage blocks --------------------------------------------------------


def limit_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every policy limit resolved to policy, coverage part and kind."""
    return coverage.limit_facts(_open(spark, folder))


def deductible_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Each deductible with its policy key and its part's limit flags."""
    return coverage.deductible_facts(_open(spark, folder))


def policy_deductibles(spark: SparkSession, folder: str) -> DataFrame:
    """Largest policy, flood, EQ and WS deductible per policy number."""
    return coverage.policy_deductibles(_open(spark, folder))


def terrorism_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct TRIA and terrorism answer per policy number."""
    return coverage.terrorism_flags(_open(spark, folder))


def policy_header(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header lines per policy number with the chosen insured name."""
    return coverage.policy_header(_open(spark, folder))


def share_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each policy-limit layer as a percent of the full quota."""
    return coverage.share_percent(_open(spark, folder))


def conflicting_terror_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers whose TRIA or terrorism limits disagree."""
    return coverage.conflicting_terror_flags(_open(spark, folder))


def deductibles_without_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Deductibles the sheet ignores for lack of a (defined) limit on their part."""
    return coverage.deductibles_without_limits(_open(spark, folder))


# --- policies ---------------------------------------------------------------


def in_force_policies(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Policies whose term contains the valuation date."""
    return policies.in_force_policies(_open(spark, folder), resolve_as_of(spark, as_of))


def in_force_policy_checks(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Per in-force policy, the facts that decide whether it reaches the sheet."""
    return policies.in_force_policy_checks(_open(spark, folder), resolve_as_of(spark, as_of))


def policy_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One line per policy with product, underwriter and chosen insured name."""
    return policies.policy_directory(_open(spark, folder))


def personal_terror_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Policies whose number marks personal-lines terrorism cover."""
    return policies.personal_terror_flags(_open(spark, folder))


def register_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each policy number is in the business-unit register."""
    return policies.register_coverage(_open(spark, folder))


def shared_policy_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers carried by more than one policy."""
    return policies.shared_policy_numbers(_open(spark, folder))


def policy_location_counts(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Locations per policy, all and active at the valuation date."""
    return policies.policy_location_counts(_open(spark, folder), resolve_as_of(spark, as_of))


def location_removals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Locations taken off policies per month."""
    return policies.location_removals_by_month(_open(spark, folder))


# --- premium ----------------------------------------------------------------


def booked_ledger_entries(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Policy-system ledger entries booked up to the valuation cutoff."""
    return premium.booked_ledger_entries(_open(spark, folder), resolve_as_of(spark, as_of))


def policy_premium(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Gross, deductions and net premium per policy number up to the cutoff."""
    return premium.policy_premium(_open(spark, folder), resolve_as_of(spark, as_of))


def premium_by_booking_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger totals per booking month, source and amount type."""
    return premium.premium_by_booking_month(_open(spark, folder))


def late_booking_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Premium month-start runs missed because it was loaded late."""
    return premium.late_booking_restatements(_open(spark, folder))


def duplicate_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows occurring more than once, with their copies."""
    return premium.duplicate_ledger_entries(_open(spark, folder))


def ledger_orphan_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger policy numbers matching no policy."""
    return premium.ledger_orphan_numbers(_open(spark, folder))


# --- data quality -----------------------------------------------------------


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and distinct values of every source column."""
    return quality.source_profile(_open(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose reference finds no parent, per reference."""
    return quality.orphan_references(_open(spark, folder))


def unknown_building_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy and construction codes outside the class tables."""
    return quality.unknown_building_codes(_open(spark, folder))


def attribute_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Amount attributes whose text is not a number."""
    return quality.attribute_value_audit(_open(spark, folder))


def text_numeric_max_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose greatest attribute value by text differs from the greatest by number."""
    return locations.attribute_text_conflicts(_open(spark, folder))


def deductible_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deductible labels the sheet does not recognise."""
    return quality.deductible_label_audit(_open(spark, folder))


def policies_without_active_sites(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """In-force rated policies that vanish from the sheet because every site is removed."""
    return policies.policies_without_active_sites(_open(spark, folder), resolve_as_of(spark, as_of))


def duplicate_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Locations with several building rows, exact copies told from differing rows."""
    return quality.duplicate_buildings(_open(spark, folder))


# --- reports over the sheet -------------------------------------------------


def peril_accumulation_by_state(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Accumulated contents and peril limits of in-force locations per country and state."""
    return reports.peril_accumulation_by_state(_open(spark, folder), resolve_as_of(spark, as_of))


def exposure_by_construction_occupancy(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """In-force locations and contents per construction and occupancy class."""
    return reports.exposure_by_construction_occupancy(_open(spark, folder), resolve_as_of(spark, as_of))


def top_policies_by_contents(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The hundred policy numbers with the largest insured contents."""
    return reports.top_policies_by_contents(_open(spark, folder), resolve_as_of(spark, as_of))


def contents_value_quantiles(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of location contents."""
    return reports.contents_value_quantiles(_open(spark, folder), resolve_as_of(spark, as_of))


def approx_distinct_locations_by_state(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Approximate distinct active locations per country and state."""
    return reports.approx_distinct_locations_by_state(_open(spark, folder), resolve_as_of(spark, as_of))


def underwriter_book(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Each underwriter's in-force policies, locations and gross premium."""
    return reports.underwriter_book(_open(spark, folder), resolve_as_of(spark, as_of))


def premium_by_product(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Gross and net premium of in-force business per product."""
    return reports.premium_by_product(_open(spark, folder), resolve_as_of(spark, as_of))


def location_row_multiplicity(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Locations appearing on several sheet rows, with the row count."""
    return reports.location_row_multiplicity(_open(spark, folder), resolve_as_of(spark, as_of))


def product_mix_by_month(
    spark: SparkSession, folder: str, first_month: AsOf = None, last_month: AsOf = None
) -> DataFrame:
    """In-force policies and active locations per product at each month start of a range.

    The range defaults to the twelve month starts ending at the current one.
    """
    last = resolve_as_of(spark, last_month)
    first = resolve_as_of(spark, first_month) if first_month is not None else _months_before(last, 11)
    return reports.product_mix_by_month(_open(spark, folder), first, last)


def rate_sheet_month_diff(spark: SparkSession, folder: str, before: AsOf = None, after: AsOf = None) -> DataFrame:
    """Locations added, removed or changed on the sheet between two valuation dates.

    By default compares the previous month start with the current one.
    """
    after_d = resolve_as_of(spark, after)
    before_d = resolve_as_of(spark, before) if before is not None else _months_before(after_d, 1)
    return reports.rate_sheet_month_diff(_open(spark, folder), before_d, after_d)


def _months_before(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + (month.month - 1) - n
    return dt.date(index // 12, index % 12 + 1, 1)


# --- accounts, sites and premium ---------------------------------------------


def rate_sheet_by_policy_key(spark: SparkSession, folder: str, as_of: AsOf = None, policy_key: str | None = None) -> DataFrame:
    """The sheet of one policy number; by default the first on the sheet."""
    src, date = _open(spark, folder), resolve_as_of(spark, as_of)
    number = accounts.first_number_on_sheet(src, date) if policy_key is None else policy_key
    return accounts.rate_sheet_by_policy_key(src, date, number)


def site_accumulation(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Policies, locations and insured contents per street address."""
    return accounts.site_accumulation(_open(spark, folder), resolve_as_of(spark, as_of))


def location_premium_allocation(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Each policy number's premium divided among its insured locations."""
    return accounts.location_premium_allocation(_open(spark, folder), resolve_as_of(spark, as_of))


def premium_reconciliation(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """All premium in the ledger, by whether the sheet carries it or why not."""
    return accounts.premium_reconciliation(_open(spark, folder), resolve_as_of(spark, as_of))


def peril_loss_scenario(spark: SparkSession, folder: str, as_of: AsOf = None, damage_ratio: float = 1.0) -> DataFrame:
    """What the insurer pays if one peril damages every insured location of a state."""
    return reports.peril_loss_scenario(_open(spark, folder), resolve_as_of(spark, as_of), damage_ratio)


def earned_premium_by_month(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Booked premium by the month and product in which it is earned."""
    return premium.earned_premium_by_month(_open(spark, folder), resolve_as_of(spark, as_of))


def client_group_exposure(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Policies, insured contents and premium of policies that belong together."""
    return clients.client_group_exposure(_open(spark, folder), resolve_as_of(spark, as_of))


def cover_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days without cover and days covered twice per policy number."""
    return policies.cover_gaps(_open(spark, folder))


def ledger_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Negative ledger entries with the entries that they cancel."""
    return premium.ledger_reversals(_open(spark, folder))


def exposure_cube(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Insured locations and contents at every level of five dimensions."""
    return reports.exposure_cube(_open(spark, folder), resolve_as_of(spark, as_of))


def peak_exposure_by_state(spark: SparkSession, folder: str, first_day: AsOf = None, last_day: AsOf = None) -> DataFrame:
    """The highest insured contents of each state on any day of a period, and when.

    The period defaults to the year that ends with the first day of the current month.
    """
    last = resolve_as_of(spark, last_day)
    first = resolve_as_of(spark, first_day) if first_day is not None else last - dt.timedelta(days=365)
    return peaks.peak_exposure_by_state(_open(spark, folder), first, last)


def similar_addresses(spark: SparkSession, folder: str, min_similarity: float = addresses.MIN_SIMILARITY) -> DataFrame:
    """Pairs of sites that are probably the same building written differently."""
    return addresses.similar_addresses(_open(spark, folder), min_similarity)


def premium_development(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Premium by starting quarter and age, booked and projected; by default at the start of the current quarter."""
    date = resolve_as_of(spark, as_of)
    if as_of is None:
        date = _months_before(date, (date.month - 1) % 3)
    return premium.premium_development(_open(spark, folder), date)


def expected_premium(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Each account's gross premium beside what accounts like it pay."""
    return pricing.expected_premium(_open(spark, folder), resolve_as_of(spark, as_of))


def renewal_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Expiring and renewed policies per month and product."""
    return policies.renewal_retention_by_month(_open(spark, folder))


# --- written and resumable jobs ---------------------------------------------


def rate_sheet_staged(spark: SparkSession, folder: str, as_of: AsOf = None, resume: bool = False) -> DataFrame:
    """The sheet through a written stage-one table; ``resume`` reuses a committed stage one."""
    staging = output_folder(spark, "rate_sheet_staged", folder)
    return history.rate_sheet_staged(_open(spark, folder), resolve_as_of(spark, as_of), staging, resume=resume)


def rate_sheet_refresh(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Bring the sheet stored for ``folder`` up to date, computing only policy numbers that changed."""
    root = output_folder(spark, "rate_sheet_refresh", folder)
    return refresh.refresh_sheet(_open(spark, folder), resolve_as_of(spark, as_of), root)


def rate_sheet_monthly_backfill(
    spark: SparkSession, folder: str, first_month: AsOf = None, last_month: AsOf = None, redo: bool = False
) -> DataFrame:
    """Sheets for every month start of a range, one partition per month, resumable.

    Finished months are computed again when the extracts have changed, or with ``redo``.

    The range defaults to the current month start and the two before it.
    """
    last = resolve_as_of(spark, last_month)
    first = resolve_as_of(spark, first_month) if first_month is not None else _months_before(last, 2)
    out = output_folder(spark, "rate_sheet_monthly_backfill", folder)
    return history.rate_sheet_monthly_backfill(_open(spark, folder), first, last, out, redo=redo)


def rate_sheet_history_merge(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Merge the sheet at ``as_of`` into the history table kept for ``folder``; returns the table."""
    table = output_folder(spark, "rate_sheet_history", folder)
    return history.rate_sheet_history_merge(_open(spark, folder), resolve_as_of(spark, as_of), table)


def exposure_sketches(spark: SparkSession, folder: str, first_month: AsOf = None, last_month: AsOf = None) -> DataFrame:
    """Insured locations and quantiles of their contents for every range of months, from one stored summary a month.

    The months default to the current month start and the two before it.
    """
    last = resolve_as_of(spark, last_month)
    first = resolve_as_of(spark, first_month) if first_month is not None else _months_before(last, 2)
    root = output_folder(spark, "exposure_sketches", folder)
    summaries.store_summaries(_open(spark, folder), first, last, root)
    return summaries.exposure_of_ranges(spark, first, last, root)


def month_end_close(spark: SparkSession, folder: str, as_of: AsOf = None, premium_folder: str | None = None) -> DataFrame:
    """Run the month end: store ledger, sheet and control totals together, and return the totals.

    The ledger and the register are read from ``premium_folder`` if they come from another system.
    """
    src, root = read_sources(spark, folder, premium_folder), output_folder(spark, "month_end", folder)
    return month_end.close_month(src, resolve_as_of(spark, as_of), root)


def ingest_policy_admin_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load the policy-administration extracts into typed tables; one report row per table."""
    return ingest.ingest_policy_admin_sources(spark, folder, output_folder(spark, "ingest", folder))


def ingest_premium_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger partitioned by booking month, with normalized keys, and the register keys."""
    return ingest.ingest_premium_ledger(spark, folder, output_folder(spark, "ingest", folder))


def premium_totals_upsert(spark: SparkSession, folder: str, days_per_merge: int = 366) -> DataFrame:
    """Merge the ledger's daily loads, in day order, into the premium totals table.

    A daily run has one load to merge.  A backlog of years is merged up to
    ``days_per_merge`` loads at a time, which gives the same totals as one by one.
    """
    ledger = _open(spark, folder).premium_ledger
    root = output_folder(spark, "premium_totals", folder)
    return upsert.merge_pending_loads(spark, ledger, root, days_per_merge)
