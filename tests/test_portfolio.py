"""Client groups, month end, cover, reversals and the exposure cube, against plain loops.  All rows are made up."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from builders import d, money, sources_from_rows
from exposure import jobs
from exposure.operators.components import connected_components, links_of_equal
from exposure.operators.policies import cover_gaps
from exposure.operators.premium import ledger_reversals
from exposure.plans import month_end
from exposure.plans.clients import client_groups
from exposure.plans.month_end import close_month, read_closed
from exposure.plans.reports import CUBE_DIMENSIONS
from exposure.sources import sinks
from exposure.sources.tables import read_sources

AS_OF = dt.date(2026, 1, 1)


def key(text):
    return text.rstrip(" ").lower()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def extract(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, jobs.rate_sheet(spark, folder, AS_OF).collect()


def test_client_groups_match_a_plain_search(spark, extract):
    folder, sheet = extract
    src = read_sources(spark, folder)
    policies = {r.policy_id: key(r.policy_number) for r in src.policies.collect()}
    shared = defaultdict(set)
    for policy, number in policies.items():
        shared["number", number].add(policy)
    for r in src.insured_names.collect():
        if r.name and r.name.strip(" ") and r.policy_id in policies:
            shared["name", key(r.name)].add(r.policy_id)
    group = {p: p for p in policies}
    changed = True
    while changed:
        changed = False
        for own in shared.values():
            least = min(group[p] for p in own)
            for p in own:
                changed |= group[p] != least
                group[p] = least
    gross = {r.policy_key: r.gross_premium for r in jobs.policy_premium(spark, folder, AS_OF).collect()}
    want = {}
    for own in set(group.values()):
        numbers = {policies[p] for p, g in group.items() if g == own}
        sites = defaultdict(list)
        for r in sheet:
            if key(r.policy_number) in numbers and r.location_id is not None:
                sites[r.location_id].append(r.contents)
        greatest = [max((c for c in all_ if c is not None), default=None) for all_ in sites.values()]
        premium = [gross[n] for n in numbers if gross.get(n) is not None]
        total = [c for c in greatest if c is not None]
        want[own] = (sum(g == own for g in group.values()), len(sites), sum(total) if total else None, sum(premium) if premium else None)
    found = {r.group_id: tuple(r)[1:] for r in jobs.client_group_exposure(spark, folder, AS_OF).collect()}
    assert found == want


def test_a_long_chain_and_a_common_name_make_one_group_each(spark):
    policies = [(i, f"P{i}", None, None, None, None, None) for i in range(1000, 2400)]
    names = [(2 * i + end, i + end, f"Client {i} ") for i in range(1000, 1999) for end in (0, 1)]
    names += [(9000 + i, i, "COMMON" if i % 2 else "common  ") for i in range(2000, 2399)] + [(1, 1, "Client 1500"), (2, 2399, "  "), (3, 2399, None)]
    found = Counter(r.group_id for r in client_groups(sources_from_rows(spark, {"policies": policies, "insured_names": names})).collect())
    assert found == {1000: 1000, 2000: 399, 2399: 1}


def test_equal_keys_are_linked_without_listing_pairs(spark):
    rows = spark.range(5000).selectExpr("id", "id % 3 = 0 as name")
    links = links_of_equal(rows, ["name"], "id")
    assert links.count() < 10_000
    assert Counter(r.root for r in connected_components(links).collect()).most_common()[0][1] == 3333


def test_cover_is_counted_day_by_day(spark):
    rng, policies = random.Random(1), []
    for i in range(400):
        start = d("2025-01-01") + dt.timedelta(days=rng.randint(0, 60), hours=rng.choice([0, 9]))
        end = start + dt.timedelta(days=rng.choice([-3, 0, 1, 5, 20]))
        policies.append((i, rng.choice(["a", "A ", "b"]) + str(i % 90), rng.choice([start] * 9 + [None]), rng.choice([end] * 9 + [None]), None, None, None))
    cover = defaultdict(Counter)
    for _, number, start, end, *_ in policies:
        if start and end:
            cover[key(number)].update(start.date() + dt.timedelta(days=n) for n in range((end.date() - start.date()).days + 1))
    want = set()
    for number, days in cover.items():
        kinds, day = [], min(days, default=None)
        while days and day <= max(days):
            kinds.append((day, "gap" if not days[day] else "overlap" if days[day] > 1 else None))
            day += dt.timedelta(days=1)
        first = 0
        for n, (day, kind) in enumerate(kinds):
            if n + 1 == len(kinds) or kinds[n + 1][1] != kind:
                if kind:
                    want.add((number, kind, kinds[first][0], day, n + 1 - first))
                first = n + 1
    found = [tuple(r) for r in cover_gaps(sources_from_rows(spark, {"policies": policies})).collect()]
    assert len(found) == len(want) > 50 and set(found) == want


def test_each_reversal_cancels_the_latest_open_entry(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["A", "a ", "B"]), d("2025-01-01") + dt.timedelta(days=rng.randint(0, 6)), d("2025-02-01") + dt.timedelta(days=rng.randint(0, 3)),
         rng.choice(["BUS", "bus", None]), "premium", money(rng.choice([5, -5, -5, 7, -7, 0, None])))
        for _ in range(600)
    ]
    clean = [(key(n), booked, loaded, s and key(s), t, a) for n, booked, loaded, s, t, a in rows if a]
    still_open, want = sorted((r for r in clean if r[5] > 0), key=lambda r: (r[1], r[2])), Counter()
    for n, booked, loaded, s, t, a in sorted((r for r in clean if r[5] < 0), key=lambda r: (r[1], r[2])):
        fitting = [r for r in still_open if (r[0], r[3], r[4], r[5]) == (n, s, t, -a) and r[1] <= booked]
        if fitting:
            still_open.remove(fitting[-1])
        want[n, s, t, a, booked, loaded, *(fitting[-1][1:3] if fitting else (None, None))] += 1
    found = Counter(tuple(r) for r in ledger_reversals(sources_from_rows(spark, {"premium_ledger": rows})).collect())
    assert found == want and any(r[6] is None for r in want)


def test_every_level_counts_a_location_once(spark, extract):
    folder, sheet = extract
    want = defaultdict(dict)
    for r in sheet:
        for size in range(6) if r.location_id is not None else ():
            for dims in combinations(CUBE_DIMENSIONS, size):
                own = want[(",".join(dims), *(r[c] if c in dims else None for c in CUBE_DIMENSIONS))]
                own[r.location_id] = max((c for c in (own.get(r.location_id), r.contents) if c is not None), default=None)
    want = {k: (len(v), sum(c for c in v.values() if c is not None) if any(c is not None for c in v.values()) else None) for k, v in want.items()}
    rows = jobs.exposure_cube(spark, folder, AS_OF).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in rows} == want and len(rows) == len(want)


def plain_totals(sheet):
    found = {}
    for name in {r["product"] for r in sheet}:
        own = [r for r in sheet if r["product"] == name]
        sites, numbers = defaultdict(lambda: None), {}
        for r in own:
            if r.location_id is not None:
                sites[r.location_id] = max((c for c in (sites[r.location_id], r.contents) if c is not None), default=None)
            numbers[key(r.policy_number)] = (r.gross_policy_premium, r.net_policy_premium)
        total = [[v for v in values if v is not None] for values in (sites.values(), *zip(*numbers.values()))]
        found[name] = (len(own), len(numbers), len(sites), *(sum(t) if t else None for t in total))
    return found


def test_month_end_of_two_systems(spark, data_root, tmp_path):
    whole, policy, premium = f"{data_root}/sf0.001", tmp_path / "policy", tmp_path / "premium"
    for folder in (policy, premium):
        folder.mkdir()
    for name in os.listdir(whole):
        place = premium if name.startswith(("premium_ledger", "policy_register")) else policy
        os.symlink(f"{whole}/{name}", place / name)
    sheet = jobs.rate_sheet(spark, whole, AS_OF).collect()
    totals = jobs.month_end_close(spark, str(policy), AS_OF, str(premium)).collect()
    assert {r["product"]: tuple(r)[2:] for r in totals} == plain_totals(sheet)
    assert {r.as_of for r in totals} == {AS_OF}


@pytest.mark.parametrize("step", ["write_ledger", "rate_sheet", "control_totals", "publish"])
def test_a_stopped_month_end_leaves_the_earlier_one(spark, data_root, tmp_path, monkeypatch, step):
    src, root = read_sources(spark, f"{data_root}/odd"), str(tmp_path)
    totals = close_month(src, AS_OF, root).collect()
    sheet = read_closed(spark, root, AS_OF, "sheet").collect()

    def stop(*args, **more):
        raise InterruptedError

    changed = src.with_tables(premium_ledger=src.premium_ledger.limit(0))
    with monkeypatch.context() as patch:
        patch.setattr(month_end, step, stop)
        with pytest.raises(InterruptedError):
            close_month(changed, AS_OF, root)
    assert read_closed(spark, root, AS_OF, "totals").collect() == totals
    assert read_closed(spark, root, AS_OF, "sheet").collect() == sheet
    if step == "publish":
        assert {r.gross_premium for r in close_month(changed, AS_OF, root).collect()} == {None}
        with pytest.raises(ValueError):
            read_closed(spark, root, dt.date(2025, 12, 1), "sheet")


def test_a_failed_delivery_leaves_the_earlier_sheet(spark, tmp_path):
    root = str(tmp_path / "sheets")
    where = sinks.deliver_sheet(spark.range(3), AS_OF, root)
    with pytest.raises(Exception, match="stopped"):
        sinks.deliver_sheet(spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) as id"), AS_OF, root)
    assert spark.read.parquet(where).count() == 3
    # A run that stopped between the two moves is put right by the next one.
    (tmp_path / "sheets/_replaced").mkdir()
    os.rename(where, f"{root}/_replaced/{AS_OF}-1")
    sinks.restore_month(spark, AS_OF, root)
    assert spark.read.parquet(where).count() == 3


def test_one_account_aggregates_only_its_own_attributes(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.001")
    from exposure.plans.accounts import account_sources
    from pyspark.sql import functions as F

    number = src.policies.join(src.risk_locations, "policy_id").first().policy_number
    own = account_sources(src, F.lit(number.upper() + " "))
    sites = {r.location_id for r in own.risk_locations.collect()}
    assert {r.instance_id for r in own.location_properties.collect()} <= sites
    assert 0 < own.location_properties.count() < src.location_properties.count()
    assert all(own.table(t).columns == src.table(t).columns for t in ("addresses", "location_properties", "deductibles", "risk_locations"))


def test_a_missing_column_is_named(spark, tmp_path):
    spark.createDataFrame([("A", 1)], "policy_number string, policy_id long").write.parquet(f"{tmp_path}/policies.parquet")
    with pytest.raises(ValueError, match="effective_date"):
        read_sources(spark, str(tmp_path)).policies
