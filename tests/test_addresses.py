"""Pairs of similar addresses against a comparison of all pairs.  The streets are made up."""

import itertools
import os
import random
import re

import pytest

from builders import sources_from_rows
from exposure.operators import addresses
from exposure.operators.addresses import located_sites, similar_addresses
from exposure.sources.tables import read_sources


def runs(street):
    return {street[i : i + 3] for i in range(max(len(street) - 2, 1))}


def all_pairs(sites, least):
    """``sites`` are (street, city, postal code, country)."""
    def order(site):
        return [(v is not None, v or "") for v in site[:3]]

    pairs = {}
    for a, b in itertools.combinations(sorted(sites, key=order), 2):
        near = any(a[i] is not None and a[i] == b[i] for i in (1, 2))
        if a[3] == b[3] and near and re.sub("[^0-9]", "", a[0]) == re.sub("[^0-9]", "", b[0]):
            share = len(runs(a[0]) & runs(b[0])) / len(runs(a[0]) | runs(b[0]))
            if share >= least:
                pairs[(a[3], *a[:3], *b[:3])] = share
    return pairs


def found(src, least):
    rows = [tuple(r) for r in similar_addresses(src, least).collect()]
    assert len(rows) == len({r[:7] for r in rows})
    return {r[:7]: r[7] for r in rows}


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_misspelt_streets_are_found(spark, least):
    rng = random.Random(5)
    streets = ["12 Harbour Street", "12 Harbor Street", "12  harbour street ", "12 Harbour St.", "1 2 Harbour Street", "21 Harbour Street",
               "Old Mill", "Old Mill Lane", "Olé Mill", "a", "ab", "A", "7", "77", " ", "", None, "12 Harbour Street, Rear Building"]
    rows = [
        (n, rng.choice(streets), None, rng.choice(["York", "york ", "Hull", None]), None, rng.choice(["12345", "12345-6789", "54321", None]), rng.choice(["US", "us", None]))
        for n in range(300)
    ]
    src = sources_from_rows(spark, {"addresses": rows})
    sites = {tuple(r)[1:] for r in located_sites(src).collect()}
    want = all_pairs(sites, least)
    assert found(src, least) == want and len(want) > 20


@pytest.mark.parametrize("compared", [0, 3])
def test_crowded_places_give_the_same_pairs(spark, monkeypatch, compared):
    monkeypatch.setattr(addresses, "ALL_COMPARED", compared)
    test_misspelt_streets_are_found(spark, 0.6)
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(40)]
    rows = [(n, f"12 {name[:cut]}{rng.choice('xyz')}{name[cut:]} street", None, "York", None, None, "US") for n, (name, cut) in enumerate(itertools.product(names, (2, 7)))]
    src = sources_from_rows(spark, {"addresses": rows})
    sites = {tuple(r)[1:] for r in located_sites(src).collect()}
    assert found(src, 0.6) == all_pairs(sites, 0.6)


def test_few_sites_meet_by_their_number_alone(spark):
    # Two hundred made-up streets in one city, all with the same number and the word "street".
    rng = random.Random(7)
    streets = ["1234 " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) + " street" for _ in range(200)]
    src = sources_from_rows(spark, {"addresses": [(n, street, None, "York", None, None, "US") for n, street in enumerate(streets)]})
    meeting = addresses.meeting_sites(located_sites(src).drop("location_id"), 0.6)
    assert set(meeting.columns) == {*addresses.SITE, "size", "marks", "meeting"}
    met = [row["count"] for row in meeting.groupBy("meeting").count().collect()]
    assert sum(n * (n - 1) // 2 for n in met) < 2_000


def test_given_addresses_and_none(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "odd"))
    sites = {tuple(r)[1:] for r in located_sites(src).collect()}
    assert found(src, 0.2) == all_pairs(sites, 0.2)
    assert found(sources_from_rows(spark, {}), 0.6) == {}
    with pytest.raises(ValueError):
        similar_addresses(src, 0)
