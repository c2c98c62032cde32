"""Restaurant analyses on a small venue table built here, with repeated
venues, missing values and a district without chains, against pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from kestrel.plans.venues import chain_share, clean_venues, segment_profile, top_chains, venue_mix

# made-up venues for the test
ROWS = [
    (1, "cafe north", "main st 1", "cafe", "central", 1, 40, 4.5, "medium", 800.0),
    (2, "Cafe North", "Main St 1", "cafe", "central", 1, 60, 4.0, "medium", 900.0),
    (3, "cafe north", "side st 2", "cafe", "east", 1, 20, None, "low", 500.0),
    (4, "pizza hub", "ring rd 5", "pizzeria", "east", 1, 80, 3.5, "high", None),
    (5, "pizza hub", "ring rd 9", "pizzeria", "west", 1, 50, 4.2, "high", 1500.0),
    (6, "lonely bar", "dock 3", "bar", "west", 0, None, 4.9, "very high", 2500.0),
    (7, "tea room", "park 1", "cafe", "north", 0, 12, 4.1, None, 300.0),
]
SCHEMA = ("id long, name string, address string, category string, district string, chain int, "
          "seats int, rating double, price string, avg_bill double")


@pytest.fixture()
def venues(spark):
    return clean_venues(spark.createDataFrame(ROWS, SCHEMA))


def test_clean_keeps_first_per_normalised_name_and_address(venues):
    ids = sorted(r["id"] for r in venues.collect())
    assert ids == [1, 3, 4, 5, 6, 7]


def test_venue_mix_counts_and_shares(venues):
    got = {(r["dimension"], r["value"]): (r["venues"], r["share"]) for r in venue_mix(venues, "east").collect()}
    assert got[("category", "cafe")] == (3, pytest.approx(3 / 6))
    assert got[("district", "west")] == (2, pytest.approx(2 / 6))
    assert got[("category in east", "pizzeria")] == (1, pytest.approx(1 / 2))


def test_chain_share_overall_and_by_category(venues):
    got = {r["category"]: r for r in chain_share(venues).collect()}
    assert (got[None]["chain"], got[None]["independent"], got[None]["venues"]) == (4, 2, 6)
    assert got["bar"]["chain_percent"] == 0.0
    assert got["cafe"]["chain_percent"] == pytest.approx(200 / 3)


def test_top_chains_and_their_category_mix(venues):
    rows = top_chains(venues, k=1).collect()
    names = [(r["name"], r["outlets"]) for r in rows if r["name"] is not None]
    assert names == [("Cafe North", 2)]
    mix = {r["category"]: r["outlets"] for r in rows if r["name"] is None}
    assert mix == {"cafe": 1}


def test_segment_profile_matches_pandas(venues):
    pdf = pd.DataFrame([r.asDict() for r in venues.collect()])
    got = {(r["dimension"], r["value"], r["measure"]): (r["mean"], r["median"])
           for r in segment_profile(venues).collect()}
    expected = {}
    for dim, measure in (("category", "seats"), ("category", "rating"), ("price", "rating"),
                         ("district", "avg_bill")):
        grouped = pdf.dropna(subset=[measure]).groupby(dim, dropna=False)[measure]
        for value, series in grouped:
            key = (dim, None if pd.isna(value) else value, measure)
            expected[key] = (series.mean(), series.median())
    assert set(got) == set(expected)
    for key, (mean, median) in expected.items():
        assert got[key][0] == pytest.approx(mean)
        assert got[key][1] == pytest.approx(median)
