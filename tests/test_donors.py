"""Donor leaderboards: ties, ranks and the row count of the top-k."""

from __future__ import annotations

from kestrel.plans.donors import region_leaders, top_donors


def test_top_donors_orders_ties_by_id(spark):
    rows = [(7, 3), (2, 5), (9, 5), (4, 0), (1, 3), (3, 1)]
    df = spark.createDataFrame(rows, "donor_id long, confirmed_donations long")
    got = [tuple(r) for r in top_donors(df, k=4).collect()]
    assert got == [(1, 2, 5), (2, 9, 5), (3, 1, 3), (4, 7, 3)]
    assert top_donors(df, k=10).count() == len(rows)


def test_region_leaders_counts_null_region_as_a_group(spark):
    rows = [(1, "north"), (2, None), (3, None), (4, "south"), (5, "north"), (6, None)]
    df = spark.createDataFrame(rows, "donor_id long, region string")
    got = [tuple(r) for r in region_leaders(df, k=2).collect()]
    assert got == [(1, None, 3), (2, "north", 2)]
