"""Reader and company analyses on small tables made up for the test."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from kestrel.plans import reading, startups
from tests import reference_math as ref

COLUMNS = ["row_no", "company_id", *startups.COMPANY_COLUMNS, *startups.ROUND_COLUMNS]


def _export(spark, rows):
    from kestrel.sources.tables import SCHEMAS
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], SCHEMAS["company_rounds"])


def test_reading_time_city_test_brute_force(spark, tables_dir):
    got = reading.reading_time_city_test(spark, f"{tables_dir}/sf0.01").collect()[0]
    rows = pq.read_table(f"{tables_dir}/sf0.01/reader_hours.parquet").to_pandas().sort_values("row_no")
    first = rows.drop_duplicates("puid").dropna(subset=["hours"])
    a, b = (first.loc[first.city == c, "hours"].to_numpy() for c in ("Severograd", "Yuzhnograd"))
    dof = len(a) + len(b) - 2
    pooled = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / dof
    t = (a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b)))
    assert (got.n_a, got.n_b) == (len(a), len(b))
    assert got.t_statistic == pytest.approx(t, rel=1e-9)
    assert got.p_value == pytest.approx(ref.t_sf(t, dof), rel=1e-7)


def test_split_takes_first_values_and_each_round_once(spark):
    export = _export(spark, [
        {"row_no": 2, "company_id": 1, "name": "late", "status": "closed"},
        {"row_no": 1, "company_id": 1, "name": "early", "funding_round_id": 7, "round_company_id": 1, "raised_amount": 5.0},
        {"row_no": 3, "company_id": 2, "funding_round_id": 7, "round_company_id": 1, "raised_amount": 5.0},
        {"row_no": 4, "funding_round_id": 8, "round_company_id": 1},
        {"row_no": 5, "funding_round_id": 9, "round_company_id": 99, "raised_amount": 1.0}])
    rounds = startups.rounds_of(export)
    got = {r.company_id: r for r in startups.with_round_figures(startups.companies_of(export), rounds).collect()}
    assert rounds.count() == 3
    assert (got[1].name, got[1].status, got[1].rounds, got[1].raised) == ("early", "closed", 2, 5.0)
    assert (got[2].name, got[2].rounds, got[2].raised) == (None, 0, None)


def test_written_split_and_report(spark, tables_dir, tmp_path):
    before = spark.conf.get("kestrel.output.dir")
    spark.conf.set("kestrel.output.dir", str(tmp_path))
    try:
        figures = startups.company_rounds_split(spark, f"{tables_dir}/odd").collect()
    finally:
        spark.conf.set("kestrel.output.dir", before)
    run = next((tmp_path / "company_rounds_split").iterdir())
    read = lambda name: pq.read_table(run / name).to_pandas()
    companies, rounds, report = read("companies"), read("rounds"), read("report").iloc[0]
    assert len(companies) == len(figures) == companies.company_id.nunique()
    assert report["rounds"] == len(rounds)
    assert report["rounds_without_company"] == (~rounds.round_company_id.isin(companies.company_id)).sum()
