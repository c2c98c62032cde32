"""The seven-day purchase conversion readout against a brute-force version:
visitor and buyer counts from SQL over the same cohort, and the pooled
two-proportion z-test worked out in plain Python."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest

from kestrel.plans import webshop
from tests.conftest import data_dir
from tests.duck import run_sql

COUNTS_SQL = f"""WITH {webshop._COHORT_CTE}
SELECT "group", count(DISTINCT user_id) AS visitors,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_id END) AS buyers
FROM win GROUP BY "group" ORDER BY "group" """


def _expected(counts: dict[str, tuple[int, int]]):
    (va, ba), (vb, bb) = counts.get("A", (0, 0)), counts.get("B", (0, 0))
    ra = ba / va if va else None
    rb = bb / vb if vb else None
    lift = (rb - ra) * 100.0 / ra if ra and rb is not None else None
    pooled = (ba + bb) / (va + vb) if va + vb else None
    if va and vb and pooled is not None and 0 < pooled < 1:
        z = (ra - rb) / math.sqrt(pooled * (1 - pooled) * (1 / va + 1 / vb))
        p = NormalDist().cdf(z)
    else:
        z = p = None
    return lift, z, p


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_conversion_matches_brute_force(spark, folder):
    root = f"{data_dir()}/{folder}"
    got = {r["group"]: r for r in webshop.ab_conversion_test(spark, root).collect()}
    _, rows = run_sql(root, COUNTS_SQL)
    counts = {g: (v, b) for g, v, b in rows}
    assert set(got) == set(counts)
    lift, z, p = _expected(counts)
    for arm, (visitors, buyers) in counts.items():
        row = got[arm]
        assert (row["visitors"], row["buyers"]) == (visitors, buyers)
        assert row["rate"] == pytest.approx(buyers / visitors)
        for name, want in (("lift_percent", lift), ("z_statistic", z), ("p_value", p)):
            if want is None:
                assert row[name] is None, name
            else:
                assert row[name] == pytest.approx(want, rel=1e-6, abs=1e-12), name
        assert row["reject"] == (None if p is None else p < 0.05)
