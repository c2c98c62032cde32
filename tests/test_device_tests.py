"""The two mobile-against-desktop rank tests on prepared autumn orders,
against brute-force versions: samples from SQL over the same tables, and the
Mann-Whitney U with mid-ranks, tie and continuity corrections in plain Python."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest

from kestrel.plans import tickets
from tests.conftest import data_dir
from tests.duck import run_sql

_SINGLE_DEVICE = f"""WITH {tickets._PREPARED_CTE},
fall AS (SELECT * FROM prep WHERE season = 'autumn'),
users AS (SELECT user_id, min(device_type_canonical) AS device FROM fall GROUP BY user_id
          HAVING count(DISTINCT device_type_canonical) = 1
             AND min(device_type_canonical) IN ('mobile', 'desktop')),
orders AS (SELECT a.*, u.device FROM fall a JOIN users u USING (user_id))"""

ORDERS_SQL = _SINGLE_DEVICE + """
SELECT device, count(*) AS v FROM orders GROUP BY user_id, device"""

GAPS_SQL = _SINGLE_DEVICE + """,
lagged AS (SELECT device, created_ts_msk,
                  lag(created_ts_msk) OVER (PARTITION BY user_id ORDER BY created_ts_msk, order_id) AS prev
           FROM orders)
SELECT device, (epoch_us(created_ts_msk) - epoch_us(prev)) / 3.6e9 AS v FROM lagged WHERE prev IS NOT NULL"""


def _mann_whitney_greater(a: list[float], b: list[float]):
    pooled = sorted([(v, 0) for v in a] + [(v, 1) for v in b])
    ranks, ties, i = {}, 0.0, 0
    while i < len(pooled):
        j = i
        while j < len(pooled) and pooled[j][0] == pooled[i][0]:
            j += 1
        ranks[pooled[i][0]] = (i + 1 + j) / 2.0
        t = j - i
        ties += t ** 3 - t
        i = j
    n_a, n_b = len(a), len(b)
    u = sum(ranks[v] for v in a) - n_a * (n_a + 1) / 2.0
    n = n_a + n_b
    sigma = math.sqrt(n_a * n_b / 12.0 * ((n + 1) - ties / (n * (n - 1))))
    z = (u - n_a * n_b / 2.0 - 0.5) / sigma
    return u, 1.0 - NormalDist().cdf(z)


@pytest.mark.parametrize("query,sql", [(tickets.ticket_device_order_test, ORDERS_SQL),
                                       (tickets.ticket_device_gap_test, GAPS_SQL)],
                         ids=["orders_per_user", "gap_hours"])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_device_rank_test_matches_brute_force(spark, query, sql, folder):
    root = f"{data_dir()}/{folder}"
    rows = query(spark, root).collect()
    assert len(rows) == 1
    got = rows[0]
    _, sample = run_sql(root, sql)
    a = [float(v) for d, v in sample if d == "mobile"]
    b = [float(v) for d, v in sample if d == "desktop"]
    assert (got["n_a"], got["n_b"]) == (len(a), len(b))
    u, p = _mann_whitney_greater(a, b)
    assert got["u_statistic"] == pytest.approx(u, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
    assert got["reject"] == (p < 0.05)
    for name, sample_values in (("shapiro_p_a", a), ("shapiro_p_b", b)):
        if len(sample_values) < 3:
            assert got[name] is None
        else:
            assert 0.0 <= got[name] <= 1.0
