"""Gaps between a user's orders over made-up orders, most of them by one user."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

from kestrel.operators.sequence import frequent
from kestrel.plans.tickets import order_gaps


def _orders(spark):
    rnd, start = random.Random(5), datetime(2025, 6, 1)
    users = ["busy"] * 600 + [None] * 100 + [f"u{i % 300}" for i in range(900)]
    times = [start + timedelta(minutes=rnd.randrange(0, 60 * 24 * 30, 30)) if rnd.random() > 0.03 else None for _ in users]
    rows = [(k, user, ts and ts.date(), ts) for k, (user, ts) in enumerate(zip(users, times))]
    rnd.shuffle(rows)
    return rows, spark.createDataFrame(rows, "order_id long, user_id string, created_dt_msk date, created_ts_msk timestamp_ntz")


def test_gaps_of_large_and_small_users_match_brute_force(spark):
    rows, orders = _orders(spark)
    want, last = {}, {}
    for order, user, day, ts in sorted(rows, key=lambda r: (r[3] is not None, r[3] or datetime.min, r[0])):
        before_day, before = last.get(user, (None, None))
        want[order] = (user, before and (ts - before).total_seconds() / 3600, before and (day - before_day).days)
        last[user] = (day, ts)
    got = order_gaps(orders).collect()
    assert len(got) == len(rows)
    assert {r.order_id: (r.user_id, r.hours_since_prev, r.days_since_prev_calc) for r in got} == want


def test_only_large_users_are_split_by_day(spark):
    _, orders = _orders(spark)
    large = {r.user_id for r in orders.where(frequent(orders, "user_id")).select("user_id").distinct().collect()}
    assert {"busy", None} <= large and len(large) < 150
    plan = order_gaps(orders)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Window \[lag\(.*\], \[user_id#\d+\], \[created_ts_msk", plan)


def test_no_orders_have_no_gaps(spark):
    _, orders = _orders(spark)
    assert order_gaps(orders.limit(0)).collect() == []
