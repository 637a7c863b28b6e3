from __future__ import annotations

import random

from tallyhouse.operators.windows import count_strictly_below
from tallyhouse.plans.reports import rank_within


def _rows():
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        # One hot group holds most rows; a NULL group and a small group too.
        g = "hot" if i % 10 < 7 else (None if i % 10 == 7 else f"g{i % 3}")
        v = None if i % 97 == 0 else float(rng.randint(0, 200))  # many ties
        rows.append((i, g, v))
    return rows


def test_count_strictly_below_matches_brute_force(spark):
    rows = [r for r in _rows() if r[2] is not None]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    for buckets in (1, 7, 40):
        got = {r.id: r.n for r in count_strictly_below(df, "v", "n", descending=True, groups=["g"],
                                                       buckets=buckets).collect()}
        for i, g, v in rows:
            assert got[i] == sum(1 for _, g2, v2 in rows if g2 == g and v2 > v)
        got = {r.id: r.n for r in count_strictly_below(df, "v", "n", buckets=buckets).collect()}
        for i, _, v in rows[:200]:
            assert got[i] == sum(1 for _, _, v2 in rows if v2 < v)


def test_rank_within_puts_nulls_last(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.id: r.rank for r in rank_within(df, "g", "v", "rank").collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        same = [v2 for _, g2, v2 in rows if g2 == g]
        if v is None:
            want = 1 + sum(1 for v2 in same if v2 is not None)
        else:
            want = 1 + sum(1 for v2 in same if v2 is not None and v2 > v)
        assert got[i] == want


def test_close_intervals_matches_brute_force(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tallyhouse.operators.windows import close_intervals, tie_order

    rng = random.Random(9)
    rows = []
    for i in range(2000):
        # Most versions belong to one hot key; some starts repeat or are NULL.
        key = "HOT" if i % 4 else f"K{i % 13}"
        start = None if i % 53 == 0 else dt.date(2010, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        rows.append((i, key, start))
    df = spark.createDataFrame(rows, "id long, k string, start date")
    order = tie_order(df, [F.col("start").asc_nulls_first()], skip=["start", "k"])
    for buckets in (1, 9, 50):
        got = {r.id: r.end for r in close_intervals(df, ["k"], "start", order, "end",
                                                    buckets=buckets).collect()}
        by_key = {}
        for i, k, s in rows:
            by_key.setdefault(k, []).append((s is not None, s or dt.date.min, i))
        want = {}
        for versions in by_key.values():
            versions.sort()
            for pos, (_, _, i) in enumerate(versions):
                nxt = versions[pos + 1] if pos + 1 < len(versions) else None
                want[i] = None if nxt is None or not nxt[0] else nxt[1] - dt.timedelta(days=1)
        assert got == want
