"""Running aggregates and the as-of lookup against brute-force answers."""

import datetime as dt
import random

from tablewright.operators.asof import asof_versions
from tablewright.operators.prefix import running_max_before, running_sum

T0 = dt.datetime(2024, 1, 1)


def _times(n, seed):
    rnd = random.Random(seed)
    return [T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 6)) for _ in range(n)]


def test_running_max_before_on_a_hot_key_spanning_days(spark, many_parts):
    rnd = random.Random(1)
    ts = _times(400, 2)
    # key "hot" holds most rows; equal times must not see each other
    data = [("hot" if i % 4 else f"k{i % 7}", t, rnd.randrange(100)) for i, t in enumerate(ts)]
    df = spark.createDataFrame(data, "key string, t timestamp_ntz, v int")
    got = {(r.key, r.t, r.v, r.m) for r in running_max_before(df, "key", "t", "v", "m").collect()}
    want = set()
    for k, t, v in data:
        prior = [w for k2, t2, w in data if k2 == k and t2 < t]
        want.add((k, t, v, max(prior) if prior else None))
    assert got == want


def test_running_sum_crosses_partitions(spark, many_parts):
    data = [("a" if i % 5 else "b", i, i % 3) for i in range(250)]
    df = spark.createDataFrame(data, "key string, o long, v int")
    got = {(r.key, r.o): r.s for r in running_sum(df, "key", "o", "v", "s").collect()}
    for k, o, _ in data:
        assert got[(k, o)] == sum(v for k2, o2, v in data if k2 == k and o2 <= o)


def test_asof_versions_matches_brute_force(spark):
    left = [(i, t) for i, t in enumerate(_times(120, 3))]
    right = [(1000 + i, t) for i, t in enumerate(_times(40, 4))]
    right.append((2000, left[5][1]))  # a right version at exactly a left time counts
    ldf = spark.createDataFrame(left, "snapshot_id long, fetched_at timestamp_ntz")
    rdf = spark.createDataFrame(right, "snapshot_id long, fetched_at timestamp_ntz")
    got = {r.snapshot_id: (r.asof_id, r.asof_time) for r in asof_versions(ldf, rdf).collect()}
    assert len(got) == len(left)
    for i, t in left:
        cands = [(t2, j) for j, t2 in right if t2 <= t]
        best = max(cands) if cands else None
        assert got[i] == ((best[1], best[0]) if best else (None, None))


def test_asof_versions_across_many_sorted_partitions(spark):
    # keep the sort's partitions apart so answers must carry over partition edges
    conf = spark.conf
    old = (conf.get("spark.sql.adaptive.coalescePartitions.enabled"), conf.get("spark.sql.shuffle.partitions"))
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conf.set("spark.sql.shuffle.partitions", "8")
    try:
        rnd = random.Random(11)
        left = [(i, T0 + dt.timedelta(minutes=rnd.randrange(0, 3000))) for i in range(300)]
        # right versions are rare, so most partitions hold none of them
        right = [(5000 + i, T0 + dt.timedelta(minutes=rnd.randrange(0, 3000))) for i in range(6)]
        right += [(6000, right[0][1]), (6001, right[0][1])]  # versions sharing a time
        ldf = spark.createDataFrame(left, "snapshot_id long, fetched_at timestamp_ntz")
        rdf = spark.createDataFrame(right, "snapshot_id long, fetched_at timestamp_ntz")
        got = {r.snapshot_id: (r.asof_id, r.asof_time) for r in asof_versions(ldf, rdf).collect()}
    finally:
        conf.set("spark.sql.adaptive.coalescePartitions.enabled", old[0])
        conf.set("spark.sql.shuffle.partitions", old[1])
    for i, t in left:
        cands = [(t2, j) for j, t2 in right if t2 <= t]
        best = max(cands) if cands else None
        assert got[i] == ((best[1], best[0]) if best else (None, None))
