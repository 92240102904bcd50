"""Days without a load, and agreement of two rankings, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pandas as pd

from tablewright.operators.agreement import rank_agreement
from tablewright.operators.gaps import load_gaps


def test_gaps_and_loaded_days_cover_each_span(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 2, 20)
    runs = [(i, f"flow{i % 4}", start + dt.timedelta(days=rng.randint(0, 40), hours=i % 24)) for i in range(90)] + [(900, "single", start)]
    outcomes = [(i, rng.choice(["success", "failure"])) for i, _, _ in runs if i % 5]
    found = load_gaps(
        spark.createDataFrame(runs, "run_id long, dag_id string, logical_date timestamp_ntz"), spark.createDataFrame(outcomes, "run_id long, outcome string")
    ).collect()
    state = dict(outcomes)
    expected = set()
    for flow in {r[1] for r in runs}:
        own = [(i, day.date()) for i, f, day in runs if f == flow]
        day, last, gap = min(d for _, d in own), max(d for _, d in own), []
        while day <= last + dt.timedelta(days=1):
            loaded = day > last or any(state.get(i) == "success" for i, d in own if d == day)
            if loaded and gap:
                inside = [i for i, d in own if d in gap]
                expected.add((flow, gap[0], gap[-1], len(gap), len(inside), sum(state.get(i) == "failure" for i in inside)))
            gap = [] if loaded else [*gap, day]
            day += dt.timedelta(days=1)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert ("single", start.date(), start.date(), 1, 1, int(state.get(900) == "failure")) in expected or state.get(900) == "success"


def test_agreement_equals_the_correlation_of_mean_ranks(spark):
    rng = np.random.default_rng(6)
    rows = [(g, float(rng.integers(1, 9)) / 2, int(rng.integers(0, 7))) for g in range(5) for _ in range(4 + 20 * g)]
    rows += [(10, 1.0, 9), (10, 2.0, 5), (10, 3.0, 1), (11, 1.0, 1), (11, 2.0, 5), (12, 3.0, 3), (13, 1.0, 4), (13, 1.0, 5), (14, 1.0, 4), (14, 2.0, 4)]
    found = {r.g: (r.n_rows, r.agreement) for r in rank_agreement(spark.createDataFrame(rows, "g int, rank double, points int"), "g", "rank", "points").collect()}
    assert [found[g][1] for g in (10, 11, 12, 13, 14)] == [1.0, -1.0, None, None, None]
    for g, own in pd.DataFrame(rows, columns=["g", "rank", "points"]).groupby("g"):
        assert found[g][0] == len(own)
        if g < 10:
            expected = np.corrcoef(own["rank"].rank(), own["points"].rank(ascending=False))[0, 1]
            assert abs(found[g][1] - expected) < 1e-6
