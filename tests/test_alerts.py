"""Alert rules over a run log, against hand-checked expectations."""

import datetime as dt

from tablewright.operators import alerts as A

SCHEMA = (
    "event_id long, run_id long, dag_id string, task_id string, try_number int, state string, "
    "logged_at timestamp_ntz, received_at timestamp_ntz, hostname string, message string"
)
T0 = dt.datetime(2024, 3, 1, 6, 0)


def _log(spark, events):
    data = []
    for i, (run, task, tryn, state, minute) in enumerate(events):
        t = T0 + dt.timedelta(minutes=minute)
        data.append((i + 1, run, "etl", task, tryn, state, t, t + dt.timedelta(seconds=5), "h", None))
    return spark.createDataFrame(data, SCHEMA)


def _events(spark):
    log = _log(
        spark,
        [
            # run 1: one ranking retry, then everything succeeds
            (1, "extract_ranking", 1, "running", 0),
            (1, "extract_ranking", 1, "up_for_retry", 1),
            (1, "extract_ranking", 2, "success", 3),
            (1, "extract_standings", 1, "success", 1),
            (1, "load", 1, "success", 5),
            # run 2: the load fails after two retries
            (2, "extract_standings", 1, "success", 60),
            (2, "load", 1, "up_for_retry", 61),
            (2, "load", 2, "up_for_retry", 62),
            (2, "load", 3, "failed", 63),
            # run 3: an extractor fails, the load fails upstream
            (3, "extract_standings", 1, "up_for_retry", 120),
            (3, "extract_standings", 2, "failed", 121),
            (3, "load", None, "upstream_failed", 122),
            # run 4: the load is still running
            (4, "load", 1, "running", 180),
        ],
    )
    # a redelivered event is an exact copy of its row
    return log.unionByName(log.where("event_id = 2"))


def test_final_states_and_attempts(spark):
    ev = _events(spark)
    finals = {(r.run_id, r.task_id): (r.state, r.try_number) for r in A.task_final_states(ev).collect()}
    assert finals[(1, "extract_ranking")] == ("success", 2)
    assert finals[(2, "load")] == ("failed", 3)
    assert finals[(3, "load")] == ("upstream_failed", None)
    att = {(r.run_id, r.task_id): (r.attempts, r.retries) for r in A.task_attempts(ev).collect()}
    assert att[(1, "extract_ranking")] == (2, 1)
    assert att[(2, "load")] == (3, 2)
    assert (3, "load") not in att


def test_retry_and_failure_alerts(spark):
    ev = _events(spark)
    retries = sorted((r.run_id, r.task_id, r.attempt) for r in A.retry_alerts(ev).collect())
    assert retries == [(1, "extract_ranking", 1), (3, "extract_standings", 1)]
    fails = [(r.run_id, r.attempts) for r in A.load_failure_alerts(ev).collect()]
    assert fails == [(2, 3)]
    outcomes = sorted((r.run_id, r.outcome) for r in A.run_outcomes(ev).collect())
    assert outcomes == [(1, "success"), (2, "failure"), (3, "failure")]


def test_outbox_is_the_union_of_all_notices(spark):
    ev = _events(spark)
    kinds = sorted((r.run_id, r.kind) for r in A.notification_outbox(ev).collect())
    n = A.retry_alerts(ev).count() + A.load_failure_alerts(ev).count() + A.run_outcomes(ev).count()
    assert len(kinds) == n
    assert set(A.notification_outbox(ev).columns) == set(A.OUTBOX_COLUMNS)
