"""The alert rules written as plain SQL over ``task_events`` and ``dag_runs``.

They state what each rule returns in the simplest way, as a cross-check of the
DataFrame rules in :mod:`tablewright.operators.alerts`.  The dialect is DuckDB's
(``DISTINCT ON``, ``printf``), with the tables registered under their own
names; the notice wording is the same as the DataFrame rules'.
"""

# one row per event_id (copies of an event are whole-row equal)
_EVENTS = "ev AS (SELECT DISTINCT ON (event_id) * FROM task_events)"

# the final event of each task in each run
_FINALS = """finals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, task_id ORDER BY logged_at DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY run_id, task_id) AS n_events
    FROM ev) WHERE rn = 1)"""

_RETRIES = """retries AS (
  SELECT run_id, task_id, try_number AS attempt, logged_at AS at,
         'Daily web-table ETL' AS subject,
         printf('Task %s is being retried; attempts so far: %s', task_id, coalesce(CAST(try_number AS VARCHAR), 'unknown')) AS message
  FROM ev WHERE state = 'up_for_retry' AND task_id IN ('extract_standings', 'extract_ranking'))"""

_OUTCOMES = """outcomes AS (
  SELECT run_id, dag_id,
         CASE WHEN state = 'success' THEN 'success' ELSE 'failure' END AS outcome,
         logged_at AS at, 'Daily web-table ETL' AS subject,
         CASE WHEN state = 'success' THEN printf('Run %d finished: the warehouse table was updated', run_id)
              ELSE printf('Run %d failed: the warehouse table was not updated', run_id) END AS message
  FROM finals WHERE task_id = 'load' AND state IN ('success', 'failed', 'upstream_failed'))"""

_LOAD_FAILURES = """load_failures AS (
  SELECT run_id, try_number AS attempts, logged_at AS at, 'Daily web-table ETL' AS subject,
         printf('Task %s failed after %s attempts; the warehouse table was not updated', 'load', coalesce(CAST(try_number AS VARCHAR), 'unknown')) AS message
  FROM finals WHERE task_id = 'load' AND state = 'failed')"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


TASK_FINAL_STATES_SQL = _with(_EVENTS, _FINALS) + (
    "SELECT run_id, task_id, state, try_number, logged_at AS at, n_events FROM finals"
)

TASK_ATTEMPTS_SQL = _with(_EVENTS) + """SELECT run_id, task_id, max(try_number) AS attempts,
       count(*) FILTER (WHERE state = 'up_for_retry') AS retries,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ev GROUP BY run_id, task_id HAVING count(try_number) > 0"""

RETRY_ALERTS_SQL = _with(_EVENTS, _RETRIES) + "SELECT * FROM retries"

LOAD_FAILURE_ALERTS_SQL = _with(_EVENTS, _FINALS, _LOAD_FAILURES) + "SELECT * FROM load_failures"

RUN_OUTCOMES_SQL = _with(_EVENTS, _FINALS, _OUTCOMES) + "SELECT * FROM outcomes"

NOTIFICATION_OUTBOX_SQL = _with(_EVENTS, _FINALS, _RETRIES, _OUTCOMES, _LOAD_FAILURES) + """
SELECT run_id, 'retry' AS kind, task_id, attempt, "at", subject, message FROM retries
UNION ALL
SELECT run_id, 'load_failure', 'load', attempts, "at", subject, message FROM load_failures
UNION ALL
SELECT run_id, outcome, NULL, NULL, "at", subject, message FROM outcomes"""

OUTBOX_DELIVERY_STATE_SQL = f"""SELECT o.run_id, o.kind, o.task_id, o.attempt, o."at",
       count(*) FILTER (WHERE d.status = 'sent') > 0 AS sent,
       min(d.sent_at) FILTER (WHERE d.status = 'sent') AS first_sent_at,
       count(d.delivery_id) AS n_tries,
       count(*) FILTER (WHERE d.status = 'sent') AS n_sent
FROM (SELECT run_id, kind, task_id, attempt, min("at") AS "at" FROM ({NOTIFICATION_OUTBOX_SQL}) GROUP BY ALL) o
LEFT JOIN notice_deliveries d
  ON d.run_id IS NOT DISTINCT FROM o.run_id AND d.kind IS NOT DISTINCT FROM o.kind
 AND d.task_id IS NOT DISTINCT FROM o.task_id AND d.attempt IS NOT DISTINCT FROM o.attempt
GROUP BY ALL"""

UNFINISHED_RUNS_SQL = _with(_EVENTS, _FINALS, _OUTCOMES) + """,
last_event AS (
  SELECT run_id, task_id AS last_task, state AS last_state, n_events FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY run_id) AS n_events
    FROM ev) WHERE rn = 1)
SELECT r.run_id, r.dag_id, r.logical_date, l.last_task, l.last_state, coalesce(l.n_events, 0) AS n_events
FROM dag_runs r LEFT JOIN last_event l USING (run_id)
WHERE r.run_id NOT IN (SELECT run_id FROM outcomes)"""

DUPLICATE_EVENTS_SQL = """SELECT event_id, any_value(run_id) AS run_id, any_value(task_id) AS task_id,
       any_value(state) AS state, count(*) AS n_copies
FROM task_events GROUP BY event_id HAVING count(*) > 1"""

LATE_EVENTS_SQL = _with(_EVENTS) + """SELECT event_id, run_id, task_id, state,
       CAST(floor(date_diff('microsecond', logged_at, received_at) / 1000000) AS BIGINT) AS lag_seconds
FROM ev WHERE date_diff('microsecond', logged_at, received_at) > CAST(3600 AS BIGINT) * 1000000"""

DAILY_RUN_SUMMARY_SQL = _with(_EVENTS, _FINALS, _RETRIES, _OUTCOMES) + """SELECT r.dag_id, r.logical_date,
       count(*) AS n_runs,
       count(*) FILTER (WHERE o.outcome = 'success') AS n_success,
       count(*) FILTER (WHERE o.outcome = 'failure') AS n_failure,
       count(*) FILTER (WHERE o.outcome IS NULL) AS n_open,
       coalesce(sum(n.n), 0) AS n_retry_alerts
FROM dag_runs r
LEFT JOIN outcomes o USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM retries GROUP BY run_id) n USING (run_id)
GROUP BY r.dag_id, r.logical_date"""

RETRY_BUDGET_EXHAUSTED_SQL = _with(_EVENTS, _FINALS) + """SELECT f.run_id, f.task_id, f.try_number AS tries,
       coalesce((SELECT list(DISTINCT m.message ORDER BY m.message) FROM ev m
                 WHERE m.run_id = f.run_id AND m.task_id = f.task_id AND m.message IS NOT NULL), []) AS messages
FROM finals f WHERE f.state = 'failed'"""

ALERT_SQL = {
    "task_final_states": TASK_FINAL_STATES_SQL,
    "task_attempts": TASK_ATTEMPTS_SQL,
    "retry_alerts": RETRY_ALERTS_SQL,
    "load_failure_alerts": LOAD_FAILURE_ALERTS_SQL,
    "run_outcomes": RUN_OUTCOMES_SQL,
    "notification_outbox": NOTIFICATION_OUTBOX_SQL,
    "outbox_delivery_state": OUTBOX_DELIVERY_STATE_SQL,
    "unfinished_runs": UNFINISHED_RUNS_SQL,
    "duplicate_events": DUPLICATE_EVENTS_SQL,
    "late_events": LATE_EVENTS_SQL,
    "daily_run_summary": DAILY_RUN_SUMMARY_SQL,
    "retry_budget_exhausted": RETRY_BUDGET_EXHAUSTED_SQL,
}
