"""The table-extraction stream: restarts, repeated files and batch cuts do not
change what it stores."""

import datetime as dt

from table_rows import rows

from tablewright.operators.webtables import extract_tables
from tablewright.streaming.batches import file_stream
from tablewright.streaming.tables_stream import extract_tables_stream, read_tables_store

SCHEMA = (
    "snapshot_id long, url string, fetched_at timestamp_ntz, ingested_at timestamp_ntz, "
    "http_status int, content_type string, html string"
)
T0 = dt.datetime(2024, 1, 1)


def _page(i):
    return f"<title>p{i}</title><table><tr><th>a<th>b<tr><td>{i}<td>x{i}</table><table><tr><td>{i * 2}</td></tr></table>"


def _snapshots(spark, ids, status=200):
    data = [(i, f"u{i % 3}", T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i), status, "text/html", _page(i)) for i in ids]
    return spark.createDataFrame(data, SCHEMA)


def test_stream_with_restart_and_redelivered_file_equals_batch(spark, scratch):
    landing, store, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    first = _snapshots(spark, range(0, 5))
    second = _snapshots(spark, range(5, 9)).unionByName(_snapshots(spark, [9], status=500))
    first.coalesce(1).write.mode("append").parquet(landing)
    extract_tables_stream(file_stream(spark, landing, first.schema, 1), store, cp)
    # more files arrive, one of them a copy of an earlier file; the stream restarts
    second.coalesce(1).write.mode("append").parquet(landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    extract_tables_stream(file_stream(spark, landing, first.schema, 1), store, cp)

    stored = read_tables_store(spark, store)
    every = first.unionByName(second).where("http_status = 200")
    expect = extract_tables(every)
    assert stored.count() == 18
    assert rows(stored.select("snapshot_id", "table_idx", "rows")) == rows(expect.select("snapshot_id", "table_idx", "rows"))


def test_a_file_that_lands_twice_in_one_batch_is_stored_once(spark, scratch):
    landing, store, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    pages = _snapshots(spark, range(4))
    for _ in range(2):
        pages.coalesce(1).write.mode("append").parquet(landing)
    extract_tables_stream(file_stream(spark, landing, pages.schema), store, cp)
    assert rows(read_tables_store(spark, store).select("snapshot_id", "table_idx")) == rows(extract_tables(pages).select("snapshot_id", "table_idx"))


EVENT_SCHEMA = (
    "event_id long, run_id long, dag_id string, task_id string, try_number int, state string, "
    "logged_at timestamp_ntz, received_at timestamp_ntz, hostname string, message string"
)


def _event(i, run, task, tryn, state, minute, delay=0):
    t = T0 + dt.timedelta(minutes=minute)
    return (i, run, "etl", task, tryn, state, t, t + dt.timedelta(minutes=delay), "h", None)


def test_alert_stream_across_restart_equals_batch_outbox(spark, scratch):
    from tablewright.operators.alerts import notification_outbox
    from tablewright.streaming.alerts_stream import read_outbox, streaming_alerts

    # made-up run log, delivered in two parts
    first = [
        _event(1, 1, "extract_ranking", 1, "up_for_retry", 0),
        _event(2, 1, "load", 1, "running", 5),
        _event(3, 2, "load", 1, "failed", 10),
    ]
    second = [
        _event(2, 1, "load", 1, "running", 5),  # redelivered
        _event(4, 1, "load", 1, "success", 6),
        _event(5, 2, "extract_standings", 1, "up_for_retry", 1, delay=120),  # arrives late
        _event(3, 2, "load", 1, "failed", 10),  # redelivered
    ]
    landing, outbox, cp = f"{scratch}/landing", f"{scratch}/outbox", f"{scratch}/cp"
    a = spark.createDataFrame(first, EVENT_SCHEMA)
    b = spark.createDataFrame(second, EVENT_SCHEMA)
    a.coalesce(1).write.mode("append").parquet(landing)
    streaming_alerts(file_stream(spark, landing, a.schema), outbox, cp)
    b.coalesce(1).write.mode("append").parquet(landing)
    streaming_alerts(file_stream(spark, landing, a.schema), outbox, cp)

    got = read_outbox(spark, outbox)
    want = notification_outbox(a.unionByName(b))
    assert rows(got.select(*want.columns)) == rows(want)
    assert sorted(r.kind for r in got.collect()) == ["failure", "load_failure", "retry", "retry", "success"]
