import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from footfall import frames
from footfall.incremental import event_log, tables
from footfall.incremental.event_log import EventLog
from footfall.incremental.snapshots import RfmSnapshots
from footfall.incremental.tables import BatchTable, KeyedTable
from footfall.incremental.views import FraudView, SessionView, UserRfmView
from footfall.operators.fraud import suspicious_users
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.files import Store
from footfall.sources.schema import MissingColumnsError
from tests.support import (
    PRICED_EVENTS_SCHEMA,
    timestamp_at,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)


def pairs(spark, *rows):
    return make_df(spark, rows, "key int, value string")


def test_batch_table_ignores_incomplete_and_replayed_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        table.read()
    table.write(9, pairs(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.write(10, spark.range(1).select(raise_error("lost").cast("int")))
    pairs(spark, (2, "remains")).write.mode("overwrite").parquet(
        str(tmp_path / "batch=10")
    )
    (tmp_path / "batch=10" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "a", 9)]

    table.write(10, pairs(spark, (2, "b")))
    table.write(9, pairs(spark, (1, "again")))
    assert collect_sorted_rows(BatchTable(spark, str(tmp_path)).read()) == [
        (1, "a", 9),
        (2, "b", 10),
    ]


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(0, pairs(spark, (1, "a"), (1, "b"), (2, "c")))
    table.upsert(1, pairs(spark, (1, "d"), (3, "e")))
    table.upsert(2, pairs(spark, (3, "f"), (3, "g")))
    table.upsert(1, pairs(spark, (2, "replayed")))
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "c"), (3, "f"), (3, "g")]
    assert collect_sorted_rows(
        table.lookup(pairs(spark, (1, None), (2, None), (4, None)))
    ) == [(1, "d"), (2, "c")]


def test_table_compacts_changes_and_deletes_only_its_own_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_BATCHES", 1)
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        0, pairs(spark, (0, "0"), (7, "kept"))
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(1, 7):
        table.upsert(batch_id, pairs(spark, (batch_id % 2, str(batch_id))))
    assert collect_sorted_rows(table.read()) == [(0, "6"), (1, "5"), (7, "kept")]
    batch_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
    )
    assert batch_dirs == [
        "changes/batch=5",
        "snapshots/batch=0",
        "snapshots/batch=4",
        "snapshots/batch=6",
    ]


@pytest.mark.parametrize("change_batches", [0, 1, 16])
def test_update_deletes_and_reinserts_keys(
    spark, tmp_path, monkeypatch, change_batches
):
    monkeypatch.setattr(tables, "MAX_CHANGE_BATCHES", change_batches)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    affected_keys = pairs(spark, (1, None), (2, None))
    table.replace(0, pairs(spark, (1, "a"), (2, "b"), (7, "kept")))
    for batch_id, rows in enumerate([[(1, None)], [(1, None)], [(2, "b")]], 1):
        table.update(batch_id, table.lookup(affected_keys), pairs(spark, *rows))
        assert collect_sorted_rows(table.read()) == [*rows, (7, "kept")]


def test_session_view_writes_only_changed_sessions(spark, tmp_path):
    history = [timestamp_at(days=day) for day in range(50)] + [
        timestamp_at(days=49, minutes=50)
    ]
    new_session_ts = timestamp_at(days=60)
    session_merge_ts = timestamp_at(days=49, minutes=25)
    late_event_ts = timestamp_at(days=48, hours=5)
    view = SessionView(spark, str(tmp_path))
    ingested_rows = []
    for batch_id, timestamps in enumerate(
        [history, [new_session_ts], [session_merge_ts], [late_event_ts]]
    ):
        rows = [(1, "view", ts) for ts in timestamps]
        view.take(batch_id, make_df(spark, rows))
        ingested_rows += rows
        assert collect_sorted_rows(
            view.read().drop("earlier_sessions")
        ) == collect_sorted_rows(aggregate_sessions(make_df(spark, ingested_rows)))
    changes_df = spark.read.parquet(str(tmp_path / "sessions_by_id" / "changes"))
    assert collect_sorted_rows(changes_df.groupBy("batch").count()) == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]
    assert collect_sorted_rows(
        changes_df.filter(tables.TOMBSTONE_COLUMN), "batch", "session_id"
    ) == [(2, "1_52")]


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_log_deduplicates_events_keeping_first_batch(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", filter_words)
    original, late, different_price, invalid = [
        (1, "view", timestamp_at(days=days), price)
        for days, price in [(0, 1.0), (-90, 1.0), (0, 2.0), (0, None)]
    ]
    batches = [
        make_df(spark, rows, PRICED_EVENTS_SCHEMA)
        for rows in (
            [original, original],
            [original, late, invalid],
            [late, different_price],
            [original],
        )
    ]
    log = EventLog(spark, str(tmp_path), batches[0].schema)
    log.append({0: batches[0]})
    log.append(dict(enumerate(batches)))
    log.append({2: batches[2]})
    assert collect_sorted_rows(log.read()) == [
        (*late, 1),
        (*original, 0),
        (*different_price, 2),
    ]


def test_deduplication_filters_stored_fingerprints_before_shuffle(
    spark, tmp_path, as_if_large
):
    events = make_df(
        spark,
        [(user_id, "view", timestamp_at(days=user_id), 1.0) for user_id in range(90)],
        PRICED_EVENTS_SCHEMA,
    )
    log = EventLog(spark, str(tmp_path), events.schema)
    log.append({0: events.filter("user_id > 0")})
    new_events = log.unseen(log.fingerprinted(events, "The test"))
    plan_above_scan, scan_plan = get_executed_plan(new_events).split("FileScan")
    assert (
        "struct<timestamp:timestamp_ntz,_event_0:bigint,_event_1:bigint>" in scan_plan
    )
    assert (
        re.findall("Exchange|BroadcastHashJoin", plan_above_scan)[-1]
        == "BroadcastHashJoin"
    )
    assert collect_sorted_rows(new_events, "user_id") == [(0,)]


def test_log_compaction_preserves_results_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_log, "MAX_LOOSE_BATCHES", 2)
    rows = [
        (user_id, "view", timestamp_at(days=40 * (user_id % 2)), 1.0)
        for user_id in range(6)
    ]
    batches = [
        make_df(spark, rows[: batch_id + 2], PRICED_EVENTS_SCHEMA)
        for batch_id in range(5)
    ]
    EventLog(spark, str(tmp_path), batches[0].schema).append({0: batches[0]})
    log = EventLog(spark, str(tmp_path), batches[0].schema)
    for batch_id, events in enumerate(batches):
        log.append({batch_id: events})
        log.tidy()

    reopened_log = EventLog(spark, str(tmp_path), batches[0].schema)
    view = UserRfmView(spark, str(tmp_path / "views"))
    assert collect_sorted_rows(reopened_log.read()) == [
        (*row, max(row[0] - 1, 0)) for row in rows
    ]
    assert sorted(map(len, reopened_log.table.files_by_month().values())) == [1, 2]
    assert reopened_log.table.superseded() == [f"file:{tmp_path}/batch=0"]
    reopened_log.feed(view)
    assert (
        collect_sorted_rows(view.read(), "status")
        == [("new",)] * 4 + [("unchanged",)] * 2
    )


def test_compaction_is_atomic_and_skips_large_files(spark, tmp_path, monkeypatch):
    batches = [
        make_df(spark, [(user_id, "view", timestamp_at(), 1.0)], PRICED_EVENTS_SCHEMA)
        for user_id in range(3)
    ]
    log = EventLog(spark, str(tmp_path), batches[0].schema)
    log.append(dict(enumerate(batches[:2])))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "mark_complete", lambda *_: 1 / 0)
        log.table.compact()

    log = EventLog(spark, str(tmp_path), batches[0].schema)
    assert log.table.loose_batches() == [0, 1]
    log.table.compact()
    (compacted_file,) = log.read().inputFiles()
    log.append({2: batches[2]})
    log.table.compact(target_file_bytes=1)
    assert compacted_file in log.read().inputFiles() and collect_sorted_rows(
        log.read(), "user_id", "batch"
    ) == [(0, 0), (1, 1), (2, 2)]


def test_fraud_flags_update_when_price_threshold_changes(spark, tmp_path):
    def make_view_events(first_user_id, count, price, hour=12):
        return [
            (user_id, "view", timestamp_at(hours=hour), price)
            for user_id in range(first_user_id, first_user_id + count)
        ]

    history = (
        make_view_events(1, 1, 100.0)
        + make_view_events(2, 1, 52.0)
        + make_view_events(3, 1, 30.0)
        + make_view_events(4, 1, 1.0, 3)
        + make_view_events(10, 80, 1.0)
    )
    view = FraudView(spark, str(tmp_path))
    ingested_rows = []
    flagged_by_batch = []
    for batch_id, rows in enumerate(
        [
            history,
            make_view_events(4, 6, 1.0),
            make_view_events(100, 400, 1.0),
            make_view_events(900, 200, 40.0),
        ]
    ):
        view.take(batch_id, make_df(spark, rows, PRICED_EVENTS_SCHEMA))
        ingested_rows += rows
        flagged_by_batch.append(collect_sorted_rows(view.read()))
        assert flagged_by_batch[-1] == collect_sorted_rows(
            suspicious_users(make_df(spark, ingested_rows, PRICED_EVENTS_SCHEMA))
        )
    assert [[row[0] for row in rows] for rows in flagged_by_batch] == [
        [1, 4],
        [1, 2],
        [1, 2, 3],
        [1],
    ]
    assert sorted(
        path.name for path in tmp_path.glob("suspicious_users/snapshots/*")
    ) == ["batch=0", "batch=2"]


def test_backfill_rewrites_snapshots_affected_by_new_events(spark, tmp_path):
    events = make_df(
        spark,
        [(1, "view", timestamp_at(days=day), 1.0) for day in (5, 35, 50, 100)],
        PRICED_EVENTS_SCHEMA,
    )
    incremental_snapshots = RfmSnapshots(spark, str(tmp_path / "grown"))
    fresh_snapshots = RfmSnapshots(spark, str(tmp_path / "fresh"))
    incremental_snapshots.backfill(events.filter("timestamp < '2024-02-10'"))
    assert (
        incremental_snapshots.backfill(events) == fresh_snapshots.backfill(events)[1:]
    )
    assert collect_sorted_rows(incremental_snapshots.read()) == collect_sorted_rows(
        fresh_snapshots.read()
    )


def test_log_rejects_missing_columns_and_out_of_order_batches(spark, tmp_path):
    events = make_df(spark, [(1, "view", timestamp_at(), 1.0)], PRICED_EVENTS_SCHEMA)
    log = EventLog(spark, str(tmp_path), events.schema)
    log.append({5: events})
    with pytest.raises(MissingColumnsError, match="Batch 6 .*user_id"):
        log.append({6: events.drop("user_id")})
    with pytest.raises(ValueError, match="too late"):
        log.append({4: events})
    assert log.read().count() == 1


def test_backfill_resumes_after_interruption_and_can_recompute_one_snapshot(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, "view", timestamp_at(days=30), 1.0),
        (1, "view", timestamp_at(days=60), 2.0),
        (2, "view", timestamp_at(days=31), 4.0),
    ]
    events = make_df(spark, rows, PRICED_EVENTS_SCHEMA)
    snapshots = RfmSnapshots(spark, str(tmp_path))
    february, march, april = (date(2024, month, 1) for month in (2, 3, 4))

    def fail_march_commit(store, path, original_mark_complete=Store.mark_complete):
        if path.endswith(str(march)):
            raise InterruptedError
        original_mark_complete(store, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "mark_complete", fail_march_commit)
        snapshots.backfill(events)
    assert snapshots.dates() == [february, april]
    assert snapshots.backfill(events) == [march]
    assert snapshots.backfill(events) == []
    assert snapshots.backfill(events, redo=(april,)) == [april]
    assert collect_sorted_rows(snapshots.read()) == [
        (february, 1, 1, 1, 1),
        (march, 1, 30, 1, 1),
        (march, 2, 29, 1, 4),
        (april, 1, 31, 2, 3),
        (april, 2, 60, 1, 4),
    ]


def test_compaction_neither_shuffles_nor_sorts(spark, tmp_path, stored_plans):
    rows = [
        (user_id, "view", timestamp_at(days=40 * (user_id % 2)), 1.0)
        for user_id in range(4)
    ]
    batches = [
        make_df(spark, batch_rows, PRICED_EVENTS_SCHEMA)
        for batch_rows in (rows[:2], rows[2:])
    ]
    log = EventLog(spark, str(tmp_path), batches[0].schema)
    log.append(dict(enumerate(batches)))
    stored_plans.clear()
    log.table.compact()
    compaction_plans = [plan for plan in stored_plans if "FileScan" in plan]
    assert compaction_plans and not re.search(
        "Exchange|Sort ", "".join(compaction_plans)
    )
    assert list(map(len, log.table.files_by_month().values())) == [1, 1]
    assert collect_sorted_rows(log.read()) == [(*row, row[0] // 2) for row in rows]


def test_initial_load_compares_full_rows_only_for_candidate_duplicates(
    spark, tmp_path, stored_plans
):
    rows = [(user_id, "view", timestamp_at(), -0.0) for user_id in range(3)]
    history = make_df(spark, [*rows, rows[0]], PRICED_EVENTS_SCHEMA)
    log = EventLog(spark, str(tmp_path), history.schema)
    log.append({0: history})
    _, plan_below_shuffle = re.split(
        r"Exchange hashpartitioning\(user_id", "".join(stored_plans)
    )
    assert "LeftSemi" in plan_below_shuffle.split("Scan")[0]
    log.append({1: history})
    assert collect_sorted_rows(log.read()) == [(*row, 0) for row in rows]


def test_log_computes_fingerprints_after_shuffle_and_compresses_with_zstd(
    spark, tmp_path, stored_plans
):
    batches = [
        make_df(spark, [(user_id, "view", timestamp_at(), 1.0)], PRICED_EVENTS_SCHEMA)
        for user_id in range(2)
    ]
    log = EventLog(spark, str(tmp_path), batches[0].schema)
    for batch_id, events in enumerate(batches):
        log.append({batch_id: events})
        assert "AS _event_0" in stored_plans[-1].split("Exchange")[0]
    assert [path.endswith(".zstd.parquet") for path in log.read().inputFiles()] == [
        True,
        True,
    ]
