"""Check that incremental and streaming jobs match batch results regardless of batching or interruptions."""

import itertools
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.incremental.event_log import EventLog
from footfall.incremental.views import FraudView, FunnelView, VolumeView
from footfall.plans import deliveries, streams
from footfall.plans.deliveries_sql import MONTHS_OF_MERGED_EVENTS
from footfall.sources.files import Store
from footfall.sources.tables import read_event_stream, read_table
from footfall.streaming.events import start_event_stream
from tests.jobs import JOBS_WITH_SQL
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    collect_sorted_rows,
    write_files,
)

STREAMED_TABLES = {
    streams.stream_clean_events: "event_deliveries",
    streams.stream_price_alerts: "event_deliveries",
    streams.stream_sessions: "shop_events",
    streams.stream_funnel: "shop_events",
    streams.stream_hourly_volume: "shop_events",
    streams.stream_fraud_flags: "shop_events",
    streams.stream_cluster_assignment: "shop_events",
}


@pytest.fixture
def stop_in_every_write_of(monkeypatch):
    """Fail each write of a given batch once, after its data files are written but before its completion marker."""
    failed_paths = set()
    original_mark_complete = Store.mark_complete

    def inject_failure(batch_id):
        def fail_first_attempt(store, path):
            if path.endswith(f"batch={batch_id}") and path not in failed_paths:
                failed_paths.add(path)
                raise InterruptedError("stopped by the test")
            original_mark_complete(store, path)

        monkeypatch.setattr(Store, "mark_complete", fail_first_attempt)
        return failed_paths

    return inject_failure


def retry_until_complete(job, *args):
    for attempt in itertools.count():
        try:
            return job(*args)
        except (InterruptedError, StreamingQueryException) as error:
            assert "stopped by the test" in str(error) and attempt < 10


def deliver_files_incrementally(source_dir, target_dir, table, files):
    """Split ``table`` randomly into ``files`` Parquet files, writing one per iteration.

    Copy ``shop_events`` in full first, unless it is the table being split.
    """
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    (target_dir / f"{table}.parquet").mkdir(parents=True)
    if table != "shop_events":
        shutil.copyfile(
            f"{source_dir}/shop_events.parquet", target_dir / "shop_events.parquet"
        )
    for file_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(rows)), files)
    ):
        pq.write_table(rows.take(row_indices), target_dir / "arriving")
        (target_dir / "arriving").rename(
            target_dir / f"{table}.parquet" / f"{file_index}.parquet"
        )
        yield file_index


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_events_and_restarts(
    spark, small_dir, tmp_path, stop_in_every_write_of, job
):
    failed_paths = stop_in_every_write_of(1)
    for _ in deliver_files_incrementally(
        small_dir, tmp_path / "data", STREAMED_TABLES[job], files=3
    ):
        result = retry_until_complete(
            job, spark, str(tmp_path / "data"), str(tmp_path / "store")
        )
    assert failed_paths
    assert_matches_sql(result, JOBS_WITH_SQL[job], small_dir)


def test_price_alerts_reuse_initial_baseline(spark, awkward_dir, small_dir, tmp_path):
    input_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    next(
        deliver_files_incrementally(awkward_dir, input_dir, "event_deliveries", files=1)
    )
    initial_alerts = collect_sorted_rows(
        streams.stream_price_alerts(spark, str(input_dir), store_dir)
    )
    shutil.copyfile(
        f"{small_dir}/shop_events.parquet", input_dir / "shop_events.parquet"
    )
    shutil.copyfile(
        f"{awkward_dir}/event_deliveries.parquet",
        input_dir / "event_deliveries.parquet" / "again.parquet",
    )
    assert (
        collect_sorted_rows(
            streams.stream_price_alerts(spark, str(input_dir), store_dir)
        )
        == initial_alerts
        != []
    )


def test_single_stream_updates_multiple_views(spark, small_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    files = deliver_files_incrementally(
        small_dir, tmp_path / "data", "shop_events", files=2
    )
    next(files)
    stream = read_event_stream(spark, str(tmp_path / "data"), "shop_events")
    event_log = EventLog(spark, f"{store_dir}/events", stream.schema)
    funnel_view = FunnelView(spark, store_dir)
    volume_view = VolumeView(spark, store_dir)
    query = start_event_stream(
        stream, event_log, [funnel_view, volume_view], store_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        initial_viewer_count = funnel_view.read().first().users
        next(files)
        query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < initial_viewer_count < funnel_view.read().first().users
    assert_matches_sql(
        funnel_view.read(), JOBS_WITH_SQL[streams.stream_funnel], small_dir
    )
    assert (
        volume_view.read().groupBy().sum("events").first()[0]
        == event_log.read().count()
    )

    backfilled_view = FraudView(spark, store_dir)
    start_event_stream(
        stream, event_log, [backfilled_view], store_dir
    ).awaitTermination()
    assert_matches_sql(
        backfilled_view.read(), JOBS_WITH_SQL[streams.stream_fraud_flags], small_dir
    )


def test_incremental_jobs_recover_and_are_idempotent_in_shared_store(
    spark, awkward_dir, tmp_path, stop_in_every_write_of
):
    failed_paths = stop_in_every_write_of(2)
    for job in (
        deliveries.merge_deliveries,
        deliveries.upsert_user_rfm,
        deliveries.resessionize_late_events,
        deliveries.retention_refresh,
    ):
        retry_until_complete(job, spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)), JOBS_WITH_SQL[job], awkward_dir
        )
    assert len(failed_paths) == 5


@pytest.mark.parametrize(
    "first_seen", ["latest deliveries", "half of each delivery", "half of the history"]
)
def test_late_and_appended_input_matches_full_recompute(
    spark, small_dir, tmp_path, first_seen
):
    history, delivered = (
        pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("shop_events", "event_deliveries")
    )
    if first_seen == "latest deliveries":
        delivered = delivered.filter(pc.month(pc.field("delivered_on")) == 2)
    elif first_seen == "half of each delivery":
        delivered = delivered[::2]
    else:
        history = history[::2]
    pq.write_table(history, tmp_path / "shop_events.parquet")
    pq.write_table(delivered, tmp_path / "event_deliveries.parquet")
    deliveries.merge_deliveries(
        spark, str(tmp_path), store_dir := str(tmp_path / "store")
    )
    for job in (deliveries.merge_deliveries, deliveries.upsert_user_rfm):
        assert_matches_sql(
            job(spark, small_dir, store_dir), JOBS_WITH_SQL[job], small_dir
        )


def test_compaction_preserves_events_and_is_idempotent(spark, data_dir, tmp_path):
    monthly_stats = deliveries.compact_event_log(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        monthly_stats.drop("files_before", "files_after"),
        MONTHS_OF_MERGED_EVENTS,
        data_dir,
    )
    file_counts = collect_sorted_rows(monthly_stats, "files_before", "files_after")
    assert max(file_counts)[0] > 1 and {
        files_after for _, files_after in file_counts
    } == {1}
    assert len(list(tmp_path.glob("*/events/**/event_month=*/*.parquet"))) == len(
        file_counts
    )
    assert set(
        collect_sorted_rows(
            deliveries.compact_event_log(spark, data_dir, str(tmp_path)), "files_before"
        )
    ) == {(1,)}
    merged = deliveries.merge_deliveries(spark, data_dir, str(tmp_path))
    assert_matches_sql(merged, JOBS_WITH_SQL[deliveries.merge_deliveries], data_dir)


@pytest.mark.parametrize("partition", ["delivered_on", "region"])
def test_streaming_partitioned_table_matches_unpartitioned_result(
    spark, small_dir, tmp_path, partition
):
    delivered = read_table(spark, small_dir, "event_deliveries").selectExpr(
        "*", "day(delivered_on) AS region"
    )
    delivered.write.partitionBy(partition).parquet(
        str(tmp_path / "event_deliveries.parquet")
    )
    result = streams.stream_clean_events(spark, str(tmp_path))
    assert_matches_sql(result, JOBS_WITH_SQL[streams.stream_clean_events], small_dir)


def test_ingestion_includes_paths_spark_treats_as_hidden(spark, tmp_path):
    paths = ["shop/_old/d.csv", "web/.c.csv", "web/_b.csv", "web/a.csv"]
    for new_paths in (paths[3:], paths[:3]):
        input_dir = write_files(
            tmp_path / "in",
            dict.fromkeys(
                new_paths, f"user_id,event_type,timestamp\n1,view,{timestamp_at()}"
            ),
        )
        manifest = streams.ingest_exports(spark, input_dir, str(tmp_path / "store"))
    assert collect_sorted_rows(manifest) == [(path, True, 1, 0) for path in paths]


def test_ingestion_loads_each_file_exactly_once(
    spark, tmp_path, stop_in_every_write_of
):
    # Synthetic exports with deliberately invalid records.
    first_batch = {
        "a b.csv": 'user_id,event_type,Event_Time\n1,"vi\new",2024-01-01 00:00:00\nguest,view,2024-01-01 00:00:00\n'
    }
    second_batch = {
        "day=2/b.csv": "timestamp,price,event_type,user_id\n"
        + "2024-01-01T02:00:00+01:00,free,cart,2\n" * 2,
        "c.csv": "visitor,event_type,record\n3,view,x\n",
        "d.csv": "user_id,event_type,timestamp\n",
        "e.csv.tmp": "user_id,event_type,timestamp\n5,view,2024-01-01 00:00:00\n",
    }
    failed_paths = stop_in_every_write_of(1)
    store_dir = tmp_path / "store"
    for files in (first_batch, second_batch, {}):
        manifest = retry_until_complete(
            streams.ingest_exports,
            spark,
            write_files(tmp_path / "in", files),
            str(store_dir),
        )
    assert len(failed_paths) == 4
    assert collect_sorted_rows(manifest) == [
        ("a b.csv", True, 1, 1),
        ("c.csv", False, 0, 1),
        ("d.csv", True, 0, 0),
        ("day=2/b.csv", True, 2, 0),
    ]
    tables_dir = store_dir / "exports_stream"
    events = collect_sorted_rows(
        spark.read.parquet(str(tables_dir / "events")),
        "user_id",
        "event_type",
        "timestamp",
        "price",
    )
    assert events == [
        (1, "vi\new", timestamp_at(), None),
        *[(2, "cart", timestamp_at(hours=1), None)] * 2,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tables_dir / "rejected")), "file_path", "record"
    ) == [
        (
            "a b.csv",
            '{"event_type":"view","timestamp":"2024-01-01 00:00:00","user_id":"guest"}',
        ),
        ("c.csv", '{"event_type":"view","record":"x","visitor":"3"}'),
    ]
