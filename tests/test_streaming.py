"""Tests that streaming jobs match batch results across micro-batch boundaries, redeliveries and a crash."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from sensorloom.plans.demand.history import parse_demand
from sensorloom.plans.drives import sql as drives_sql
from sensorloom.plans.drives.live import land_drive_reports, maintain_life_labels
from sensorloom.plans.motion.live import window_motion_stream
from sensorloom.plans.records import sql as records_sql
from sensorloom.plans.records.queries import stream_device_shards
from sensorloom.plans.records.routing import route_dead_letters, shard_by_device
from sensorloom.plans.trips import sql as trips_sql
from sensorloom.plans.trips.live_counts import count_trips_live, publish_closed_hours
from sensorloom.streaming.feeds import Feed
from sensorloom.streaming.redeliveries import SequenceNumberStore
from sensorloom.streaming.subscribers import Outbox, maintain_registry
from tests.building import create_df
from tests.comparing import assert_matches_sql, fetch_sql_rows, to_sorted_tuples
from tests.streams import write_stream_files, make_output_paths, run_with_crash


def test_hourly_trip_counts(spark, rough_tables, tmp_path):
    source_dir = write_stream_files(rough_tables, "trips", tmp_path / "source")
    counts_df = run_with_crash(
        source_dir,
        lambda source: count_trips_live(
            spark, source, rough_tables, f"{tmp_path}/counts"
        ),
    )
    assert_matches_sql(counts_df, rough_tables, trips_sql.TRIPS_PER_HOUR_AND_ZIP)


def test_closed_hours(spark, rough_tables, tmp_path):
    source_dir = write_stream_files(rough_tables, "trips", tmp_path / "source")
    closed_df = run_with_crash(
        source_dir,
        lambda source: publish_closed_hours(spark, source, f"{tmp_path}/closed"),
    )
    assert_matches_sql(closed_df, rough_tables, trips_sql.CLOSED_STATION_HOURS)

    source = Feed(source_dir, f"{tmp_path}/unbroken", files_per_batch=1)
    closed_df = publish_closed_hours(spark, source, f"{tmp_path}/closed-again")
    assert (
        spark.read.parquet(source.state_folder("open_hours"))
        .join(closed_df, ["from_station_id", "start_time"])
        .isEmpty()
    )


def test_late_trips_do_not_update_closed_hours(spark, tmp_path, caplog):
    caplog.set_level("INFO", "sensorloom")
    source_dir = tmp_path / "source"
    hour = datetime(2018, 3, 11, 2)
    source_dir.mkdir()
    first_trip = (1, hour, hour + timedelta(minutes=5))
    later_trip = (2, hour + timedelta(days=3), hour + timedelta(days=3))
    for batch_id, trips in enumerate([[first_trip, later_trip], [first_trip]]):
        trips_df = create_df(
            spark,
            "from_station_id bigint, start_time timestamp_ntz, end_time timestamp_ntz",
            trips,
        )
        pq.write_table(trips_df.toArrow(), source_dir / f"{batch_id}.parquet")
        closed_df = publish_closed_hours(
            spark, Feed(str(source_dir), f"{tmp_path}/checkpoint"), f"{tmp_path}/closed"
        )
        assert to_sorted_tuples(closed_df) == [(1, hour, 1)]
    assert "Batch 1: 1 late trips" in caplog.text


def test_landed_drive_reports(spark, rough_tables, tmp_path):
    output_paths = make_output_paths(tmp_path, "landing", "quarantine")
    source_dir = write_stream_files(
        rough_tables, "stream_records", tmp_path / "source", "drive"
    )
    landed_df = run_with_crash(
        source_dir, lambda source: land_drive_reports(spark, source, *output_paths)
    )
    assert_matches_sql(landed_df, rough_tables, drives_sql.LANDED_REPORTS)
    assert list((tmp_path / "landing/ingest_date=2018-03-01").rglob("*.json"))


def test_life_labels(spark, rough_tables, tmp_path):
    output_paths = make_output_paths(tmp_path, "labels", "quarantine")
    source_dir = write_stream_files(
        rough_tables, "stream_records", tmp_path / "source", "drive"
    )
    labels_df = run_with_crash(
        source_dir,
        lambda source: maintain_life_labels(spark, source, rough_tables, *output_paths),
    )
    assert_matches_sql(labels_df, rough_tables, drives_sql.LIFE_LABELS)


def test_every_record_is_either_forwarded_or_quarantined(spark, rough_tables, tmp_path):
    valid_dir, quarantine_dir = make_output_paths(tmp_path, "passed", "quarantine")
    source_dir = write_stream_files(rough_tables, "stream_records", tmp_path / "source")
    rejected_df = run_with_crash(
        source_dir,
        lambda source: route_dead_letters(spark, source, valid_dir, quarantine_dir),
    )
    assert_matches_sql(rejected_df, rough_tables, records_sql.DEAD_LETTERS)
    combined_df = (
        spark.read.parquet(valid_dir)
        .select("sequence_number")
        .union(rejected_df.select("sequence_number"))
    )
    assert_matches_sql(
        combined_df, rough_tables, "SELECT DISTINCT sequence_number FROM stream_records"
    )


def test_sharding_is_stable_and_preserves_order_per_device(
    spark, rough_tables, tmp_path
):
    source_dir = write_stream_files(rough_tables, "stream_records", tmp_path / "source")
    sharded_df = run_with_crash(
        source_dir, lambda source: shard_by_device(spark, source, f"{tmp_path}/shards")
    )
    assert to_sorted_tuples(sharded_df.drop("arrived_at", "data")) == to_sorted_tuples(
        stream_device_shards(spark, rough_tables)
    )

    assignments_by_device = defaultdict(list)
    for row in sharded_df.orderBy("sequence_number").collect():
        assignments_by_device[row.stream_name, row.shard_key].append(
            (row.device_position, row.shard)
        )
    assert sharded_df.count() == len(
        fetch_sql_rows(
            rough_tables, "SELECT DISTINCT sequence_number FROM stream_records"
        )
    )
    for assignments in assignments_by_device.values():
        assert assignments == [
            (position, assignments[0][1]) for position in range(len(assignments))
        ]
        assert (tmp_path / f"shards/shard={assignments[0][1]}").is_dir()


def test_subscriber_registry(spark, rough_tables, tmp_path):
    source_dir = write_stream_files(
        rough_tables, "connection_events", tmp_path / "source"
    )
    registry_df = run_with_crash(
        source_dir,
        lambda source: maintain_registry(spark, source, f"{tmp_path}/registry"),
    )
    assert_matches_sql(registry_df, rough_tables, records_sql.CONNECTED_DASHBOARDS)


def test_devices_are_evenly_distributed_across_shards(spark, tmp_path):
    columns = (
        "id AS sequence_number",
        "'drive' AS stream_name",
        "string(id) AS shard_key",
        "'' AS data",
    )
    spark.range(500).selectExpr(*columns).write.parquet(
        f"{tmp_path}/stream_records.parquet"
    )
    devices_per_shard = Counter(
        row.shard for row in stream_device_shards(spark, str(tmp_path)).collect()
    )
    assert (
        sorted(devices_per_shard) == list(range(16))
        and max(devices_per_shard.values()) <= 500 / 8
    )


def test_deduplicates_old_redeliveries_by_scanning_only_overlapping_batches(
    spark, tmp_path
):
    store = SequenceNumberStore(spark, str(tmp_path))
    for batch_id in range(3):
        store.remember(
            spark.range(100 * batch_id, 100 * batch_id + 100, 2).toDF(
                "sequence_number"
            ),
            batch_id,
        )
    incoming_df = create_df(spark, "sequence_number bigint", [(4,), (5,), (5,)])
    unseen_df = store.unseen(incoming_df, 10**6)
    assert to_sorted_tuples(unseen_df) == [(5,)]
    assert all("/batch_0_" in file for file in unseen_df.inputFiles())
    assert to_sorted_tuples(store.unseen(incoming_df, 0)) == [(4,), (5,)]


def test_outbox_handles_appended_and_late_connection_events(spark, tmp_path):
    def day_timestamp(offset):
        return datetime(2018, 3, 1) + timedelta(days=offset)

    schema = "event_id bigint, connection_id string, event_type string, event_time timestamp_ntz, stream_name string"
    batches = [
        ([(1, "a", "connect", 0), (2, "b", "connect", 0), (3, "b", "gone", 30)], [0]),
        (
            [
                (4, "a", "disconnect", 10),
                (5, "b", "disconnect", 9),
                (6, "c", "connect", 10),
            ],
            [8, 9, 10],
        ),
        ([(7, "a", "connect", 40), (6, "c", "connect", 10)], [20, 40]),
    ]
    source = Feed("unused", f"{tmp_path}/checkpoint")
    for batch_id, (events, days) in enumerate(batches):
        events_df = create_df(
            spark,
            schema,
            [(*event[:3], day_timestamp(event[3]), "s") for event in events],
        )
        events_df.write.parquet(f"{tmp_path}/log", "append")
        outbox = Outbox(spark, source, "s", f"{tmp_path}/log", f"{tmp_path}/outbox", {})
        outbox.send(
            create_df(
                spark,
                "sequence_number bigint, arrived_at timestamp_ntz",
                zip(days, map(day_timestamp, days)),
            ),
            batch_id,
        )
    sent = sorted(
        f"{row.sequence_number}{row.connection_id}"
        for row in outbox.messages().collect()
    )
    assert sent == sorted("0a 0b 8a 8b 9a 10c 20c 40a 40c".split())
