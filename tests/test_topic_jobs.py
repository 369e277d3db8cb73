"""Tests for topic streams on saved records. Hosts, passwords and malformed messages are fake."""

from __future__ import annotations

import json
from datetime import date
from hashlib import sha256
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, parse_json, to_json
from pyspark.sql.types import DataType

from quayload import InvalidJob, KeyedTable, Table, UnsafeWrite, plan_job, run_job
from quayload.plans.arguments import JobArguments
from quayload.plans.topics import TopicTable, parse_subscription
from quayload.session import default_settings
from quayload.sources.topics import SavedTopics
from quayload.streaming import topics
from quayload.streaming.writer import Trigger, stream_to_table, write_batches
from tests.support import (
    inject_task_failure,
    list_data_files,
    sort_rows,
    count_plan_operators,
    make_kafka_record,
    collect_sorted_rows,
    create_kafka_df,
    parse_utc,
    collect_sorted_values,
    wait_until,
    write_schema,
)


@pytest.fixture
def saved(tmp_path) -> SavedTopics:
    return SavedTopics(str(tmp_path / "records"))


@pytest.fixture
def publish(spark, saved):
    def append_records(*records) -> None:
        create_kafka_df(spark, list(records)).write.parquet(saved.path, "append")

    return append_records


@pytest.fixture
def schema(spark):
    return DataType.fromDDL("n int")


@pytest.fixture
def job(spark, saved, table, tmp_path):
    def build_job_json(**overrides) -> str:
        defaults = {
            "source_system": "kafka",
            "subscribe_topic": "t",
            "saved_records_path": saved.path,
            "table_location": table.location,
            "table_schema": write_schema(tmp_path, "n int"),
        }
        return json.dumps({**defaults, **overrides})

    return build_job_json


def crash_before_checkpoint(table: Table, start_query) -> None:
    """Run a stream that fails after writing to the table but before committing its checkpoint."""
    original_write = Table.write

    def write_and_fail(self, *args, **kwargs):
        result = original_write(self, *args, **kwargs)
        if self.location == table.location:
            raise RuntimeError("made-up crash")
        return result

    write_patch = mock.patch.object(Table, "write", write_and_fail)
    with write_patch, pytest.raises(StreamingQueryException, match="made-up crash"):
        start_query().awaitTermination()


def test_writes_exactly_once_across_crash_and_restarts(spark, job, publish, table):
    publish(
        make_kafka_record({"n": 1}),
        make_kafka_record({"n": 1}),
        make_kafka_record("{oops"),
        make_kafka_record({"n": 9}, topic="T"),
    )
    assert run_job(spark, job()).read(spark).count() == 3
    # Simulate a crash between writing the batch and committing the checkpoint.
    Path(table.checkpoint_path, "commits", "0").unlink()
    Path(table.checkpoint_path, "commits", ".0.crc").unlink()
    publish(make_kafka_record({"n": 2}, time="1999-01-01"))
    for _ in range(2):
        assert collect_sorted_values(run_job(spark, job()).read(spark)) == [
            1,
            1,
            2,
            None,
        ]


def test_processing_time_stream_stays_active_and_refreshes_named_table(
    spark, job, publish
):
    assert (
        plan_job(spark, job(trigger_type="processingTime")).trigger.interval
        == "10 seconds"
    )
    publish()
    job_json = job(
        trigger_type="processingTime", trigger_interval="200 milliseconds", table="live"
    )
    query = plan_job(spark, job_json).start(spark)
    try:
        for count in (1, 2):
            publish(make_kafka_record({"n": count}))
            wait_until(lambda: spark.table("live").count() == count)
        assert query.isActive and collect_sorted_values(spark.table("live")) == [1, 2]
    finally:
        query.stop()


def test_new_checkpoint_is_not_treated_as_replay(
    spark, saved, publish, table, tmp_path
):
    publish(make_kafka_record({"n": 1}))

    def append_batch(batch_df, load):
        table.write(batch_df, load=load)

    for checkpoint_dir in (str(tmp_path / "first"), str(tmp_path / "second")):
        write_batches(
            saved.stream(spark), [table], append_batch, checkpoint=checkpoint_dir
        ).awaitTermination()
    assert table.read(spark).count() == 2


def test_reload_day_overwrites_one_partition_and_rejects_empty_day(
    spark, schema, table
):
    target = TopicTable(Table(table.location, partition_by=("record_date",)), schema)
    timestamps = ["2025-03-01 23:59:59.999", "2025-03-02"]
    target.rebuild(
        create_kafka_df(
            spark,
            [make_kafka_record({"n": n}, time=ts) for n, ts in zip((1, 2), timestamps)],
        )
    )
    first_partition = Path(table.data_path, "record_date=2025-03-01")
    original_files = list_data_files(first_partition)
    corrected_records = [
        make_kafka_record({"n": n}, time=ts) for n, ts in zip((10, 20), timestamps)
    ]
    target.reload_day(create_kafka_df(spark, corrected_records), date(2025, 3, 2))
    with pytest.raises(UnsafeWrite, match="2025-03-02"):
        target.reload_day(
            create_kafka_df(spark, corrected_records[:1]), date(2025, 3, 2)
        )
    assert (
        collect_sorted_values(table.read(spark)) == [1, 20]
        and list_data_files(first_partition) == original_files
    )


def test_failed_batch_is_not_visible_to_readers(spark, table, tmp_path):
    spark.range(0, 80, numPartitions=8).write.parquet(str(tmp_path / "source"))
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "source"))
    with pytest.raises(StreamingQueryException):
        stream_to_table(inject_task_failure(stream_df, 79), table).awaitTermination()
    assert table.read(spark).isEmpty()
    stream_to_table(stream_df, table).awaitTermination()
    assert collect_sorted_values(spark.read.parquet(table.data_path)) == list(range(80))


def test_stream_requires_exclusive_table_ownership(
    spark, job, publish, table, tmp_path
):
    publish(make_kafka_record({"n": 1}))
    df = run_job(spark, job()).read(spark)
    with pytest.raises(UnsafeWrite, match="managed by a stream"):
        table.write(df)
    populated_table = Table(str(tmp_path / "filled"))
    populated_table.write(df)
    Path(table.checkpoint_path).rename(tmp_path / "lost")
    for location in (populated_table.location, table.location):
        with pytest.raises(UnsafeWrite, match="did not write"):
            run_job(spark, job(table_location=location))


def test_catch_up_processes_all_batches(spark, job, publish, table):
    for n in range(3):
        publish(make_kafka_record({"n": n}))
    trigger_options = {
        "trigger_type": "processingTime",
        "trigger_interval": "100 milliseconds",
    }
    plan_job(
        spark, job(**trigger_options, reader_options={"maxFilesPerTrigger": 1})
    ).catch_up(spark)
    assert (
        collect_sorted_values(table.read(spark)) == [0, 1, 2]
        and not spark.streams.active
    )


def test_routes_each_record_to_target_or_dead_letter_table(
    spark, job, publish, table, tmp_path
):
    dlq_table = Table(str(tmp_path / "dead"))
    payloads = [{"n": 1}, {}, None, b"", "[]", {"n": "1"}]
    publish(
        *[
            make_kafka_record(payload, offset, key="k")
            for offset, payload in enumerate(payloads)
        ]
    )
    plan = plan_job(
        spark, job(dead_letter_location=dlq_table.location, keep_offsets=True)
    )
    crash_before_checkpoint(dlq_table, lambda: plan.start(spark))
    plan.run(spark)
    assert collect_sorted_rows(table.read(spark).select("msg_offset", "n")) == [
        (0, 1),
        (1, None),
    ]
    assert collect_sorted_rows(
        dlq_table.read(spark).select("offset", "key", "value", "reason")
    ) == [
        (2, b"k", None, "no_value"),
        (3, b"k", b"", "no_value"),
        (4, b"k", b"[]", "not_an_object"),
        (5, b"k", b'{"n": "1"}', "bad_field"),
    ]


def test_dead_letter_routing_preserves_raw_payloads_and_duplicates(
    spark, saved, publish, table, tmp_path
):
    dlq_table = Table(str(tmp_path / "dead"))
    schema = DataType.fromDDL("value int, fault string")
    # Synthetic invalid payloads. Evaluating the extra `text` column on them would fail.
    reason_by_payload = {
        None: "no_value",
        b"\xff": "not_an_object",
        b"{oops": "not_an_object",
    }
    extra_columns = [
        col("key"),
        to_json(parse_json(col("value").cast("string"))).alias("text"),
    ]
    valid_payload = '{"fault":"x","value":1}'
    batch = [
        make_kafka_record(valid_payload, key="k"),
        *[make_kafka_record(payload, None) for payload in reason_by_payload],
    ]
    for records in ([], batch * 2):
        publish(*records)
        query = topics.route_dead_letters(
            saved.stream(spark), schema, table, dlq_table, keep=extra_columns
        )
        query.awaitTermination()
    timestamp = parse_utc("2025-03-01")
    assert (
        collect_sorted_rows(table.read(spark))
        == [(1, "x", "t", timestamp, b"k", valid_payload)] * 2
    )
    expected_dlq_rows = [
        ("t", 0, None, timestamp, None, payload, reason)
        for payload, reason in reason_by_payload.items()
    ]
    assert collect_sorted_rows(dlq_table.read(spark)) == sort_rows(
        expected_dlq_rows * 2
    )


def test_dead_letter_write_starts_after_target_write_populates_cache(
    spark, saved, publish, schema, table
):
    dlq_table = Table(f"{table.location}_dead")
    original_write = Table.write
    write_events = []

    def record_write_events(self, df, **kwargs):
        write_events.append(("start", self))
        original_write(self, df, **kwargs)
        write_events.append(("end", self))

    publish(make_kafka_record({"n": 1}), make_kafka_record(None))
    with mock.patch.object(Table, "write", record_write_events):
        topics.route_dead_letters(
            saved.stream(spark), schema, table, dlq_table
        ).awaitTermination()
    assert write_events == [
        ("start", table),
        ("end", table),
        ("start", dlq_table),
        ("end", dlq_table),
    ]


def test_routes_topics_exactly_once_with_per_route_schemas(
    spark, saved, publish, schema, table, tmp_path
):
    words_table = Table(str(tmp_path / "words"))
    routes = [
        topics.Route(["a", "b"], schema, table),
        topics.Route(["c"], DataType.fromDDL("Word string"), words_table),
    ]
    publish(
        *[make_kafka_record({"n": 1, "Word": "w"}, topic=topic) for topic in "abcd"]
    )

    def start_query():
        return topics.route_topics(
            saved.stream(spark), routes, str(tmp_path / "checkpoint")
        )

    crash_before_checkpoint(words_table, start_query)
    start_query().awaitTermination()
    assert collect_sorted_rows(table.read(spark).select("n", "kafka_topic")) == [
        (1, "a"),
        (1, "b"),
    ]
    assert collect_sorted_rows(
        words_table.read(spark).select("word", "kafka_topic")
    ) == [("w", "c")]


def test_deduplicates_within_and_across_runs_regardless_of_lateness(
    spark, saved, publish, table
):
    schema = DataType.fromDDL("n int, id string, at timestamp")
    complete_event = {"n": 1, "id": "a", "at": "2025-03-01T00:00:00Z"}
    event_without_time = {"n": 2, "id": "b"}
    event_without_id = {"n": 3}

    def start_query():
        stream_df = saved.stream(spark)
        return topics.deduplicate_events(
            stream_df, schema, table, id_column="id", time_column="at"
        )

    initial_events = enumerate(
        [
            complete_event,
            complete_event,
            event_without_time,
            event_without_id,
            event_without_id,
        ]
    )
    publish(*[make_kafka_record(event, offset) for offset, event in initial_events])
    crash_before_checkpoint(table, start_query)
    late_events = enumerate(
        [
            complete_event,
            event_without_time,
            event_without_id,
            {**complete_event, "n": 4},
        ],
        start=9,
    )
    publish(
        *[
            make_kafka_record(event, offset, time="2030-01-01")
            for offset, event in late_events
        ]
    )
    start_query().awaitTermination()
    assert collect_sorted_values(table.read(spark)) == [1, 2, 3, 3, 3, 4]


def test_deduplication_does_not_scan_null_id_partition(spark, saved, publish, table):
    schema = DataType.fromDDL("id string, at timestamp")
    for event_id in ("a", "b"):
        publish(make_kafka_record({"id": event_id}), make_kafka_record("{oops"))
        query = topics.deduplicate_events(
            saved.stream(spark), schema, table, id_column="id", time_column="at"
        )
        query.awaitTermination()
        # Corrupt these files so that any batch that reads them fails.
        for file in list_data_files(Path(table.data_path, "has_id=false")):
            file.write_text("not parquet")
    assert collect_sorted_values(table.read(spark).filter("has_id")) == ["a", "b"]


@pytest.mark.parametrize("interval", [None, "100 milliseconds"])
def test_deduplication_preserves_all_records_without_id(
    spark, saved, publish, table, interval
):
    schema = DataType.fromDDL("id string, at timestamp")
    earlier_ts = "2025-03-01 00:00:00.000001"
    later_ts = "2025-03-01 00:00:00.000002"
    # Synthetic null, empty and malformed messages, all with the same offset.
    messages_without_id = [
        (payload, ts)
        for payload in (None, b"", b"\xff", b"{oops", b"{}")
        for ts in (earlier_ts, later_ts)
    ]
    payload_with_id = b'{"id": "a"}'
    batch = [
        make_kafka_record(payload, time=ts)
        for payload, ts in [
            (payload_with_id, later_ts),
            (payload_with_id, earlier_ts),
            *messages_without_id,
        ]
    ]
    dedup_options = {
        "id_column": "id",
        "time_column": "at",
        "trigger": Trigger(interval),
    }
    for _ in range(2):
        publish(*batch, *batch)
        query = topics.deduplicate_events(
            saved.stream(spark), schema, table, **dedup_options
        )
        query.processAllAvailable()
        query.stop()
    result_df = table.read(spark)
    metadata_columns = [
        "kafka_topic",
        "row_insert_ts",
        "message_digest",
        "has_id",
        "event_date",
    ]
    assert result_df.columns == ["id", "at", *metadata_columns]
    assert collect_sorted_rows(
        result_df.select("message_digest", "row_insert_ts")
    ) == sort_rows(
        (None if payload is None else sha256(payload).digest(), parse_utc(ts))
        for payload, ts in [(payload_with_id, earlier_ts), *messages_without_id * 4]
    )


def test_deduplication_reuses_cached_batch_without_reshuffling(
    spark, saved, publish, table
):
    schema = DataType.fromDDL("id string, at timestamp")
    original_write = Table.write
    operator_counts = []

    def record_operator_counts(self, df, **kwargs):
        operator_counts.append(count_plan_operators(df))
        return original_write(self, df, **kwargs)

    no_broadcast = default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcast, mock.patch.object(Table, "write", record_operator_counts):
        for _ in range(2):
            publish(make_kafka_record({"id": "a"}), make_kafka_record({}))
            topics.deduplicate_events(
                saved.stream(spark), schema, table, id_column="id", time_column="at"
            ).awaitTermination()
    # The only remaining shuffle is for the target table's message digests.
    assert [
        (counts["InMemoryTableScan"], counts["Exchange"]) for counts in operator_counts
    ] == [(1, 0), (2, 1)]


def test_stale_records_do_not_revert_updates_or_deletes(
    spark, saved, publish, schema, table
):
    state_table = KeyedTable(table, ["ref"], topics.OFFSET_ORDER)
    batches = [
        [
            ("kept", 5, {"n": 5}),
            ("deleted", 6, None),
            ("revived", 1, None),
            (None, 7, {"n": 7}),
        ],
        [
            ("kept", 2, {"n": 2}),
            ("deleted", 3, {"n": 3}),
            ("revived", 8, {}),
            ("kept", 9, "{oops"),
        ],
    ]
    for batch in batches:
        publish(
            *[
                make_kafka_record(payload, offset, key=key)
                for key, offset, payload in batch
            ]
        )
        topics.upsert_states(
            saved.stream(spark), schema, state_table
        ).awaitTermination()
    current_df = topics.read_current_states(spark, state_table).select("ref", "n")
    assert collect_sorted_rows(current_df) == [("kept", 5), ("revived", None)]


def test_complete_mode_recovers_counts_after_crash(spark, saved, publish, table):
    def start_query():
        return topics.track_hourly_volume(saved.stream(spark), table)

    publish(
        make_kafka_record("abc", time="2025-03-01 10:59"),
        make_kafka_record(None, time="2025-03-09"),
    )
    crash_before_checkpoint(table, start_query)
    publish(make_kafka_record("de", time="2025-03-01 10:00"))
    start_query().awaitTermination()
    assert collect_sorted_rows(table.read(spark)) == [
        ("t", parse_utc("2025-03-01 10:00"), 2, 0, 5),
        ("t", parse_utc("2025-03-09"), 1, 1, 0),
    ]


def test_local_subscription_uses_plaintext_and_earliest_offsets():
    args = JobArguments(
        '{"subscribe_topic": "a, b", "consumer_group_id": "g", "truststore": "NA"}'
    )
    assert parse_subscription(args, "local").reader_options(tasks=64) == {
        "kafka.bootstrap.servers": "localhost:9092",
        "kafka.group.id": "g",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_non_local_subscription_requires_tls_and_hides_passwords_in_repr():
    config = {"subscribe_topic": "a", "bootstrap_servers": "broker.example:9093"}
    with pytest.raises(InvalidJob, match="truststore"):
        parse_subscription(JobArguments(json.dumps(config)), "gcp")
    for store in ("truststore", "keystore"):
        config |= {store: f"/{store}.jks", f"{store}_password": f"made-up-{store}"}
    subscription = parse_subscription(JobArguments(json.dumps(config)), "gcp")
    options = subscription.reader_options(tasks=1)
    assert options["kafka.security.protocol"] == "SSL"
    assert options["kafka.ssl.enabled.protocols"] == "TLSv1.2"
    for store in ("truststore", "keystore"):
        store_settings = [
            options[f"kafka.ssl.{store}.{key}"]
            for key in ("type", "location", "password")
        ]
        assert store_settings == ["JKS", f"/{store}.jks", f"made-up-{store}"]
    assert "made-up" not in repr(subscription)
