"""Tests for topics, streaming ingestion recovery, and stateful jobs with late, duplicate and replayed input."""

import os
import time
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedwright import (
    FolderTopic,
    KafkaTopic,
    StreamRun,
    ingest_stream,
    publish_lines,
    read_messages,
)
from feedwright.functions.times import MICROS_PER_HOUR
from feedwright.operators.asof import asof_join
from feedwright.operators.lookup import HotKeys
from feedwright.operators.records import classify
from feedwright.operators.spans import Days
from feedwright.queries.drills import FaultInjectingWarehouse, crash_and_resume
from feedwright.session import setting
from feedwright.sinks.keyed import KeyedTable
from feedwright.sources.archive import LINE_SCHEMA
from feedwright.sources.topics import (
    MESSAGE_SCHEMA,
    kafka_records_to_messages,
    open_topic,
    stream_parquet,
)
from feedwright.streaming.closures import flag_reviews_after_closure
from feedwright.streaming.flags import log_flag_changes
from feedwright.streaming.handover import backfill, cut_over_to_stream
from feedwright.streaming.ingest import ingest_stream_once
from feedwright.streaming.monitor import monitor_error_rate
from feedwright.streaming.notices import keep_current_state
from feedwright.streaming.ratings import maintain_running_ratings
from feedwright.streaming.sessions import track_update_sessions
from tests.samples import (
    make_arrow_table,
    to_json_line,
    as_payload,
    timestamp_at,
    get_executed_plan,
    make_df,
    make_notice,
    make_review,
    collect_sorted_tuples,
    values,
)


class ManualStreamSource:
    """A streaming source that tests feed one micro-batch at a time."""

    def __init__(self, spark, folder: Path, schema: str):
        self.stream = stream_parquet(spark, str(folder), schema, files_per_batch=1)
        self._folder, self._schema = folder, schema

    def send(self, *rows: tuple) -> None:
        time.sleep(0.01)
        pq.write_table(
            make_arrow_table(list(rows), self._schema), self._folder / "_next"
        )
        (self._folder / "_next").rename(self._folder / f"{time.time_ns()}.parquet")


def make_message(message_id: int, minutes: float, record=None, **overrides) -> tuple:
    return (
        message_id,
        timestamp_at(minutes=minutes),
        as_payload(make_notice(**overrides) if record is None else record),
    )


def make_review_line(line_id: int, minutes: float = 0, **overrides) -> tuple:
    return (
        line_id,
        "f",
        timestamp_at(minutes=minutes),
        to_json_line(make_review(**overrides)),
    )


def drop_last_checkpoint_commit(
    run: StreamRun, keep_writer_notes: bool = False
) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    checkpoint = Path(run.checkpoint)
    last_batch_id = max(
        int(commit.name) for commit in checkpoint.glob("commits/[0-9]*")
    )
    writer_markers = [] if keep_writer_notes else checkpoint.glob("writers/*")
    for file in [
        checkpoint / f"commits/{last_batch_id}",
        checkpoint / f"commits/.{last_batch_id}.crc",
        *writer_markers,
    ]:
        file.unlink()


@pytest.fixture
def topic(spark, tmp_path) -> ManualStreamSource:
    return ManualStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def lines(spark, tmp_path) -> ManualStreamSource:
    return ManualStreamSource(spark, tmp_path / "lines", LINE_SCHEMA)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), first_pause_seconds=0)


def test_each_subscriber_gets_every_published_line(spark, warehouse, tmp_path):
    (tmp_path / "a.json").write_text(f"{to_json_line(make_notice())}\n\n")
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        publish_lines(spark, str(tmp_path / "a.json"), topic)

    for name in ("one", "two"):
        run = StreamRun(str(tmp_path / name))
        ingest_stream(
            warehouse,
            read_messages(spark, topic),
            run,
            f"{name}.covid",
            f"{name}.error",
        ).awaitTermination()
        assert values(warehouse.read(f"{name}.covid"), "business_id") == ["b1", "b1"]
        assert (
            values(warehouse.read(f"{name}.error"), "error") == ["malformed JSON"] * 2
        )
    assert len(set(values(topic.backlog(spark), "message_id"))) == 4


def test_kafka_url_parsing_and_record_conversion(spark):
    assert open_topic("kafka://a:1,b:2/notices") == KafkaTopic("a:1,b:2", "notices")
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")
    partition_offsets = [(0, 0), (1, 0), (0, 1), (1, 1)]
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    messages_df = kafka_records_to_messages(
        make_df(
            spark,
            [(*position, timestamp_at(), b"x") for position in partition_offsets],
            schema,
        )
    )
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert len(set(values(messages_df, "message_id"))) == 4


def test_running_stream_ingests_messages_on_arrival(warehouse, topic, tmp_path):
    query = ingest_stream(
        warehouse,
        topic.stream,
        StreamRun(str(tmp_path / "checkpoint"), interval="50 milliseconds"),
    )
    try:
        for count in (1, 2):
            topic.send(make_message(count, 0))
            query.processAllAvailable()
            assert warehouse.read("test.covid").count() == count
    finally:
        query.stop()


def test_backlog_loads_in_bounded_batches_regardless_of_file_age(
    spark, warehouse, topic, run, tmp_path
):
    def ingest_and_count_batches() -> int:
        query = ingest_stream(
            warehouse,
            read_messages(spark, open_topic(str(tmp_path / "topic"), batch_limit=1)),
            run,
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    for message_id in range(3):
        topic.send(make_message(message_id, 0))
    assert ingest_and_count_batches() == 3
    topic.send(make_message(3, 0))
    os.utime(max((tmp_path / "topic").iterdir()), (0, time.time() - 30 * 86_400))
    assert ingest_and_count_batches() == 1 and warehouse.read("test.covid").count() == 4


def test_crash_and_resume_fails_second_batch_then_replays_it(warehouse, topic, run):
    def start_query(target_warehouse):
        queries.append(
            ingest_stream_once(
                target_warehouse, topic.stream, run, "test.covid", "test.error"
            )
        )
        return queries[-1]

    queries = []
    for message_id in range(3):
        topic.send(make_message(message_id, 0))
    crash_and_resume(warehouse, "test.covid", start_query)

    assert "drill" in str(queries[0].exception())
    assert [progress.batchId for progress in queries[1].recentProgress] == [1, 2]
    assert values(warehouse.read("test.covid"), "message_id") == [0, 1, 2]


def test_each_backfilled_line_deduplicates_one_message_across_batches_and_replays(
    warehouse, topic, run, tmp_path
):
    line = to_json_line(make_notice())
    (tmp_path / "a.json").write_text(f"{line}\n{line}\n[]\n")
    backfill(warehouse, str(tmp_path / "a.json"), "test.covid", "test.error")
    topic.send(
        make_message(1, 0, line),
        make_message(1, 0, line),
        make_message(2, 0, "[]\n"),
        make_message(3, 0, f"{line}\n\n"),
    )
    cut_over_to_stream(
        warehouse, topic.stream, run, "test.covid", "test.error"
    ).awaitTermination()
    drop_last_checkpoint_commit(run)
    topic.send(
        make_message(1, 0, line),
        make_message(4, 9999, f"{line}\n"),
        make_message(5, 0, line),
        make_message(6, 0, "[]"),
    )
    cut_over_to_stream(
        warehouse, topic.stream, run, "test.covid", "test.error"
    ).awaitTermination()

    assert values(warehouse.read("test.covid"), "message_id") == [None, None, 3, 5]
    assert collect_sorted_tuples(
        warehouse.read("test.error"), "source", "message_id"
    ) == [("file", None), ("stream", 6)]


def test_transient_failure_is_retried_without_duplicates(warehouse, topic, run):
    topic.send(make_message(1, 0), make_message(2, 0, b"\xff"))
    flaky_warehouse = FaultInjectingWarehouse(
        warehouse,
        "test.error",
        OSError("java.net.SocketTimeoutException: read timed out"),
    )

    query = ingest_stream(flaky_warehouse, topic.stream, run)
    query.awaitTermination()

    assert query.lastProgress.observedMetrics["ingest"].asDict() == {
        "accepted": 1,
        "rejected": 1,
    }
    assert flaky_warehouse.has_struck
    assert (
        warehouse.read("test.covid").count(),
        warehouse.read("test.error").count(),
    ) == (1, 1)


@pytest.mark.parametrize(
    ("error", "attempts"),
    [(PermissionError("no entry"), 5), (ConnectionError("no entry"), 1)],
)
def test_fatal_failure_stops_job_and_restart_completes_batch(
    warehouse, topic, run, error, attempts
):
    topic.send(make_message(1, 0), make_message(2, 0, ""))
    topic.send(make_message(3, 0))
    with pytest.raises(StreamingQueryException, match="no entry"):
        failing_warehouse = FaultInjectingWarehouse(warehouse, "test.error", error)
        ingest_stream(
            failing_warehouse,
            topic.stream,
            StreamRun(run.checkpoint, attempts=attempts),
        ).awaitTermination()
    assert (
        warehouse.read("test.covid").count(),
        warehouse.read("test.error").count(),
    ) == (1, 0)

    ingest_stream(warehouse, topic.stream, run).awaitTermination()

    assert (
        warehouse.read("test.covid").count(),
        warehouse.read("test.error").count(),
    ) == (2, 1)


def test_exactly_once_across_redeliveries_and_replays(warehouse, topic, run):
    def consume():
        ingest_stream_once(
            warehouse, topic.stream, run, "test.covid", "test.error"
        ).awaitTermination()

    topic.send(
        make_message(1, 0),
        make_message(1, 0),
        make_message(2, 0),
        make_message(3, 0, "[]"),
    )
    topic.send(
        make_message(4, 10**6), make_message(3, 0, "[]"), make_message(5, 10**6, "")
    )
    consume()
    drop_last_checkpoint_commit(run)
    topic.send(make_message(1, 0), make_message(6, -(10**6)))
    consume()

    assert values(warehouse.read("test.covid"), "message_id") == [1, 2, 4, 6]
    assert values(warehouse.read("test.error"), "message_id") == [3, 5]


def test_stream_continues_writing_after_log_compaction(warehouse, topic, run):
    table = KeyedTable(
        warehouse, "test.last", MESSAGE_SCHEMA, keys=["message_id"], compact_every=2
    ).create()
    for batch_id in range(5):
        topic.send(make_message(0, batch_id), make_message(batch_id + 1, batch_id))

    run.start(topic.stream, {"last": table.merge}).awaitTermination()

    expected = [
        (0, timestamp_at(minutes=4)),
        *((batch_id + 1, timestamp_at(minutes=batch_id)) for batch_id in range(5)),
    ]
    assert (
        collect_sorted_tuples(warehouse.read("test.last"), "message_id", "published_at")
        == expected
    )
    assert warehouse.read(table.log).count() < 10


def test_late_notice_never_overwrites_a_newer_one(warehouse, topic, run):
    topic.send(
        make_message(1, 5, Covid_Banner="tie"),
        make_message(2, 5, Covid_Banner=None),
        make_message(3, 9, business_id=None),
    )
    keep_current_state(warehouse, topic.stream, run, "test.state").awaitTermination()
    topic.send(make_message(4, 4, Covid_Banner="late"), make_message(5, 9, ""))
    keep_current_state(warehouse, topic.stream, run, "test.state").awaitTermination()

    assert collect_sorted_tuples(
        warehouse.read("test.state"), "business_id", "message_id", "Covid_Banner"
    ) == [("b1", 2, None)]
    assert warehouse.read("test.error").count() == 1


@pytest.mark.parametrize("keep_writer_notes", [False, True])
def test_windows_count_late_deliveries_once_after_a_replay(
    warehouse, topic, run, keep_writer_notes
):
    topic.send(make_message(1, 30), make_message(2, 60_000))
    monitor_error_rate(warehouse, topic.stream, run, "test.rate").awaitTermination()
    drop_last_checkpoint_commit(run, keep_writer_notes)
    topic.send(make_message(3, 29, ""))
    monitor_error_rate(warehouse, topic.stream, run, "test.rate").awaitTermination()

    early_windows = collect_sorted_tuples(
        warehouse.read("test.rate"), "window_start", "deliveries", "error_rate"
    )[:3]
    assert early_windows == [
        (timestamp_at(minutes=-30), 1, 1.0),
        (timestamp_at(), 2, 0.5),
        (timestamp_at(minutes=30), 1, 0.0),
    ]


def test_late_report_adds_and_retracts_flag_changes(warehouse, topic, run):
    def send_and_get_changes(*reports: tuple[int, int, str]) -> list[tuple]:
        topic.send(
            *(
                make_message(message_id, minutes, delivery_or_takeout=flag_value)
                for message_id, minutes, flag_value in reports
            )
        )
        log_flag_changes(
            warehouse, topic.stream, run, "test.changes"
        ).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read("test.changes"),
            "message_id",
            "switched_on",
            "previous_message_id",
        )

    assert send_and_get_changes(
        (1, 10, "FALSE"), (2, 30, "TRUE"), (3, 40, "maybe")
    ) == [(2, True, 1)]
    assert send_and_get_changes((4, 20, "true")) == [(4, True, 1)]
    drop_last_checkpoint_commit(run)
    assert send_and_get_changes((5, 0, "TRUE"), (4, 20, "true")) == [
        (1, False, 5),
        (4, True, 1),
    ]
    assert send_and_get_changes((6, 90, "FALSE")) == [
        (1, False, 5),
        (4, True, 1),
        (6, False, 2),
    ]


def test_late_message_merges_sessions(warehouse, topic, run):
    def send_and_get_sessions(*messages: tuple) -> list[tuple]:
        topic.send(*messages)
        track_update_sessions(
            warehouse, topic.stream, run, "test.sessions"
        ).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read("test.sessions").drop("business_id")
        )

    first_session = (timestamp_at(), timestamp_at(), 1, 1)
    second_session = (timestamp_at(minutes=60), timestamp_at(minutes=90), 2, 3)
    assert send_and_get_sessions(
        make_message(1, 0), make_message(2, 60), make_message(3, 90)
    ) == [first_session, second_session]
    assert send_and_get_sessions(make_message(9, 30, "")) == [
        first_session,
        second_session,
    ]
    assert send_and_get_sessions(make_message(4, 30), make_message(2, 60)) == [
        (timestamp_at(), timestamp_at(minutes=90), 4, 3)
    ]
    drop_last_checkpoint_commit(run)
    after_gap_ts = timestamp_at(minutes=120.001)
    merged_session = (timestamp_at(minutes=-1), timestamp_at(minutes=90), 5, 3)
    assert send_and_get_sessions(make_message(5, -1), make_message(6, 120.001)) == [
        merged_session,
        (after_gap_ts, after_gap_ts, 1, 6),
    ]


def test_review_update_retracts_previous_rating(warehouse, lines, run):
    def send_and_get_ratings(*rows: tuple) -> list[tuple]:
        lines.send(*rows)
        maintain_running_ratings(
            warehouse, lines.stream, run, "test.ratings"
        ).awaitTermination()
        return collect_sorted_tuples(warehouse.read("test.ratings"))

    assert send_and_get_ratings(
        make_review_line(1, stars=1.1), make_review_line(2, review_id="r2", stars=9)
    ) == [("b1", 2, 1, 1.1)]
    assert send_and_get_ratings(make_review_line(3, 5, business_id="b2")) == [
        ("b1", 1, 0, None),
        ("b2", 1, 1, 4.0),
    ]
    drop_last_checkpoint_commit(run)
    stale_review = make_review_line(4, 4, business_id="b3")
    reassigned_review = make_review_line(5, review_id="r2", business_id="b2", stars=5)
    assert send_and_get_ratings(stale_review, reassigned_review) == [("b2", 2, 2, 4.5)]


def test_ratings_are_maintained_without_table_reads(warehouse, lines, run, monkeypatch):
    for i in (1, 2):
        lines.send(make_review_line(2**62 + i, stars=i), make_review_line(i, cool="x"))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "read", None)
        maintain_running_ratings(
            warehouse, lines.stream, run, "test.ratings"
        ).awaitTermination()
    assert collect_sorted_tuples(warehouse.read("test.ratings")) == [("b1", 1, 1, 2.0)]
    assert values(warehouse.read("test.error"), "error") == ["type mismatch: cool"] * 2


def test_ratings_state_uses_native_aggregation_and_stays_bounded_for_hot_key(
    spark, warehouse, lines, run
):
    hot_key_rows = [make_review_line(n, -n, stars=1 + n % 5) for n in range(3000)]
    lines.send(
        *hot_key_rows,
        *(
            make_review_line(n, review_id=f"other{n}", business_id="b2")
            for n in range(3000, 3100)
        ),
    )
    query = maintain_running_ratings(warehouse, lines.stream, run, "test.ratings")
    query.awaitTermination()

    assert collect_sorted_tuples(warehouse.read("test.ratings")) == [
        ("b1", 1, 1, 1.0),
        ("b2", 100, 100, 4.0),
    ]
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]
    state_df = spark.read.format("statestore").load(run.checkpoint)
    sizes = values(state_df.selectExpr("length(to_json(value)) AS size"), "size")
    assert len(sizes) == 101 and max(sizes) < 2 * min(sizes)


def test_duplicate_lines_are_deduplicated_in_ratings_but_not_in_errors(
    warehouse, lines, run
):
    rows = [
        make_review_line(1, stars=1),
        make_review_line(2, business_id="b2"),
        make_review_line(3, cool="x"),
    ] * 2
    for batch_count in (1, 2):
        lines.send(*rows)
        maintain_running_ratings(
            warehouse, lines.stream, run, "test.ratings"
        ).awaitTermination()
        assert collect_sorted_tuples(warehouse.read("test.ratings")) == [
            ("b2", 1, 1, 4.0)
        ]
        assert (
            values(warehouse.read("test.error"), "error")
            == ["type mismatch: cool"] * 2 * batch_count
        )
        drop_last_checkpoint_commit(run, keep_writer_notes=True)


def test_summed_table_counts_a_replayed_batch_once_across_compaction(spark, warehouse):
    table = KeyedTable(
        warehouse, "d.t", "key STRING, n BIGINT", ["key"], summed=True, compact_every=2
    ).create()
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.merge(make_df(spark, [("a", 1)], table.schema), batch_id)
    assert collect_sorted_tuples(warehouse.read("d.t")) == [("a", 4)]


def test_widening_sparse_days_adds_only_adjacent_days(spark):
    (days,) = Days.of(
        make_df(
            spark,
            [(timestamp_at(days=-999),), (timestamp_at(hours=5),), (None,)],
            "time TIMESTAMP",
        ),
        "time",
    )
    base_day = int(timestamp_at().timestamp()) // 86_400
    assert sorted(
        day - base_day for day in days.widened(before=25 * MICROS_PER_HOUR)
    ) == [-1001, -1000, -999, -2, -1, 0]
    assert sorted(day - base_day for day in days.widened(after=1)) == [-999, -998, 0, 1]


def test_scan_prunes_data_between_requested_days(spark, warehouse):
    table = KeyedTable(
        warehouse, "d.t", "id BIGINT, time TIMESTAMP", ["id"], dated_by="time"
    ).create()
    requested_df = make_df(
        spark,
        [(day, timestamp_at(days=day)) for day in range(0, 3000, 100)],
        table.schema,
    )
    (days,) = Days.of(requested_df, "time")

    def count_scanned_rows(batch_id: int) -> int:
        df = table.written(batch_id, days)
        assert len(df.collect()) == 30
        return (
            get_executed_plan(df)
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    table.merge(requested_df, 0)
    initial_count = count_scanned_rows(1)
    for batch_id in (1, 2, 3):
        intervening_rows = [
            (-1000 * batch_id - i, timestamp_at(days=100 * batch_id + 1 + i % 90))
            for i in range(500)
        ]
        table.merge(make_df(spark, intervening_rows, table.schema), batch_id)
    assert count_scanned_rows(4) == initial_count


def test_reviews_and_closures_match_regardless_of_arrival_order(
    warehouse, lines, topic, run
):
    def run_and_get_flagged() -> list[tuple]:
        flag_reviews_after_closure(
            warehouse, lines.stream, topic.stream, run, "test.flagged"
        ).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read("test.flagged"), "line_id", "message_id"
        )

    closure_fields = {"Temporary_Closed_Until": "2020-09-15T04:00:00"}
    lines.send(
        make_review_line(1, date="2020-08-03 00:00:00"),
        make_review_line(2, date="2020-08-03 00:00:01"),
    )
    assert run_and_get_flagged() == []
    topic.send(make_message(10, 0, **closure_fields), make_message(11, 1))
    assert run_and_get_flagged() == [(1, 10)]
    drop_last_checkpoint_commit(run)
    lines.send(
        make_review_line(3, date="2020-08-01 00:00:00"),
        make_review_line(4, date="2020-07-31 23:59:59"),
    )
    assert run_and_get_flagged() == [(1, 10), (3, 10)]
    topic.send(make_message(12, 60, **closure_fields))
    topic.send(make_message(13, 30, **closure_fields))
    assert run_and_get_flagged() == [(1, 12), (2, 12), (3, 10)]


def test_large_batch_with_few_closures_scans_each_log_once_without_shuffle(
    spark, warehouse, lines, topic, run, monkeypatch
):
    plans, hot_keys_spy = [], Mock(wraps=HotKeys.of)

    def asof_join_spy(reviews_df, notices_df, *args):
        plans.append(
            [get_executed_plan(df).toString() for df in (reviews_df, notices_df)]
        )
        return asof_join(reviews_df, notices_df, *args)

    monkeypatch.setattr("feedwright.streaming.closures.asof_join", asof_join_spy)
    monkeypatch.setattr(HotKeys, "of", hot_keys_spy)
    for start_id, business_id in ((0, "b2007"), (2000, "b7")):
        lines.send(
            *(
                make_review_line(line_id, business_id=f"b{line_id}")
                for line_id in range(start_id, start_id + 2000)
            )
        )
        topic.send(
            make_message(
                start_id,
                0,
                business_id=business_id,
                Temporary_Closed_Until="2020-09-15T04:00:00",
            )
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4k"):
        flag_reviews_after_closure(
            warehouse, lines.stream, topic.stream, run, "test.flagged"
        ).awaitTermination()

    assert collect_sorted_tuples(
        warehouse.read("test.flagged"), "line_id", "message_id"
    ) == [(7, 2000), (2007, 0)]
    hot_keys_spy.assert_not_called()
    first_batch_plans, (reviews_plan, notices_plan) = plans
    assert not any("flagged_" in plan for plan in first_batch_plans)
    assert "BroadcastHashJoin" in reviews_plan and "Join" not in notices_plan


@pytest.mark.parametrize("large", [False, True])
def test_closure_join_handles_nulls_duplicates_and_empty_batches(
    warehouse, lines, topic, run, request, large
):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    closure_fields = {"Temporary_Closed_Until": "2020-09-15T04:00:00"}
    # The corrupt lines and payloads are synthetic test data.
    lines.send(
        make_review_line(1),
        make_review_line(1),
        make_review_line(2, business_id="b2"),
        (3, "f", timestamp_at(), None),
    )
    topic.send(
        make_message(10, 0, business_id="b3", **closure_fields),
        make_message(11, 0, business_id=None, **closure_fields),
    )
    lines.send(
        (4, "f", timestamp_at(), ""),
        make_review_line(5, date=None),
        make_review_line(6, business_id=None),
    )
    topic.send((12, timestamp_at(), None), make_message(13, 0, b"\xff"))
    lines.send(make_review_line(1), make_review_line(7, business_id="b3", stars=None))
    topic.send(
        *[make_message(14, 0, **closure_fields)] * 2,
        (15, None, as_payload(make_notice(business_id="b2", **closure_fields))),
    )

    flag_reviews_after_closure(
        warehouse, lines.stream, topic.stream, run, "test.flagged"
    ).awaitTermination()

    assert collect_sorted_tuples(
        warehouse.read("test.flagged"), "line_id", "stars", "message_id"
    ) == [(1, 4.0, 14), (7, None, 10)]


def test_only_candidate_closure_messages_are_parsed(
    warehouse, lines, topic, run, monkeypatch
):
    classify_inputs = []

    def classify_spy(df, *args):
        classify_inputs.append(df)
        return classify(df, *args)

    def make_closure_payload(business_id: str) -> bytes:
        return as_payload(
            make_notice(
                business_id=business_id, Temporary_Closed_Until="2020-09-15T04:00:00"
            )
        )

    monkeypatch.setattr("feedwright.streaming.closures.classify", classify_spy)
    lines.send(
        *(
            make_review_line(line_id, business_id=f"b{line_id}")
            for line_id in range(1, 6)
        )
    )
    # The unusual escape sequences and corrupt payloads are synthetic test data.
    topic.send(
        *[make_message(1, 0, make_closure_payload("b1"))] * 2,
        make_message(
            2, 0, make_closure_payload("b2").replace(b"T04:", rb"\u005404\u003a")
        ),
        make_message(3, 0, make_closure_payload("b3").replace(b"09-15", b"02-30")),
        make_message(4, 0, make_closure_payload("b4") + b"\xff"),
        make_message(5, 0, business_id="b5"),
        make_message(6, 0, b""),
        (7, timestamp_at(), None),
    )

    flag_reviews_after_closure(
        warehouse, lines.stream, topic.stream, run, "test.flagged"
    ).awaitTermination()

    assert collect_sorted_tuples(
        warehouse.read("test.flagged"), "line_id", "message_id"
    ) == [(1, 1), (2, 2)]
    writers = {"parsed": lambda batch_df, _: warehouse.append(batch_df, "test.parsed")}
    StreamRun(f"{run.checkpoint}-parsed").start(
        classify_inputs[-1], writers
    ).awaitTermination()
    assert values(warehouse.read("test.parsed"), "message_id") == [1, 1, 2, 3, 4]
