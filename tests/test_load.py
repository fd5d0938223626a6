"""Test file sources, table writes and batch ingestion."""

import gzip
import json
import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from feedwright import (
    BUSINESS,
    REVIEW,
    LoadReport,
    Warehouse,
    classify,
    cli,
    ingest_batch,
    read_lines,
)
from feedwright.operators.records import accepted
from feedwright.plans.capture import ingest_raw_lines
from feedwright.plans.gate import load_audited_files
from feedwright.plans.load import load_records
from feedwright.sources.files import (
    HiddenInputError,
    list_landing,
    matches_glob,
    read_landing,
    restore_files,
)
from feedwright.specs import AmbiguousTableNameError
from tests.samples import (
    to_json_line,
    as_payload,
    timestamp_at,
    make_business,
    collect_dicts,
    get_executed_plan,
    make_df,
    make_lines_df,
    make_notice,
    make_review,
    collect_sorted_tuples,
    values,
)


def write_file(path: Path, *records) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(as_payload(record) + b"\n" for record in records))
    return str(path)


def test_read_lines_splits_only_on_line_feed(spark, tmp_path):
    (tmp_path / "a.json").write_bytes("one\rtwo\r\n\n three\nno end".encode())
    assert values(read_lines(spark, str(tmp_path)), "line") == [
        "",
        " three",
        "no end",
        "one\rtwo\r",
    ]


def test_read_lines_preserves_bom_anywhere_in_split_or_compressed_files(
    spark, tmp_path
):
    files = {
        "a b%.json": ["﻿x"] * 2 + ["y" * 50] * 500,
        "b.json": ["x", "﻿x"],
        "c.json": ["﻿", "z"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, *lines)
    (tmp_path / "d.json.gz").write_bytes(gzip.compress("\ufeffpacked\nsecond".encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    expected = [line for lines in files.values() for line in lines] + [
        "\ufeffpacked",
        "second",
    ]
    assert values(read_lines(session, str(tmp_path)), "line") == sorted(expected)


@pytest.mark.parametrize("pattern", ["", "/*", "/day/*"])
def test_hidden_input_file_raises_error_with_its_path(spark, tmp_path, pattern):
    for name in ("b.json", "_SUCCESS", ".c.json.crc"):
        write_file(tmp_path / "day" / name, "line")
    assert read_lines(spark, f"{tmp_path}{pattern}").count() == 1
    write_file(tmp_path / "day/_a.json", "line")
    with pytest.raises(HiddenInputError, match="day/_a.json"):
        read_lines(spark, f"{tmp_path}{pattern}")


def test_ml_models_still_work_after_load(spark, warehouse, tmp_path):
    ingest_batch(warehouse, write_file(tmp_path / "a.json", make_business()))
    train_df = spark.range(2).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    assert values(
        LogisticRegression(maxIter=2).fit(train_df).transform(train_df), "prediction"
    ) == [0, 1]


def test_load_creates_target_and_error_tables_and_rerun_appends(warehouse, tmp_path):
    write_file(
        tmp_path / "in/a.json", make_review(), "", make_review(cool="x"), b"\xff"
    )
    write_file(tmp_path / "in/b.json", make_review(), "")
    write_file(tmp_path / "in/c.txt", make_review())

    for run_number in (1, 2):
        report = ingest_batch(warehouse, f"{tmp_path}/in/*.json", "test.review")
        assert report == LoadReport(
            2, {"invalid UTF-8": 1, "malformed JSON": 2, "type mismatch: cool": 1}
        )
        assert (
            collect_dicts(warehouse.read("test.review"))
            == [make_review()] * 2 * run_number
        )
        errors = [
            "invalid UTF-8",
            "malformed JSON",
            "malformed JSON",
            "type mismatch: cool",
        ]
        assert collect_sorted_tuples(warehouse.read("test.error")) == sorted(
            (error,) for error in errors * run_number
        )


def test_task_retries_do_not_duplicate_or_drop_rows_or_errors(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    lines_df = make_lines_df(spark, [make_review(), "", "[]"] * 100).select("line")
    classified_df = classify(
        lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema), REVIEW
    )

    report = load_records(warehouse, classified_df, REVIEW, "test.review", "test.error")

    assert report == LoadReport(100, {"malformed JSON": 100, "not a JSON object": 100})
    assert (
        warehouse.read("test.review").count(),
        warehouse.read("test.error").count(),
    ) == (100, 200)


def test_detailed_errors_preserve_raw_bytes_from_compressed_file(warehouse, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(
        gzip.compress(as_payload(make_business()) + b"\r\ncaf\xe9\n")
    )
    ingest_batch(warehouse, str(tmp_path / "a.json.gz"))
    report = ingest_batch(warehouse, str(tmp_path / "a.json.gz"), detailed_errors=True)
    assert report == LoadReport(1, {"invalid UTF-8": 1})
    assert (
        collect_sorted_tuples(warehouse.read("test.error")) == [("invalid UTF-8",)] * 2
    )
    assert collect_sorted_tuples(warehouse.read("test.error_details")) == [
        ("invalid UTF-8", "invalid_utf8", b"caf\xe9")
    ]


def test_default_tables_keep_hours_nested(warehouse, tmp_path):
    ingest_batch(warehouse, write_file(tmp_path / "a.json", make_business()))
    assert warehouse.read("test.business").schema == BUSINESS.schema
    assert collect_dicts(warehouse.read("test.error")) == []


def test_empty_file_creates_empty_tables(warehouse, tmp_path):
    assert ingest_batch(warehouse, write_file(tmp_path / "a.json")) == LoadReport(0, {})
    assert warehouse.read("test.business").count() == 0


def test_invalid_load_arguments_fail_before_writing(warehouse, tmp_path):
    with pytest.raises(AmbiguousTableNameError):
        ingest_batch(warehouse, f"{tmp_path}/absent", "test.other")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_batch(warehouse, f"{tmp_path}/absent/*")
    assert not warehouse.exists("test.error")


def test_load_plan_parses_once_in_the_jvm_without_a_shuffle(spark, tmp_path):
    accepted_df = accepted(
        classify(
            read_lines(spark, write_file(tmp_path / "a.json", make_review())), REVIEW
        )
    )
    plan = get_executed_plan(
        accepted_df.where("stars > 3 AND user_id = 'u1'")
    ).toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


@pytest.mark.parametrize("layout", ["plain", "restored"])
def test_landing_folder_reports_paths_and_reads_only_matching_files(
    spark, tmp_path, layout
):
    paths = ["a/1.json", "a/b c+%20.json", "a/deep/3.json", "ab/[4].json"]
    folder = tmp_path / "landing zone"
    if layout == "plain":
        for path in paths:
            write_file(folder / path, path)
    else:
        restore_files(
            make_df(
                spark, [(path, path) for path in paths], "file_path STRING, line STRING"
            ),
            str(folder),
        )

    classified_df = classify(read_landing(spark, str(folder)), REVIEW, keep=["line"])
    matching_df = classified_df.where(matches_glob("a/*.json")).select(
        "file_path", "line"
    )

    assert values(list_landing(spark, str(folder)), "file_path") == paths
    assert sorted(matching_df.collect()) == [(path, path) for path in paths[:2]]
    assert (
        get_executed_plan(matching_df)
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 2
    )


def test_raw_ingestion_preserves_line_order_across_splits(spark, tmp_path):
    files = {
        "z/early.json": [f"{n % 7}" * (n % 40) for n in range(3000)],
        "a/late.json": ["b", "", "a"],
    }
    for hour, (path, lines) in enumerate(files.items()):
        os.utime(
            write_file(tmp_path / path, *lines),
            (0, timestamp_at(hours=hour).timestamp()),
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    actual = collect_sorted_tuples(
        ingest_raw_lines(session, str(tmp_path), first_id=100)
    )

    expected = [
        (path, timestamp_at(hours=hour), line)
        for hour, (path, lines) in enumerate(files.items())
        for line in lines
    ]
    assert [row[1:] for row in actual] == expected
    assert actual[0][0] >= 100 and len({row[0] for row in actual}) == len(expected)


def test_quality_gate_loads_at_error_threshold_and_quarantines_above_it(
    spark, warehouse
):
    at_threshold_df = make_lines_df(
        spark,
        [make_review(), make_review(), "", make_review(), make_review()],
        file_path="sound",
    )
    above_threshold_df = make_lines_df(
        spark,
        [make_review(review_id="r2")] * 3 + ["[]"],
        first_id=10,
        file_path="damaged",
    )

    load_audited_files(
        warehouse,
        at_threshold_df.union(above_threshold_df),
        "test.review",
        "test.held",
        "test.audit",
    )

    assert collect_sorted_tuples(warehouse.read("test.audit")) == [
        ("damaged", 4, 1, 4, "held", 0),
        ("sound", 5, 1, 3, "loaded", 4),
    ]
    assert collect_dicts(warehouse.read("test.review")) == [make_review()] * 4
    assert values(warehouse.read("test.error"), "error") == ["malformed JSON"]
    assert (
        values(warehouse.read("test.held"), "line")
        == ["[]"] + [to_json_line(make_review(review_id="r2"))] * 3
    )


def test_cli_loads_publishes_and_streams(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    folder = str(tmp_path / "tables")
    topic = str(tmp_path / "topic")
    destination_args = [
        "--warehouse",
        folder,
        "--error-table",
        "shell.error",
        "--table",
    ]

    cli.main(
        [
            "load",
            write_file(tmp_path / "r.json", make_review(), ""),
            *destination_args,
            "shell.review",
            "--format=orc",
        ]
    )
    cli.main(["publish", write_file(tmp_path / "c.json", make_notice(), "[]"), topic])
    cli.main(
        [
            "stream",
            topic,
            f"--checkpoint={tmp_path}/progress",
            "--batch-limit=9",
            *destination_args,
            "shell.covid",
        ]
    )

    warehouse = Warehouse(spark, folder)
    assert json.loads(capsys.readouterr().out) == {
        "rows_added": 1,
        "errors": {"malformed JSON": 1},
    }
    assert warehouse.read("shell.review").inputFiles()[0].endswith(".orc")
    assert values(warehouse.read("shell.covid"), "business_id") == ["b1"]
    assert values(spark.table("shell.error"), "error") == [
        "malformed JSON",
        "not a JSON object",
    ]
    with pytest.raises(SystemExit):
        cli.main(["load", topic, *destination_args, "shell.other"])
