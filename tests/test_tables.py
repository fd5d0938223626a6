"""Tests for the table contents produced by merges, maintenance and recovery. The malformed lines are synthetic."""

import json
import math

import pytest

from feedwright import BUSINESS, REVIEW, ingest_batch
from feedwright.plans import merge, recovery, upkeep
from feedwright.plans.salvage import salvage_lines
from feedwright.quality.drift import discover_schema
from feedwright.queries import loads, tables
from feedwright.sources.topics import MESSAGE_SCHEMA
from tests.samples import (
    to_json_line,
    as_payload,
    timestamp_at,
    make_business,
    collect_dicts,
    with_fresh_catalog,
    make_df,
    make_lines_df,
    make_notice,
    make_review,
    collect_sorted_tuples,
    values,
    drop_keys,
)


def test_upsert_handles_repeated_and_out_of_order_batches(spark, warehouse):
    existing_records = [
        make_review(),
        make_review(),
        make_review(review_id="same"),
        make_review(review_id="untouched"),
    ]
    warehouse.append(make_df(spark, existing_records, REVIEW.schema), "test.review")
    updates = [
        make_review(text=None),
        make_review(review_id="same"),
        make_review(review_id="new"),
        make_review(cool="x"),
    ]
    newer_df = make_lines_df(spark, updates, 10)
    older_df = make_lines_df(spark, [make_review(text="older")], 1)

    merge.upsert_lines(warehouse, newer_df, "test.review")
    assert collect_sorted_tuples(
        warehouse.read("test.review"), "review_id", "action"
    ) == [
        ("new", "inserted"),
        ("r1", "updated"),
        ("same", "unchanged"),
        ("untouched", "unchanged"),
    ]
    merged_rows = collect_sorted_tuples(warehouse.read("test.review").drop("action"))

    for lines_df in (older_df, newer_df):
        warehouse = with_fresh_catalog(warehouse)
        merge.upsert_lines(warehouse, lines_df, "test.review")
        assert (
            collect_sorted_tuples(warehouse.read("test.review").drop("action"))
            == merged_rows
        )
    assert values(warehouse.read("test.error"), "error") == ["type mismatch: cool"] * 2


@pytest.mark.parametrize("large", [False, True])
def test_upsert_merges_appended_rows_at_any_table_size(
    spark, warehouse, request, large
):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    merge.upsert_lines(
        warehouse, make_lines_df(spark, [make_review()], 5), "test.review"
    )
    appended_records = [
        make_review(text="edited"),
        make_review(review_id="r2"),
        make_review(review_id="r2"),
    ]
    warehouse.append(make_df(spark, appended_records, REVIEW.schema), "test.review")
    assert with_fresh_catalog(warehouse).read("test.review").count() == 4

    for record in (make_review(review_id="r3"), make_review(text="older")):
        merge.upsert_lines(warehouse, make_lines_df(spark, [record]), "test.review")
    expected = [("r1", "edited"), ("r2", "Good soup."), ("r3", "Good soup.")]
    assert (
        collect_sorted_tuples(warehouse.read("test.review"), "review_id", "text")
        == expected
    )
    upkeep.compact_table(warehouse, "test.review")
    merge.upsert_lines(
        warehouse, make_lines_df(spark, [make_review(text="newest")], 9), "test.review"
    )
    assert collect_sorted_tuples(warehouse.read("test.review"), "text", "copies") == [
        ("Good soup.", 1)
    ] * 2 + [("newest", None)]


def test_small_upsert_rewrites_only_affected_bucket_without_shuffling_existing_rows(
    spark, warehouse, monkeypatch
):
    merge.upsert_lines(
        warehouse,
        make_lines_df(spark, [make_review(review_id=f"r{n}") for n in range(99)]),
        "test.review",
    )
    original_files = set(warehouse.read("test.review").inputFiles())
    plans = []
    original_write = warehouse._write_buckets

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(warehouse, "_write_buckets", capture_plan_and_write)
    merge.upsert_lines(
        warehouse,
        make_lines_df(spark, [make_review(text="edited")], 100),
        "test.review",
    )

    reviews_df = warehouse.read("test.review")
    assert (
        len(original_files) == 4
        and len(original_files & set(reviews_df.inputFiles())) == 3
    )
    assert values(reviews_df, "text") == ["Good soup."] * 98 + ["edited"]
    assert "Exchange" not in plans[0].partition("FileScan")[0]


def test_extra_keys_preserve_numeric_values_and_types(spark, warehouse):
    extra_values = [
        "1234567890123456789.25",
        "[1e999,-0.10]",
        '{"a 1.5":[7,"2.50",1E-400,true]}',
        "-1e999",
    ]
    lines = [
        f'{to_json_line(make_review())[:-1]}, "x": 1.0, "x": {value.replace(",", " , ")}}}'
        for value in [*extra_values, '"1.50"']
    ]
    recovery.append_extra_keys(
        warehouse, {REVIEW: make_lines_df(spark, lines)}, "test.extras"
    )
    assert [
        value
        for _, value in collect_sorted_tuples(
            warehouse.read("test.extras"), "line_id", "extra_value"
        )
    ] == [*extra_values, "1.50"]


def test_discovers_schema_at_any_depth_without_python_udfs(spark):
    nested_line = '{"d":' + "[" * 300 + "]" * 300 + "}"
    mixed_types_line = (
        '{"a": 1, "a": [1e999, 2, 3, "[4]", {"b": [], "b": -1e999}], "s": '
        + "9" * 5000
        + "}"
    )
    schema_df = discover_schema(
        make_lines_df(spark, [nested_line, mixed_types_line, "[1]", '{"cut": 1', "{}"])
    )
    assert collect_sorted_tuples(schema_df) == [
        ("$.a", "array", 1, 1),
        *(
            ("$.a[]", json_type, 1 + (json_type == "integer"), 1)
            for json_type in ("float", "integer", "object", "string")
        ),
        ("$.a[].b", "float", 1, 1),
        *(("$.d" + "[]" * depth, "array", 1, 1) for depth in range(300)),
        ("$.s", "integer", 1, 1),
    ]
    assert "Arrow" not in schema_df._jdf.queryExecution().executedPlan().toString()


def test_compacted_table_accepts_new_batches(spark, warehouse, tmp_path):
    (tmp_path / "a.json").write_text(
        f"{to_json_line(make_review())}\n{to_json_line(make_review(stars='4'))}\n{to_json_line(make_review(cool=None))}"
    )
    for expected_copies in ([1, 2], [2, 3]):
        ingest_batch(warehouse, str(tmp_path / "a.json"), "test.review")
        upkeep.compact_table(warehouse, "test.review")
        assert values(warehouse.read("test.review"), "copies") == expected_copies
    upkeep.compact_table(warehouse, "test.review")
    assert values(warehouse.read("test.review"), "copies") == [1, 1]


def test_late_reviews_append_to_month_partition_without_rewriting_files(
    spark, warehouse
):
    upkeep.append_by_month(
        warehouse,
        make_df(spark, [make_review(date="2016-02-01 00:00:00")], REVIEW.schema),
        "test.review",
    )
    original_files = set(warehouse.read("test.review").inputFiles())

    late_df = make_lines_df(
        spark,
        [make_review(date="2016-02-29 23:59:59"), make_review(date="2016-02"), ""],
    )
    upkeep.load_by_month(warehouse, late_df, "test.review")

    reviews_df = warehouse.read("test.review")
    assert values(reviews_df, "review_month") == ["2016-02", "2016-02", "unknown"]
    assert original_files < set(reviews_df.inputFiles())
    assert {path.split("/")[-2] for path in reviews_df.inputFiles()} == {
        "review_month=2016-02",
        "review_month=unknown",
    }
    assert warehouse.read("test.error").count() == 1


def test_json_lines_export_round_trips(spark, warehouse, tmp_path):
    edge_case_record = make_business(
        business_id="",
        name='a\n"b"\\\r\x00 \x85🙂',
        latitude=1e-320,
        review_count=2**63 - 1,
        hours={},
    )
    key_only_record = dict.fromkeys(BUSINESS.columns) | {"business_id": "b2"}
    non_finite_record = key_only_record | {"stars": math.nan, "latitude": -math.inf}
    source_df = make_df(
        spark,
        [edge_case_record, make_business(), make_business(), non_finite_record],
        BUSINESS.schema,
    )

    lines = values(
        upkeep.export_json_lines(source_df, BUSINESS, str(tmp_path / "out")), "line"
    )
    ingest_batch(warehouse, str(tmp_path / "out"))

    assert len("\n".join(lines).splitlines()) == 3
    expected_df = make_df(
        spark, [edge_case_record, make_business(), key_only_record], BUSINESS.schema
    )
    assert collect_dicts(
        warehouse.read("test.business").orderBy("business_id")
    ) == collect_dicts(expected_df.orderBy("business_id"))


def test_export_raises_on_invalid_rows(spark, tmp_path):
    null_key_df = make_df(spark, [make_business(business_id=None)], BUSINESS.schema)
    with pytest.raises(RuntimeError, match="1 lines"):
        upkeep.export_json_lines(null_key_df, BUSINESS, str(tmp_path / "out"))


def test_shared_dataset_export_matches_source_rows(spark, data_root):
    businesses_df = spark.read.parquet(f"{data_root}/sf0.01/stored_businesses.parquet")
    businesses_by_id = {row["business_id"]: row for row in collect_dicts(businesses_df)}
    exported_rows = collect_sorted_tuples(
        tables.export_businesses_as_lines(spark, f"{data_root}/sf0.01")
    )
    assert [
        (key, null_count, json.loads(line)) for key, null_count, line in exported_rows
    ] == [
        (key, list(row.values()).count(None), row)
        for key, row in sorted(businesses_by_id.items())
    ]


def test_replay_normalizes_keys_and_quarantines_unrecoverable_messages(
    spark, warehouse
):
    missing_banner_record = drop_keys(make_notice(highlights=None), "Covid Banner")
    key_variants_record = missing_banner_record | {
        "covid banner": "second",
        "COVID_BANNER": "first",
        "HIGHLIGHTS": "ignored",
    }
    kelvin_sign_record = drop_keys(make_notice(), "delivery or takeout") | {
        "delivery or ta\u212aeout": "TRUE"
    }
    rows = [
        (n, timestamp_at(), as_payload(record))
        for n, record in enumerate(
            [key_variants_record, kelvin_sign_record, make_notice(), ""]
        )
    ]

    report_df = recovery.replay_with_normalized_keys(
        warehouse, make_df(spark, rows * 2, MESSAGE_SCHEMA), "test.covid", "test.held"
    )

    outcomes = collect_sorted_tuples(
        report_df, "message_id", "recovered", "still_missing"
    )
    assert outcomes == [(0, True, None), (1, False, "delivery or takeout")]
    assert collect_sorted_tuples(
        warehouse.read("test.covid"), "Covid_Banner", "highlights"
    ) == [("first", None)]
    assert values(warehouse.read("test.held"), "payload") == [
        as_payload(kelvin_sign_record)
    ]


def test_salvage_recovers_original_records_from_malformed_lines(spark):
    record = make_review(text='It\'s "good",} {really},] 🙂', funny=None, cool=12)
    line = to_json_line(record)
    second_record = make_review(review_id="r2")
    truncated_record = record | dict.fromkeys(["text", "useful", "funny", "cool"])
    cases = [
        (
            line + to_json_line(second_record),
            [("glued", "recovered", record), ("glued", "recovered", second_record)],
        ),
        (
            f"[{line}, 5, {{}}]",
            [("wrapped", "recovered", record), ("wrapped", "lost", None)],
        ),
        (json.dumps(json.dumps(line)), [("encoded_twice", "recovered", record)]),
        (repr(record), [("single_quoted", "recovered", record)]),
        (
            repr(record).replace("None", "null"),
            [("single_quoted", "recovered", record)],
        ),
        (
            repr(record | {"text": "\0\\x"}),
            [("single_quoted", "recovered", record | {"text": "\0\\x"})],
        ),
        (
            line + line[:-2],
            [
                ("glued", "recovered", record),
                ("cut_short", "partial", record | {"cool": None}),
            ],
        ),
        (line + line[:5], [("glued", "recovered", record), (None, "lost", None)]),
        (json.dumps(line)[:-3], [("cut_short", "partial", record | {"cool": None})]),
        (f"{line}] junk", [("trailing_text", "recovered", record)]),
        (f"\ufeff{line[:-1]},}}", [("loose_syntax", "recovered", record)]),
        (line.replace("null", "NaN"), [("loose_syntax", "recovered", record)]),
        (
            line.replace("u1", "u\t"),
            [("loose_syntax", "recovered", record | {"user_id": "u\t"})],
        ),
        (line[:-2], [("cut_short", "partial", record | {"cool": None})]),
        (line[: line.index("really")], [("cut_short", "partial", truncated_record)]),
        (line[:25], [("cut_short", "lost", None)]),
        *(
            (text, [(None, "lost", None)])
            for text in ["", "null", "[]", "WARN stalled", "{'a': b}", "[" * 9999]
        ),
        (line, []),
        (drop_keys(record, "cool"), []),
    ]

    rows = collect_dicts(
        salvage_lines(
            make_lines_df(spark, [text for text, _ in cases]), REVIEW
        ).orderBy("line_id", "piece")
    )

    actual = [
        (
            row["line_id"],
            row["repair"],
            row["status"],
            json.loads(row["salvaged_line"] or "null"),
        )
        for row in rows
    ]
    assert actual == [
        (line_id, *fragment)
        for line_id, (_, fragments) in enumerate(cases, 1)
        for fragment in fragments
    ]


def test_salvaged_lines_from_shared_dataset_ingest_without_errors(
    spark, warehouse, data_root, tmp_path
):
    salvaged_df = loads.salvage_malformed_lines(spark, f"{data_root}/sf0.01").where(
        "feed = 'review' AND status != 'lost'"
    )
    salvaged_df.select("salvaged_line").write.text(str(tmp_path / "again"))
    report = ingest_batch(warehouse, str(tmp_path / "again"), "test.review")
    assert report.rows_added > 0 and report.errors == {}
