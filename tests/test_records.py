"""Tests for record validation rules. The corrupt lines are synthetic test data."""

import json
import random
import re

import pytest
from pyspark.sql.types import BooleanType

from feedwright import (
    BUSINESS,
    COVID,
    REVIEW,
    Field,
    RecordSpec,
    classify,
    split_errors,
)
from feedwright.operators.records import list_possible_errors
from feedwright.specs import (
    NUMBER,
    TEXT,
    WHOLE_NUMBER,
    AmbiguousTableNameError,
    nested_string_struct,
    resolve_spec_for_table,
)
from tests.samples import (
    to_json_line,
    as_payload,
    make_business,
    collect_dicts,
    make_df,
    make_notice,
    make_review,
    drop_keys,
)

REVIEW_LINE = to_json_line(make_review())
MALFORMED = "malformed JSON"
NOT_OBJECT = "not a JSON object"
ESCAPED_EMOJI_JSON = r'["\uD83D\uDE42"]'
EMPTY_HOURS = dict.fromkeys(BUSINESS.schema["hours"].dataType.names)


def append_raw_member(record: dict, member: str) -> str:
    """Serialize the record to JSON and append raw text as its last member."""
    return f"{to_json_line(record)[:-1]}, {member}}}"


REJECTED_CASES = [
    (REVIEW, drop_keys(make_review(), "cool"), "'cool'"),
    (REVIEW, drop_keys(make_review(Cool=1), "cool"), "'cool'"),
    (REVIEW, drop_keys(make_review(origin={"cool": 1}), "cool"), "'cool'"),
    (REVIEW, drop_keys(make_review(), "cool", "user_id"), "'user_id'"),
    (REVIEW, drop_keys(make_review(review_id=None, stars="five"), "cool"), "'cool'"),
    (REVIEW, {}, "'review_id'"),
    *(
        (REVIEW, text, MALFORMED)
        for text in [
            None,
            "",
            " ",
            REVIEW_LINE[:-1],
            repr(make_review()),
            REVIEW_LINE[:-1] + ",}",
        ]
    ),
    (REVIEW, REVIEW_LINE.encode("utf-8-sig"), MALFORMED),
    *(
        (REVIEW, REVIEW_LINE + suffix, MALFORMED)
        for suffix in [" junk", "] junk", "]}", ",", "\f"]
    ),
    *(
        (REVIEW, REVIEW_LINE + suffix, MALFORMED)
        for suffix in [REVIEW_LINE, f",{REVIEW_LINE}", f",{REVIEW_LINE}]}}"]
    ),
    *(
        (REVIEW, text, MALFORMED)
        for text in ['1,"a":2', '1},{"a":2', "1}", "1 2", "[1]]"]
    ),
    *(
        (REVIEW, append_raw_member(make_review(), f'"x": {value}'), MALFORMED)
        for value in [
            "NaN",
            "-Infinity",
            "01",
            "+1",
            ".5",
            "1.",
            '"a\tb"',
            '"\t,"y":1',
            r'"\'"',
            r'"\u12"',
        ]
    ),
    *(
        (REVIEW, text, NOT_OBJECT)
        for text in [
            "null",
            "5",
            "true",
            '""',
            '"s"',
            "[]",
            f"[{REVIEW_LINE}]",
            json.dumps(REVIEW_LINE),
        ]
    ),
    (
        REVIEW,
        make_review(user_id=None, business_id=None, stars="five"),
        "required field is null: user_id",
    ),
    (
        REVIEW,
        append_raw_member(make_review(), '"review_id": null'),
        "required field is null: review_id",
    ),
    *(
        (REVIEW, make_review(useful=value), "type mismatch: useful")
        for value in ["many", "", " 7", "7\n", "+7", "07", "٧"]
    ),
    *(
        (REVIEW, make_review(useful=value), "type mismatch: useful")
        for value in [7.0, 7.5, 1e22, True, 2**63, [1], {}]
    ),
    *(
        (REVIEW, make_review(stars=value), "type mismatch: stars")
        for value in ["NaN", "Infinity", '"Infinity"', "4d"]
    ),
    (REVIEW, make_review(stars="five", cool="many"), "type mismatch: stars"),
    (BUSINESS, drop_keys(make_business(), "hours"), "'hours'"),
    *(
        (BUSINESS, make_business(hours=value), "type mismatch: hours")
        for value in ["closed", "", [], 1]
    ),
    *(
        (BUSINESS, make_business(hours=json_text), "type mismatch: hours")
        for json_text in ["{}", '{"Monday":"x"}']
    ),
    (
        BUSINESS,
        append_raw_member(make_business(), r'"hours": "\u007b}"'),
        "type mismatch: hours",
    ),
    (
        COVID,
        drop_keys(make_notice(), "Covid Banner") | {"Covid_Banner": "x"},
        "'Covid Banner'",
    ),
    *(
        (COVID, payload, "invalid UTF-8")
        for payload in [b"a\xff", b"\xc0\xaf", b'"\xed\xa0\x80"']
    ),
    (COVID, "{}".encode("utf-16"), "invalid UTF-8"),
]

ACCEPTED_CASES = [
    (REVIEW, f" \r{REVIEW_LINE}\t\n", make_review()),
    (REVIEW, make_review(extra=1, broken="x", _corrupt_record="x"), make_review()),
    (REVIEW, make_review(text=None, stars=None), {"text": None, "stars": None}),
    (
        REVIEW,
        make_review(stars=4, useful="7", funny=-(2**63)),
        {"stars": 4.0, "useful": 7, "funny": -(2**63)},
    ),
    (REVIEW, make_review(stars="-1.5E+2"), {"stars": -150.0}),
    (
        REVIEW,
        append_raw_member(make_review(), '"stars": 1e999'),
        {"stars": float("inf")},
    ),
    (REVIEW, append_raw_member(make_review(cool="many"), '"cool": 9'), {"cool": 9}),
    (
        REVIEW,
        append_raw_member(make_review(), r'"user\u005fid": "\u00e9\n\ud83d\ude42"'),
        {"user_id": "é\n🙂"},
    ),
    (
        REVIEW,
        make_review(review_id=10**30, date=True),
        {"review_id": str(10**30), "date": "true"},
    ),
    (
        REVIEW,
        make_review(text={"b": [1, "é🙂"], "a": None}),
        {"text": '{"b":[1,"é🙂"],"a":null}'},
    ),
    (
        REVIEW,
        make_review(text=ESCAPED_EMOJI_JSON, date=[ESCAPED_EMOJI_JSON]),
        {"text": ESCAPED_EMOJI_JSON, "date": json.dumps([ESCAPED_EMOJI_JSON])},
    ),
    (
        REVIEW,
        make_review(text='long "quoted" ' * 100_000, date=["🙂"]),
        {"text": 'long "quoted" ' * 100_000},
    ),
    (BUSINESS, make_business(hours=None), {"hours": None}),
    (BUSINESS, make_business(hours={}, name='{"a": 1}'), {"hours": EMPTY_HOURS}),
    (
        BUSINESS,
        make_business(hours={"Sunday": 9, "monday": "x", "Funday": "x"}),
        {"hours": EMPTY_HOURS | {"Sunday": "9"}},
    ),
    (
        BUSINESS,
        append_raw_member(
            make_business(hours="closed"), '"hours": {"Friday": "a", "Friday": "b"}'
        ),
        {"hours": EMPTY_HOURS | {"Friday": "b"}},
    ),
    (
        COVID,
        make_notice(business_id=None, Covid_Banner="Hi"),
        {"business_id": None, "Covid_Banner": "Hi"},
    ),
    (COVID, make_notice(Grubhub_enabled=False), {"Grubhub_enabled": "false"}),
    (REVIEW, dict(reversed(make_review(extra=1).items())), make_review()),
]


def classify_records(spark, spec: RecordSpec, records: list) -> list[dict]:
    payloads_df = make_df(
        spark,
        [(n, as_payload(record)) for n, record in enumerate(records)],
        "n INT, payload BINARY",
    )
    return collect_dicts(classify(payloads_df, spec, "payload").orderBy("n"))


@pytest.fixture(scope="module")
def verdict(spark):
    results_by_spec = {}
    for spec in (REVIEW, BUSINESS, COVID):
        records = [
            record
            for case_spec, record, _ in REJECTED_CASES + ACCEPTED_CASES
            if case_spec is spec
        ]
        results_by_spec[spec.name] = dict(
            zip(
                map(as_payload, records),
                classify_records(spark, spec, records),
                strict=True,
            )
        )
    return lambda spec, record: results_by_spec[spec.name][as_payload(record)]


@pytest.mark.parametrize(
    ("spec", "record", "error"), REJECTED_CASES, ids=range(len(REJECTED_CASES))
)
def test_reports_first_validation_error(verdict, spec, record, error):
    row = verdict(spec, record)
    assert row["error"] == error
    assert (row["error_kind"], row["error"]) in list_possible_errors(spec)


@pytest.mark.parametrize(
    ("spec", "record", "columns"), ACCEPTED_CASES, ids=range(len(ACCEPTED_CASES))
)
def test_valid_records_parse_to_expected_values(verdict, spec, record, columns):
    row = verdict(spec, record)
    assert row["error"] is None
    assert {name: row[name] for name in columns} == columns


def get_python_validation_error(line: str, spec: RecordSpec) -> str | None:
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return MALFORMED
    if not isinstance(record, dict):
        return NOT_OBJECT

    def has_valid_type(field: Field) -> bool:
        value = record[field.key]
        if value is None or field.type == TEXT:
            return True
        if field.type not in (NUMBER, WHOLE_NUMBER):
            return isinstance(value, dict)
        if isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", value
        ):
            value = json.loads(value)
        return (
            type(value) in (int, float)
            if field.type == NUMBER
            else type(value) is int and -(2**63) <= value < 2**63
        )

    if missing_keys := [key for key in spec.keys if key not in record]:
        return f"'{missing_keys[0]}'"
    required_keys = [field.key for field in spec.fields if field.required]
    errors = [
        f"required field is null: {key}" for key in required_keys if record[key] is None
    ]
    errors += [
        f"type mismatch: {field.key}"
        for field in spec.fields
        if not has_valid_type(field)
    ]
    return errors[0] if errors else None


@pytest.mark.parametrize(
    ("spec", "record"),
    [(REVIEW, make_review(useful="7")), (BUSINESS, make_business(more=[{"a": 1}, []]))],
)
def test_fuzzed_line_errors_match_python_reference(spark, spec, record):
    rng = random.Random(1)
    tokens = [
        *"{}[]\",:\\' \t\r\x00e.-+01",
        "null",
        "true",
        "NaN",
        "\\u00",
        "é",
        "],",
        "}]",
        "/*",
        "",
        "",
        "",
    ]
    lines = []
    for _ in range(20_000):
        line = to_json_line(record)
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(line) + 1)
            line = (
                line[:start]
                + rng.choice(tokens)
                + line[start + rng.choice([0, 0, 1, 2, 9]) :]
            )
        lines.append(line)

    errors = [row["error"] for row in classify_records(spark, spec, lines)]

    mismatches = [
        (line, error)
        for line, error in zip(lines, errors, strict=True)
        if error != get_python_validation_error(line, spec)
    ]
    assert mismatches == []
    assert len(set(errors)) > 10


def test_accepts_long_numbers_and_deeply_nested_values(spark):
    values = ["9" * 5000, "0." + "9" * 5000, "[" * 1000 + "]" * 1000]
    rows = classify_records(
        spark,
        REVIEW,
        [append_raw_member(make_review(), f'"extra": {value}') for value in values],
    )
    assert [row["error"] for row in rows] == [None] * 3


def test_parser_limits_and_unpaired_surrogates_do_not_fail_job(spark):
    over_limit_values = ["[" * 100_000 + "]" * 100_000, '{"' + "k" * 100_000 + '": 1}']
    unpaired_surrogates = [r'"\ud83d"', r'{"\ude42": ["\ud83d", "\ud83d\ud83d\ude42"]}']

    rows = classify_records(
        spark,
        REVIEW,
        [
            append_raw_member(make_review(), f'"text": {v}')
            for v in over_limit_values + unpaired_surrogates
        ],
    )

    assert [row["error"] for row in rows] == [MALFORMED] * 2 + [None] * 2


def test_every_record_goes_to_exactly_one_output(spark):
    lines_df = make_df(
        spark, [(REVIEW_LINE,), (REVIEW_LINE,), ("",), ("[]",), ("[]",)], "line STRING"
    )
    valid_df, errors_df = split_errors(classify(lines_df, REVIEW))
    assert collect_dicts(valid_df) == [make_review()] * 2
    assert sorted(row["error"] for row in collect_dicts(errors_df)) == [
        MALFORMED,
        NOT_OBJECT,
        NOT_OBJECT,
    ]


def test_custom_spec_supports_special_characters_in_keys(spark):
    fields = (
        Field("owner's id", required=True),
        Field("$.b", WHOLE_NUMBER),
        Field("at", nested_string_struct("x y")),
    )
    spec = RecordSpec("tip", fields)
    valid_row, invalid_row = classify_records(
        spark, spec, [{"owner's id": "o", "$.b": "3", "at": {"x y": 1}}, {"$.b": 3}]
    )
    assert valid_row == {
        "n": 0,
        "owner's_id": "o",
        "$.b": 3,
        "at": {"x y": "1"},
        "error_kind": None,
        "error": None,
    }
    assert invalid_row["error"] == "'owner's id'"


def test_specs_reject_unsupported_types_and_conflicting_column_names():
    with pytest.raises(ValueError, match="unsupported type"):
        Field("flag", BooleanType())
    with pytest.raises(ValueError, match="a_b"):
        RecordSpec("clash", (Field("a b"), Field("A_b")))
    with pytest.raises(ValueError, match="error"):
        RecordSpec("reserved", (Field("error"),))


def test_field_supports_custom_column_name(spark):
    spec = RecordSpec("log", (Field("error", column="reported_error"),))
    (row,) = classify_records(spark, spec, [{"error": "x"}])
    assert row == {"n": 0, "reported_error": "x", "error_kind": None, "error": None}


def test_resolves_spec_from_table_name():
    assert resolve_spec_for_table("history.old_reviews") is REVIEW
    assert resolve_spec_for_table("business_mart.listing") is BUSINESS
    for ambiguous_name in ("test.business_review", "test.other", "test.Review"):
        with pytest.raises(AmbiguousTableNameError):
            resolve_spec_for_table(ambiguous_name)
