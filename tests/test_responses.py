"""Test response validation and parsing with synthetic bodies, many deliberately invalid."""

from __future__ import annotations

from marketlayers.operators.responses import validate_responses, extract_quotes
from marketlayers.quality.feed import detect_schema_drift
from marketlayers.schema import RESPONSE_SCHEMA
from tests.building import frame, make_response
from tests.comparing import assert_rows_equal, collect_rows

VALID_BODY = '[{"id": "a"}]'

REJECTION_CASES = [
    (200, VALID_BODY, None),
    (200, ' [\n{},\n{"id": {"nested": [1]}}\n] \n', None),
    (None, VALID_BODY, "no_response"),
    (429, VALID_BODY, "bad_status"),
    (200, None, "empty_body"),
    (200, " \t\r\n", "empty_body"),
    (200, "[ ]", "no_coins"),
    (200, '{"id": "a"}', "wrong_shape"),
    (200, '[{"id": "a"}, null]', "wrong_shape"),
    (200, '[{"id": "a"}, ""]', "wrong_shape"),
    (200, '[[{"id": "a"}]]', "wrong_shape"),
    (200, "null", "wrong_shape"),
    (200, '[{"id": "a"}, {"id": "b"', "malformed_json"),
    (200, f"{VALID_BODY} trailing", "malformed_json"),
    (200, f"{VALID_BODY}, {VALID_BODY}", "malformed_json"),
    (200, f"{VALID_BODY}]", "malformed_json"),
    (200, "[{'id': 'a'}]", "malformed_json"),
    (200, '[{"current_price": NaN}]', "malformed_json"),
    (200, '[{"unwanted": [1,]}]', "malformed_json"),
]


def test_validation_assigns_the_first_matching_rejection_reason(spark):
    rows = [
        make_response(i, 0, body, status)
        for i, (status, body, _) in enumerate(REJECTION_CASES)
    ]
    validated_df = validate_responses(frame(spark, rows, RESPONSE_SCHEMA))

    assert (
        collect_rows(
            validated_df.orderBy("response_id"), "status_code", "body", "reason"
        )
        == REJECTION_CASES
    )
    assert_rows_equal(
        extract_quotes(validated_df).select("response_id"), [(0,), (1,), (1,)]
    )


def test_invalid_field_does_not_affect_other_fields_or_reject_the_response(spark):
    body = """[
        {"market_cap": 12.7, "current_price": "2.5", "id": "caf\\u00e9", "total_volume": 1e3},
        {"id": "b", "current_price": {"usd": 1}, "market_cap": 9007199254740993, "ID": "other"},
        {"id": "c", "current_price": true, "market_cap": 1e19, "total_volume": "n/a"}
    ]"""
    quotes_df = extract_quotes(
        validate_responses(frame(spark, [make_response(1, 0, body)], RESPONSE_SCHEMA))
    )
    assert collect_rows(
        quotes_df, "id", "current_price", "market_cap", "total_volume"
    ) == [
        ("café", 2.5, 12, 1000.0),
        ("b", None, 9007199254740993, None),
        ("c", None, None, None),
    ]


def test_fractional_market_cap_is_truncated_without_losing_integer_precision(spark):
    expected_caps = {
        "9007199254740993.7": 9007199254740993,
        "9223372036854775807.0": 2**63 - 1,
        "-9.007199254740993E+15": -9007199254740993,
        "9223372036854775808.0": None,
    }
    bodies = [
        f'[{{"market_cap" :\n{cap} }}]'
        for cap in (*expected_caps, "01.5", "1.", "1.5x")
    ]
    rows = (make_response(i, 0, body) for i, body in enumerate(bodies))
    quotes_df = extract_quotes(validate_responses(frame(spark, rows, RESPONSE_SCHEMA)))
    assert_rows_equal(
        quotes_df.select("response_id", "market_cap"),
        list(enumerate(expected_caps.values())),
    )


def test_schema_drift_uses_the_last_value_of_a_duplicate_key(spark):
    body = '[{"x": "5", "x": 5.0, "X": "5", "y": {"x": 1.5}}]'
    drift_df = detect_schema_drift(
        frame(spark, [make_response(1, 0, body)] * 2, RESPONSE_SCHEMA)
    )

    assert_rows_equal(
        drift_df.filter("NOT is_known").select(
            "field", "json_type", "objects", "responses"
        ),
        [("x", "integer", 1, 1), ("X", "string", 1, 1), ("y", "object", 1, 1)],
    )
    assert collect_rows(drift_df.filter("is_known"), "json_type") == [("absent",)] * 11
