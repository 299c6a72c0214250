"""Tests for JSON encoding and decoding of events. All payloads, including malformed ones, are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cargoloom.operators import events, monitoring
from cargoloom.plans import ingest, upkeep
from cargoloom.schemas import EVENT_FIELDS, NUMERIC_EVENT_FIELDS, json_key
from tests.awkward import make_edge_case_tables
from tests.builders import make_dataframe, raw_message, shipments, write_tables
from tests.compare import collect_records, values

VALID_RESULT = (None, None)
NOT_JSON_OBJECT_RESULT = ("not_json_object", None)
EXPECTED_VALIDATION_RESULTS = {
    b"{}": VALID_RESULT,
    b' {"sales" : 1e3, "order_item_quantity": -0}\n': VALID_RESULT,
    b'{"sales": NaN, "product_price": -Infinity, "order_item_discount": 1e999}': VALID_RESULT,
    b'{"sales": null, "Sales": "x", "extra": {"sales": "x"}, "product_name": [1]}': VALID_RESULT,
    b'{"unreadable": "x", "items": 3}': VALID_RESULT,
    None: ("no_value", None),
    **dict.fromkeys(
        [b"", b" ", b"hello", b"null", b"42", b'"text"', b"[]", b"[{}]", b"\xff\xfe"],
        NOT_JSON_OBJECT_RESULT,
    ),
    **dict.fromkeys(
        [
            b'{"sales": 1',
            b'{"sales": "x"',
            b"{} x",
            b"{} {}",
            b"{},{}",
            b"{'sales': 1}",
        ],
        NOT_JSON_OBJECT_RESULT,
    ),
    **dict.fromkeys(
        [b"{}]", b"{}]}", b"{},null]}", b'{},{}],"x":[1'], NOT_JSON_OBJECT_RESULT
    ),
    **dict.fromkeys(
        [b'{"sales": "2.5"}', b'{"sales": "NaN"}', b'{"sales": ""}'],
        ("wrong_type", "sales"),
    ),
    **dict.fromkeys(
        [b'{"sales": true}', b'{"sales": {}}', b'{"s\\u0061les": [1]}'],
        ("wrong_type", "sales"),
    ),
    b'{"sales": "x", "order_item_quantity": 1.0}': (
        "wrong_type",
        "order_item_quantity,sales",
    ),
    b'{"late_delivery_risk": 2147483648}': ("wrong_type", "late_delivery_risk"),
    b'{"late_delivery_risk": NaN}': ("wrong_type", "late_delivery_risk"),
}


def non_finite_to_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def make_raw_messages(payloads) -> list[dict]:
    return [raw_message(offset, payload) for offset, payload in enumerate(payloads)]


@pytest.mark.parametrize(
    "fields", [tuple(EVENT_FIELDS), ()], ids=["all fields", "no fields"]
)
def test_validation_is_independent_of_selected_fields(spark, fields):
    decoded = collect_records(
        events.decode(
            make_dataframe(
                spark, "shipment_topic", make_raw_messages(EXPECTED_VALIDATION_RESULTS)
            ),
            fields,
        )
    )
    assert {
        row["raw_value"]: (row["reason"], row["bad_fields"]) for row in decoded
    } == EXPECTED_VALIDATION_RESULTS


def generate_fuzzed_payloads(count: int) -> set[bytes]:
    """Generate distinct JSON object payloads with values of every JSON type.

    Each candidate has a 50% chance of being truncated or having one character deleted or inserted.
    """
    rng, payloads = random.Random(11), set()
    keys = [
        "sales",
        "order_item_quantity",
        "late_delivery_risk",
        "product_name",
        "other",
    ]
    tokens = [
        "1",
        "-20",
        "2.5",
        "1e2",
        "3000000000",
        "NaN",
        "-Infinity",
        "null",
        "true",
        '"3"',
        '"NaN"',
        '""',
    ]
    tokens += ['"a\\"b"', '"\\\\"', '"\\u0022"', "[]", '[1,"x"]', '{"sales":"x"}']
    while len(payloads) < count:
        members = [
            f'"{key}":{rng.choice(tokens)}'
            for key in rng.choices(keys, k=rng.randrange(4))
        ]
        text = "{" + ",".join(members) + "}"
        pos = rng.randrange(len(text) + 1)
        extra_char = rng.choice('{}[]",:\\ 0.-\n')
        mutations = [
            text[:pos],
            text[:pos] + text[pos + 1 :],
            text[:pos] + extra_char + text[pos:],
        ]
        payloads.add(rng.choice([text, rng.choice(mutations)]).encode())
    return payloads


def reference_validation_result(payload: bytes) -> tuple:
    """Return the expected reason and bad_fields, followed by sales and quantity if the payload is valid."""
    try:
        event = json.loads(payload)
    except ValueError:
        return NOT_JSON_OBJECT_RESULT
    if not isinstance(event, dict):
        return NOT_JSON_OBJECT_RESULT

    def has_valid_type(name: str) -> bool:
        value = event.get(name)
        if EVENT_FIELDS[name] == "int":
            return value is None or (type(value) is int and -(2**31) <= value < 2**31)
        return value is None or type(value) in (int, float)

    if bad_fields := [
        name for name in NUMERIC_EVENT_FIELDS if not has_valid_type(name)
    ]:
        return "wrong_type", ",".join(bad_fields)
    return (
        *VALID_RESULT,
        non_finite_to_none(event.get("sales")),
        event.get("order_item_quantity"),
    )


def test_fuzzed_payload_validation_matches_reference_parser(spark):
    payloads = generate_fuzzed_payloads(20_000)
    actual = {}
    for row in collect_records(
        events.decode(
            make_dataframe(spark, "shipment_topic", make_raw_messages(payloads))
        )
    ):
        numeric_values = (
            () if row["reason"] else (row["sales"], row["order_item_quantity"])
        )
        actual[row["raw_value"]] = (row["reason"], row["bad_fields"], *numeric_values)
    assert {
        payload: actual[payload]
        for payload in payloads
        if actual[payload] != reference_validation_result(payload)
    } == {}


def test_schema_drift_type_counts_match_reference_parser(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    payloads = generate_fuzzed_payloads(20_000)
    objects = [
        json.loads(payload)
        for payload in payloads
        if reference_validation_result(payload) != NOT_JSON_OBJECT_RESULT
    ]
    expected = Counter(
        (key, json_types.get(type(value), "null"))
        for event in objects
        for key, value in event.items()
    )
    drift = collect_records(
        monitoring.payload_drift(
            make_dataframe(spark, "shipment_topic", make_raw_messages(payloads))
        )
    )
    assert {
        (row["field_name"], row["json_kind"]): row["messages"] for row in drift
    } == expected


def test_decodes_field_values_from_valid_message(spark):
    payload = rb"""{"shipment_id": 17, "order_id": true, "product_name": "a\"\\\n\u00e9\ud83d\udce6", "order_city": "",
        "category_name": {"a":[1,"b"]}, "sales": 3, "product_price": NaN, "timestamp": "nan", "event_timestamp": "x"}"""
    [event] = collect_records(
        events.good_events(
            make_dataframe(spark, "shipment_topic", make_raw_messages([payload]))
        ).select(*EVENT_FIELDS)
    )
    assert {name: value for name, value in event.items() if value is not None} == {
        "shipment_id": "17",
        "order_id": "true",
        "product_name": 'a"\\\né📦',
        "category_name": '{"a":[1,"b"]}',
        "order_city": "",
        "sales": 3.0,
        "event_timestamp": "nan",
    }


def test_republished_shipments_decode_to_the_stored_values(spark, tmp_path):
    rows = make_edge_case_tables(seed=2)["shipments"]
    republished = collect_records(
        upkeep.republish_shipments_as_json(
            spark, write_tables(tmp_path, shipments=rows)
        )
    )
    expected = {
        row["record_id"]: {
            json_key(name): non_finite_to_none(row.get(name)) for name in EVENT_FIELDS
        }
        for row in rows
    }
    assert sorted(row["record_id"] for row in republished) == sorted(expected)
    for row in republished:
        event, message = expected[row.pop("record_id")], row.pop("message")
        assert "\n" not in message and json.loads(message) == event
        assert row.pop("null_fields") == list(event.values()).count(None)
        assert row == {name: event[name] for name in row}


def test_order_line_event_matches_export_event_format(spark):
    line = {
        "order_id": 7,
        "order_date": datetime(2023, 10, 1, 2, 5),
        "delivery_status": "Late delivery",
        "sales": 2.5,
    }
    [event] = collect_records(
        make_dataframe(spark, "order_lines", [line]).select(*events.order_line_event())
    )
    assert list(event) == list(EVENT_FIELDS)
    published_at = datetime.fromisoformat(event.pop("event_timestamp")).replace(
        tzinfo=timezone.utc
    )
    assert abs(datetime.now(timezone.utc) - published_at) < timedelta(minutes=10)
    assert {name: value for name, value in event.items() if value is not None} == {
        "shipment_id": "7",
        "order_id": "7",
        "order_date": "10/1/2023 2:05",
        "delivery_date": "Late delivery",
        "delivery_status": "Late delivery",
        "sales": 2.5,
        "event_type": "SHIPMENT_CREATED",
    }


def test_only_quoted_numbers_are_recovered(spark, tmp_path):
    payloads = [
        b'{"sales": "2.5", "order_item_quantity" : "3", "product_name": "\\"sales\\": \\"1\\""}',
        b'{"sales": "2,5"}',
        b'{"sales": "1", "order_item_quantity": "1.5"}',
        b'{"sales": "1"',
        b'{"sales": 4}',
    ]
    recovered_df = ingest.recover_quoted_numbers(
        spark, write_tables(tmp_path, shipment_topic=make_raw_messages(payloads) * 2)
    )
    actual = values(
        recovered_df, "kafka_offset", "sales", "order_item_quantity", "product_name"
    )
    assert actual == [(0, 2.5, 3, '"sales": "1"')]


def test_fingerprints_differ_iff_field_values_differ(spark):
    locations = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("ab", "null"),
        ('a","b', None),
    ]
    rows = [
        {"order_city": city, "order_state": state, "sales": zero}
        for city, state in locations
        for zero in (0.0, -0.0)
    ]
    fingerprints_df = shipments(spark, rows).select(
        events.fingerprint(["order_city", "order_state", "sales"])
    )
    assert fingerprints_df.distinct().count() == len(locations)


def test_quarantine_preserves_invalid_utf8_bytes(spark):
    invalid_df = make_dataframe(
        spark, "shipment_topic", make_raw_messages([b'{"a": "\xff"}'])
    )
    assert values(
        events.select_quarantined(events.decode(invalid_df)),
        "payload_bytes",
        "raw_value",
    ) == [(10, b'{"a": "\xff"}')]
    assert values(
        events.to_archive_records(invalid_df, F.current_timestamp()), "raw_value"
    ) == ['{"a": "\ufffd"}']


def test_unquoted_numbers_in_string_fields_are_preserved_verbatim(spark):
    tokens = [
        "12345678.5",
        "1.10",
        "0.1234567890123456789012",
        "-2E+3",
        "1e999",
        "NaN",
        "-Infinity",
        "7",
    ]
    payloads = [
        f'{{"note": "\\" 1,", "order_id": {token} , "order_city": "1.50", "sales": 1.50}}'
        for token in tokens
    ]
    rows = [raw_message(offset, text.encode()) for offset, text in enumerate(payloads)]
    decoded_df = events.good_events(make_dataframe(spark, "shipment_topic", rows))
    expected = [(offset, token, "1.50", 1.5) for offset, token in enumerate(tokens)]
    assert (
        values(decoded_df, "kafka_offset", "order_id", "order_city", "sales")
        == expected
    )
