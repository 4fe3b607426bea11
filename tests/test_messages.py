"""Tests for raw device payload validation. All payloads are synthetic, and many are deliberately invalid."""

from datetime import UTC, datetime

import pytest

from roadpulse.operators.messages import parse_messages
from roadpulse.sources.schemas import DEVICE_MESSAGES_SCHEMA
from tests.builders import frame
from tests.compare import collect_records

OTHER_AXES = '"accY":2,"accZ":3,"gyroX":4,"gyroY":5,"gyroZ":6'


def make_payload(acc_x: str = '"accX":1.5', time: str = "1772420453.0996") -> str:
    return f'{{{acc_x},{OTHER_AXES},"timestamp":{time}}}'


# Maps each payload to its expected (outcome, acc_x). acc_x is None for rejected payloads.
EXPECTED = {
    make_payload(): ("OK", 1.5),
    f" \t{make_payload()}\r\n": ("OK", 1.5),
    make_payload('"AccX":-2.5e-1'): ("OK", -0.25),
    make_payload('"AccX":9,"accX":1'): ("OK", 1.0),
    make_payload('"accX":1,"accX":7'): ("OK", 7.0),
    make_payload('"accX":"x","accX":7'): ("OK", 7.0),
    make_payload('"acc\\u0058":8'): ("OK", 8.0),
    make_payload('"accX":1,"AccX":{"a":1,"a":2}'): ("OK", 1.0),
    make_payload('"accX":1,"diag":{"accX":5,"k":1,"k":["]"]},"seal":0'): ("OK", 1.0),
    make_payload('"accX":0.1234567890123456789012345678901234567890123'): (
        "OK",
        0.12345678901234568,
    ),
    make_payload('"accX":123456789012345678901234567890123456789012345'): (
        "OK",
        1.2345678901234567e44,
    ),
    make_payload('"accX":{"a":1,"a":2},"accX":3'): ("OK", 3.0),
    make_payload('"accX":3,"accX":{"a":1,"a":2}'): ("BAD_FIELD", None),
    make_payload('"AccX":3,"accX":[{"a":1,"a":2}]'): ("BAD_FIELD", None),
    make_payload(time="0"): ("OK", 1.5),
    None: ("MALFORMED", None),
    "": ("MALFORMED", None),
    "null": ("MALFORMED", None),
    "17": ("MALFORMED", None),
    '""': ("MALFORMED", None),
    "[]": ("MALFORMED", None),
    "boot: ready": ("MALFORMED", None),
    make_payload()[:-1]: ("MALFORMED", None),
    f"[{make_payload()}]": ("MALFORMED", None),
    make_payload() + make_payload(): ("MALFORMED", None),
    f"{make_payload()},{make_payload()}": ("MALFORMED", None),
    f'{make_payload()},{{"seal":0}}]': ("MALFORMED", None),
    f"{make_payload()} x": ("MALFORMED", None),
    f"{make_payload()[:-1]},}}": ("MALFORMED", None),
    make_payload("'accX':1"): ("MALFORMED", None),
    make_payload('"accX":NaN'): ("MALFORMED", None),
    make_payload('"accX":01'): ("MALFORMED", None),
    make_payload('"accX":1,"note":"a\nb"'): ("MALFORMED", None),
    make_payload('"accX":1,"note":[1,]'): ("MALFORMED", None),
    "{}": ("BAD_FIELD", None),
    make_payload('"accx":1'): ("BAD_FIELD", None),
    make_payload('"accX":"1.5"'): ("BAD_FIELD", None),
    make_payload('"accX":"NaN"'): ("BAD_FIELD", None),
    make_payload('"accX":true'): ("BAD_FIELD", None),
    make_payload('"accX":[1]'): ("BAD_FIELD", None),
    make_payload('"accX":{"a":1,"a":2}'): ("BAD_FIELD", None),
    make_payload('"accX":1e999'): ("BAD_FIELD", None),
    make_payload('"accX":null,"AccX":1'): ("BAD_FIELD", None),
    make_payload('"accX":1,"accX":null'): ("BAD_FIELD", None),
    make_payload('"accX":null', time="-1"): ("BAD_FIELD", None),
    make_payload(time="-0.001"): ("BAD_TIME", None),
    make_payload(time="4102444800"): ("BAD_TIME", None),
    make_payload(time="1e300"): ("BAD_TIME", None),
}


@pytest.fixture(scope="module")
def parsed(spark):
    messages = frame(
        spark, [{"payload": text} for text in EXPECTED], DEVICE_MESSAGES_SCHEMA
    )
    return {row["payload"]: row for row in collect_records(parse_messages(messages))}


@pytest.mark.parametrize("text", EXPECTED, ids=range(len(EXPECTED)))
def test_payload_parses_to_expected_outcome(parsed, text):
    assert (parsed[text]["outcome"], parsed[text]["acc_x"]) == EXPECTED[text]


def test_timestamp_rounds_to_nearest_millisecond(parsed):
    assert parsed[make_payload()]["ts"] == datetime(2026, 3, 2, 3, 0, 53, 100_000, UTC)


def test_rejected_messages_have_null_fields(parsed):
    assert {
        (row["ts"], row["gyro_z"]) for row in parsed.values() if row["outcome"] != "OK"
    } == {(None, None)}
