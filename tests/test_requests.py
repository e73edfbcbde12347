import json

import pytest

from velora.operators.requests import validate_batches, validate_requests

# Made-up request bodies for the validator.
VALID = {"started_at": "2026-08-21T17:42:30", "start_lat": 40.75, "start_lng": -74.03, "end_lat": 40.76,
         "end_lng": -74.05, "member_casual": "casual", "rideable_type": "classic_bike"}


def body(**changes):
    b = dict(VALID)
    for k, v in changes.items():
        if v is KeyError:
            b.pop(k)
        else:
            b[k] = v
    return json.dumps(b)


CASES = [
    ("valid", body(), []),
    ("spaces", "  " + body() + "\n", []),
    ("other_city", body(start_lat=59.9, start_lng=10.7), ["range:start_lat", "range:start_lng"]),
    ("user_case", body(member_casual="Member"), ["domain:member_casual"]),
    ("user_space", body(member_casual=" casual"), ["domain:member_casual"]),
    ("cargo", body(rideable_type="cargo_bike"), ["domain:rideable_type"]),
    ("extra", body(promo_code="SUMMER26"), ["extra:promo_code"]),
    ("missing", body(end_lng=KeyError), ["missing:end_lng"]),
    ("text_number", body(start_lat="40.75"), ["type:start_lat"]),
    ("json_null_field", body(end_lat=None), ["type:end_lat"]),
    ("offset", body(started_at="2026-08-21T17:42:30-04:00"), ["timezone"]),
    ("zulu", body(started_at="2026-08-21T17:42:30Z"), ["timezone"]),
    ("bad_time", body(started_at="yesterday"), ["type:started_at"]),
    ("zone_name", body(started_at="2026-08-21T17:42:30 Europe/Paris"), ["timezone"]),
    ("zone_utc", body(started_at="2026-08-21 17:42 UTC"), ["timezone"]),
    ("zone_gmt", body(started_at="2026-08-21T17:42:30 GMT+2"), ["timezone"]),
    ("short_offset", body(started_at="2026-08-21T17:42:30+2:00"), ["timezone"]),
    ("date_only", body(started_at="2026-08-21"), ["type:started_at"]),
    ("year_only", body(started_at="2026"), ["type:started_at"]),
    ("no_such_day", body(started_at="2026-02-31T10:00:00"), ["type:started_at"]),
    ("text_after", body() + " xyz", ["malformed"]),
    ("brace_after", body() + "}", ["malformed"]),
    ("two_objects", body() + body(), ["malformed"]),
    ("list_of_objects", body() + "," + body(), ["malformed"]),
    ("bracket_after", body() + ",1]", ["malformed"]),
    ("cut_off", body()[:-5], ["malformed"]),
    ("empty", "", ["malformed"]),
    ("json_null", "null", ["malformed"]),
    ("array", "[1, 2]", ["malformed"]),
    ("none", None, ["malformed"]),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(name, "b1" if i < 3 else f"b{i}", b) for i, (name, b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id string, batch_id string, body string")
    return {r.request_id: r for r in validate_requests(df).collect()}


@pytest.mark.parametrize("name,_,expected", CASES)
def test_codes(validated, name, _, expected):
    r = validated[name]
    assert list(r.errors) == sorted(expected)
    assert r.valid == (not expected)


def test_typed_fields(validated):
    ok = validated["valid"]
    assert ok.start_lat == VALID["start_lat"] and ok.member_casual == "casual" and str(ok.started_at) == "2026-08-21 17:42:30"
    assert all(validated["other_city"][name] is None for name in VALID)
    assert validated["empty"].member_casual is None


def test_batches_accept_only_whole_valid_calls(spark):
    rows = [("r1", "ok", body()), ("r2", "ok", body()), ("r3", "bad", body()), ("r4", "bad", "{")]
    rows += [(f"x{i}", "big", body()) for i in range(1001)]
    df = spark.createDataFrame(rows, "request_id string, batch_id string, body string")
    got = {r.batch_id: r for r in validate_batches(validate_requests(df)).collect()}
    assert (got["ok"].accepted, got["ok"].reason, got["ok"].n_requests) == (True, None, 2)
    assert (got["bad"].accepted, got["bad"].reason, got["bad"].n_invalid) == (False, "invalid_request", 1)
    assert (got["big"].accepted, got["big"].reason) == (False, "too_large")
