import datetime as dt

from helpers import GOOD_REQUEST
from velora.operators.audit import audit_requests

NOON = dt.datetime(2026, 8, 3, 12)
# Made-up calls and log rows for the test.
REQUESTS = [("lost", "a", GOOD_REQUEST), ("fine", "a", GOOD_REQUEST), ("fine", "a", GOOD_REQUEST), ("refused", "a", GOOD_REQUEST), ("failed", "a", GOOD_REQUEST), ("two answers", "a", GOOD_REQUEST),
            ("null answer", "a", GOOD_REQUEST), ("two versions", "a", GOOD_REQUEST), ("neighbour", "b", GOOD_REQUEST), ("broken", "b", "{}"), ("resent", "b", GOOD_REQUEST), ("resent", "a", GOOD_REQUEST)]
LOG = [("fine", "ok", 5.0, "1"), ("fine", "ok", 5.0, "1"), ("refused", "rejected", None, None), ("failed", "error", None, "1"), ("failed", "rejected", None, None),
       ("two answers", "ok", 5.0, "1"), ("two answers", "ok", 6.0, "1"), ("null answer", "ok", None, "1"), ("null answer", "ok", 6.0, "1"),
       ("two versions", "ok", 5.0, "1"), ("two versions", "ok", 6.0, "2"), ("neighbour", "ok", 5.0, "1"), ("broken", "rejected", None, None),
       ("resent", "rejected", None, None), ("resent", "ok", 7.0, "1"), ("stranger", "ok", 5.0, "1")]
EXPECTED = {"lost": (1, 0, True, "lost"), "fine": (2, 1, True, "correct"), "refused": (1, 1, True, "refused"), "failed": (1, 2, True, "failed"),
            "two answers": (1, 2, True, "contradictory"), "null answer": (1, 2, True, "contradictory"), "two versions": (1, 2, True, "correct"),
            "neighbour": (1, 1, False, "not_rejected"), "broken": (1, 1, False, "correct"), "resent": (2, 2, True, "correct"),
            "stranger": (0, 1, None, "unknown")}


def test_every_request_gets_the_first_verdict_that_fits(spark):
    requests = spark.createDataFrame(REQUESTS, "request_id string, batch_id string, body string")
    log = spark.createDataFrame([(r, NOON, o, p, "durations", v) for r, o, p, v in LOG],
                                "request_id string, ts timestamp_ntz, outcome string, predicted_min double, model_name string, model_version string")
    rows = audit_requests(requests, log).collect()
    assert {r.request_id: tuple(r)[1:] for r in rows} == EXPECTED and len(rows) == len(EXPECTED)
