"""Ingest validation against a plain-Python statement of the rules, over generated requests.

All request bodies here are made up for the test, including deliberately broken JSON.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import random
import re

from splitscope import schemas
from splitscope.operators import ingest

DECIMAL = re.compile(r"[+-]?([0-9]*[.])?[0-9]+")
HEX24 = re.compile(r"[0-9a-fA-F]{24}")
MISSING = object()
AT = datetime.datetime(2026, 2, 10, 12, 0, 0)
AT_MS = int(AT.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)

PROJECTS = ["a" * 24, "A" * 23 + "b", "abc", "z" * 24, "a" * 24 + " "]
TEXTS = ["u1", "", " ", 5, None, True, MISSING, "Prod"]
SEGMENTS = [[], ["a", "b", "a"], ["a", None], ["ALL"], ["x", "aLl"], "a", [1], MISSING, ["é", "b"]]
TIMES = [MISSING, 0, 1771200000000, "1771200000000.5", "soon", None, -5, 1.7e12, "12", "+7", ".5", True, 0.4]
AMOUNTS = [MISSING, None, 0, 34, -5, "2.5", "twelve", 1e-7, "0", True, "0.0"]


def _body(rng: random.Random, fields: dict[str, list]) -> str:
    kind = rng.random()
    if kind < 0.04:
        return rng.choice(['{"userId": "u', "[]", '"text"', "", "null"])
    obj = {}
    for name, pool in fields.items():
        value = rng.choice(pool)
        if value is not MISSING:
            obj[name] = value
    if rng.random() < 0.1:
        obj["currency"] = "EUR"
    return json.dumps(obj)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _numeric(v) -> bool:
    return _is_number(v) or (isinstance(v, str) and DECIMAL.fullmatch(v) is not None)


def _text_ok(obj, name) -> bool:
    return isinstance(obj.get(name), str) and obj[name] != ""


def _parse(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def session_rule(project_id: str, body: str):
    obj = _parse(body)
    if obj is None:
        return "invalid_body", None
    if not _text_ok(obj, "userId"):
        return "invalid_userId", None
    if not _text_ok(obj, "environment"):
        return "invalid_environment", None
    segs = obj.get("segments", MISSING)
    if not isinstance(segs, list) or any(not isinstance(x, str) for x in segs):
        return "invalid_segments", None
    if "timestamp" in obj and not _numeric(obj["timestamp"]):
        return "invalid_timestamp", None
    if not HEX24.fullmatch(project_id):
        return "invalid_projectId", None
    if any(x.lower() == "all" for x in segs):
        return "reserved_segment", None
    given = int(float(obj["timestamp"])) if "timestamp" in obj else 0
    ts = given if given != 0 else AT_MS
    distinct = list(dict.fromkeys(segs)) + ["all"]
    user = hashlib.md5(obj["userId"].encode("utf-8")).hexdigest()
    return None, (project_id.lower(), user, obj["environment"], distinct, ts, ts // 3_600_000)


def activity_rule(project_id: str, body: str, known: set[tuple[str, str]]):
    obj = _parse(body)
    if obj is None:
        return "invalid_body", None
    if not isinstance(obj.get("sessionId"), str):
        return "invalid_sessionId", None
    if not _text_ok(obj, "userAction"):
        return "invalid_userAction", None
    if "amount" not in obj or obj["amount"] is None or not _numeric(obj["amount"]):
        return "invalid_amount", None
    if "timestamp" in obj and not _numeric(obj["timestamp"]):
        return "invalid_timestamp", None
    if not HEX24.fullmatch(project_id):
        return "invalid_projectId", None
    if not HEX24.fullmatch(obj["sessionId"]):
        return "invalid_sessionId", None
    if (obj["sessionId"].lower(), project_id.lower()) not in known:
        return "unknown_session", None
    amount = float(obj["amount"])
    if amount == 0:
        return "missing_amount", None
    given = int(float(obj["timestamp"])) if "timestamp" in obj else 0
    ts = given if given != 0 else AT_MS
    return None, (obj["sessionId"].lower(), obj["userAction"], amount, ts)


def _requests(spark, rows):
    return spark.createDataFrame([(i, AT, p, b) for i, (p, b) in enumerate(rows)], schemas.REQUESTS)


def test_session_ingest_matches_the_rules(spark):
    rng = random.Random(11)
    fields = {"userId": TEXTS, "environment": TEXTS, "segments": SEGMENTS, "timestamp": TIMES}
    rows = [(rng.choice(PROJECTS), _body(rng, fields)) for _ in range(400)]
    accepted, rejected = ingest.ingest_sessions(_requests(spark, rows))
    got_rej = {r.requestId: r.reason for r in rejected.collect()}
    got_acc = {
        r.requestId: (r.projectId, r.userId, r.environment, list(r.segments), r.timestamp, r.hourNumber)
        for r in accepted.collect()
    }
    for i, (p, b) in enumerate(rows):
        reason, expected = session_rule(p, b)
        if reason:
            assert got_rej.get(i) == reason, (b, p)
        else:
            assert got_acc.get(i) == expected, (b, p)
    assert len(got_rej) + len(got_acc) == len(rows)
    assert got_acc and len(set(got_rej.values())) == 7


def test_activity_ingest_matches_the_rules(spark):
    rng = random.Random(12)
    own, other = "b" * 24, "c" * 24
    sessions = spark.createDataFrame(
        [(own, "a" * 24, "u", "prod", ["all"], 0, 0), (other, "z" * 24, "u", "prod", ["all"], 0, 0)], schemas.SESSIONS
    )
    known = {(own, "a" * 24), (other, "z" * 24)}
    ids = [own, own.upper(), other, "d" * 24, "short", 7, None, MISSING]
    fields = {"sessionId": ids, "userAction": TEXTS, "amount": AMOUNTS, "timestamp": TIMES}
    rows = [(rng.choice(PROJECTS), _body(rng, fields)) for _ in range(400)]
    checked = ingest.activity_reasons(_requests(spark, rows), sessions)
    got_rej = {r.requestId: r.reason for r in ingest.rejected(checked).collect()}
    got_acc = {
        r.requestId: (r.sessionId, r.userAction, r.amount, r.timestamp)
        for r in ingest.accepted_activities(checked).collect()
    }
    for i, (p, b) in enumerate(rows):
        reason, expected = activity_rule(p, b, known)
        if reason:
            assert got_rej.get(i) == reason, (b, p)
        else:
            assert got_acc.get(i) == expected, (b, p)
    assert len(got_rej) + len(got_acc) == len(rows)
    assert got_acc and len(set(got_rej.values())) == 8
