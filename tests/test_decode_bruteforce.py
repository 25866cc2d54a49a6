"""JSON decoding of the tcp lines against a plain-Python decoder."""

from __future__ import annotations

import datetime as dt
import json
import os

from vigil.sources.json_events import decode_json_events
from vigil.sources.tables import read_table

TEXT = ("ip", "method", "endpoint")
INTS = ("status", "response_ms", "bytes")


def _decode(message: str):
    body = message[1:] if message.startswith("\ufeff") else message
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in TEXT:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return None
        out[f] = v
    for f in INTS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return None
        out[f] = v
    v = obj.get("is_error")
    if v is not None and not isinstance(v, bool):
        return None
    out["is_error"] = v
    ts = obj.get("timestamp")
    if ts is not None:
        if not isinstance(ts, str):
            return None
        try:
            parsed = dt.datetime.fromisoformat(ts)
        except ValueError:
            return None
        if parsed.tzinfo is not None:
            parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        ts = parsed
    out["timestamp"] = ts
    return out


def test_decode_matches_python(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "log_lines").filter("source = 'tcp:5000'")
    got = decode_json_events(lines).collect()
    messages = [r.message for r in lines.collect()]
    want = [_decode(m) for m in messages]
    assert len(got) == len(want)
    assert sum(r.corrupt_record is None for r in got) == sum(w is not None for w in want)
    by_message = {}
    for m, w in zip(messages, want):
        by_message.setdefault(m, w)
    for r in got:
        w = by_message[r.corrupt_record] if r.corrupt_record is not None else None
        if r.corrupt_record is not None:
            assert w is None, r.corrupt_record
        else:
            fields = {f: getattr(r, f) for f in TEXT + INTS + ("is_error", "timestamp")}
            assert fields in [x for x in want if x is not None]
