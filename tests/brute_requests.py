"""Plain Python versions of the request checks, used as the brute-force reference."""

import json
import math
import re

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _reject_constant(name):
    raise ValueError(name)


def parse(payload):
    """(reason, records) for one body."""
    if payload is None or not payload.strip():
        return "bad_json", None
    try:
        body = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", None
    if isinstance(body, dict):
        records = [body]
    elif isinstance(body, list):
        records = body
        if any(not isinstance(r, dict) for r in records):
            return "bad_shape", None
    else:
        return "bad_shape", None
    return None, records


def value_ok(v):
    if v is None or isinstance(v, bool) or isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and DECIMAL.fullmatch(v) is not None


def to_double(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    return float(v)


def validate(payload, manifest):
    reason, records = parse(payload)
    if reason:
        return reason, None
    names = set(manifest)
    for r in records:
        for k, v in r.items():
            if k in names and not value_ok(v):
                return "bad_value", None
    return None, records


def align(records, manifest):
    present = {n for r in records for n in r if n in manifest}
    out = []
    for r in records:
        row = []
        for n in manifest:
            if n in r:
                row.append(to_double(r[n]))
            elif n in present:
                row.append(None)
            else:
                row.append(0.0)
        out.append(row)
    return out


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
