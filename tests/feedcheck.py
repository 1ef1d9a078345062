"""A plain-Python restatement of the holiday-feed rules, for brute-force comparison."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def reason(value):
    if value is None:
        return "null_body"
    try:
        doc = json.loads(value)
    except ValueError:
        return "not_json"
    if not isinstance(doc, list):
        return "not_array"
    for e in doc:
        if not (isinstance(e, dict) and isinstance(e.get("date"), str) and isinstance(e.get("localName"), str)):
            return "bad_element"
    return None


def payload_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/holiday_payloads.parquet").to_pylist()


def latest(rows, good_only=True):
    best = {}
    for r in rows:
        if good_only and reason(r["value"]) is not None:
            continue
        k = (r["country"], r["year"])
        if k not in best or (r["fetched_at"], r["payload_id"]) > (best[k]["fetched_at"], best[k]["payload_id"]):
            best[k] = r
    return best


def current(rows):
    out = []
    for (country, year), r in latest(rows).items():
        for pos, e in enumerate(json.loads(r["value"])):
            out.append((country, year, pos, e["date"], e["localName"], r["payload_id"]))
    return out
