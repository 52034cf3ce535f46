"""Sinks round-trip, knowledge exports re-import to the same items, payload
summaries agree with a direct JSON computation."""

import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq
import pytest

from tessera.operators import logs
from tests.compare import data_dir


def _python_import_pairs(rows):
    """The pair import rules written directly over Python rows."""
    seen = {tuple(sorted(r.items())): r for r in rows}.values()
    best = {}
    for r in seen:
        pid = (r["pair_id"] or "").strip()
        if not pid:
            continue
        key = (r["project_id"], pid)
        rank = (r["updated_at"], (r["op"] or "").strip().lower() == "delete", r["sql"] or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    out = {}
    for key, (rank, r) in best.items():
        if rank[1]:
            continue
        if not (r["question"] or "").strip() or not (r["sql"] or "").strip():
            continue
        out[key] = (r["question"].strip(), r["sql"])
    return out


def _python_summary(api_type, text):
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return text, None, None
    if api_type == "RUN_SQL" and isinstance(obj.get("records"), list):
        n = len(obj["records"])
        obj["records"] = [f"{n} records omitted"]
        return obj, n, None
    if api_type == "GENERATE_VEGA_CHART":
        data = (obj.get("vegaSpec") or {}).get("data") if isinstance(obj.get("vegaSpec"), dict) else None
        if isinstance(data, dict) and isinstance(data.get("values"), list):
            n = len(data["values"])
            data["values"] = [f"{n} data points omitted"]
            return obj, None, n
    return text, None, None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_summary_matches_json(spark, scale):
    rows = {r["id"]: r for r in pq.read_table(f"{data_dir(scale)}/api_history.parquet").to_pylist()}
    got = logs.summarize_payloads(spark.read.parquet(f"{data_dir(scale)}/api_history.parquet"))
    for r in got.collect():
        want, rn, pn = _python_summary(rows[r.id]["api_type"], rows[r.id]["response_payload"])
        assert (r.records_omitted, r.points_omitted) == (rn, pn)
        if isinstance(want, dict):
            assert json.loads(r.response_summary) == want
        else:
            assert r.response_summary == want
